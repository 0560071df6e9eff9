"""Periods of equal status, against a plain loop. The lookups are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import groupby

import pytest

from cargaflow.operators import status as S
from cargaflow.plans import status as PS

ROWS = "carrier string, tracking_number string, fetched_at timestamp, response_id long, status string"


def periods(rows: list[tuple]) -> list[tuple]:
    """Each key's periods, one lookup at a time."""
    result = []
    for key, own in groupby(sorted(r for r in rows if r[4] is not None), key=lambda r: r[:2]):
        runs = [list(run) for _, run in groupby(own, key=lambda r: r[4])]
        for n, (run, after) in enumerate(zip(runs, [*runs[1:], None])):
            result.append((*key, n, run[0][4], run[0][2], run[-1][2], len(run), after and after[0][2]))
    return sorted(result, key=str)


@pytest.mark.parametrize("n", [0, 1, 2, 3000])
def test_periods_equal_a_loop(spark, n):
    """Half of all lookups are of one key; times repeat."""
    source = random.Random(n)
    rows = [("FedEx", "hot" if i % 2 else f"{source.randrange(200)}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=source.randrange(900)), i,
             source.choice(["a", "a", "a", "b", "", None])) for i in range(n)]
    rows += [("Starken", "hot", *r[2:]) for r in rows[:50]]
    found = S.status_periods(spark.createDataFrame(rows, ROWS))
    assert sorted(map(tuple, found.collect()), key=str) == periods(rows)


def test_history_of_the_stored_pages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = S.lookup_statuses(PS.pages(spark, folder).where("error is null")).collect()
    found = PS.shipment_status_history(spark, folder)
    assert sorted(map(tuple, found.collect()), key=str) == periods([tuple(r) for r in rows])
    assert found.groupBy().sum("n_lookups").first()[0] == sum(r.status is not None for r in rows)


def test_lookups_are_computed_once(spark):
    """Computing them parses pages."""
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    lookups = spark.range(200_000).selectExpr(
        "'FedEx' carrier", "string(id % 50000) tracking_number", "timestamp_seconds(id) fetched_at", "id response_id", "string(id % 3) status")
    found = S.status_periods(lookups.mapInArrow(counted, lookups.schema))
    assert found.groupBy().sum("n_lookups").first()[0] == computed.value == 200_000
