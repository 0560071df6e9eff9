"""Distributed ranking and scans against plain Python, with ties, NULL values and many partitions."""

from __future__ import annotations

import random

import pytest

from cargaflow.operators.ordering import with_next_value, with_prior_max, with_rank

SCHEMA = "k bigint, t int, v bigint"


def _data(seed: int, n: int = 300):
    rng = random.Random(seed)
    # Few distinct t values (many ties) and values present on only some rows.
    return [(i, rng.randint(0, 20), rng.randint(0, 1000) if rng.random() < 0.15 else None) for i in range(n)]


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_rank_is_dense_and_follows_the_order(spark, parts):
    rows = _data(1)
    got = {r.k: r.seq for r in with_rank(spark.createDataFrame(rows, SCHEMA), ["t", "k"], "seq", parts).collect()}
    want = {k: i for i, (k, _, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_prior_max_and_next_value(spark, parts):
    rows = _data(2)
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    df = spark.createDataFrame(rows, SCHEMA)
    prior = {r.k: r.p for r in with_prior_max(df, ["t", "k"], "v", "p", parts).collect()}
    following = {r.k: r.nx for r in with_next_value(df, ["t", "k"], "v", "nx", parts).collect()}
    for i, (k, _, _) in enumerate(order):
        before = [v for _, _, v in order[:i] if v is not None]
        after = [v for _, _, v in order[i + 1:] if v is not None]
        assert prior[k] == (max(before) if before else None), k
        assert following[k] == (after[0] if after else None), k
