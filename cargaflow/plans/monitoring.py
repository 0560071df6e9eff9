"""Jobs that list what needs someone's attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargaflow.operators import monitoring as W
from cargaflow.operators.manifests import extract_shipments
from cargaflow.operators.status import lookup_statuses
from cargaflow.plans.manifests import grid
from cargaflow.plans.status import pages
from cargaflow.sources.tables import read_table


def overdue_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments to chase: never seen delivered, and out for longer than 95 % of the carrier's delivered ones took."""
    stored = pages(spark, folder)
    now = stored.agg(F.max("fetched_at")).first()[0]
    sent = W.first_sent(extract_shipments(grid(spark, folder)), read_table(spark, folder, "manifest_files"))
    return W.overdue(sent, lookup_statuses(stored.where("error is null")), now)


def unread_page_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What carrier pages say when the status rules can't read them, to extend the rules after a site changes."""
    return W.unread_phrases(pages(spark, folder))


#: Jobs this module offers on the command line.
JOBS = ("overdue_shipments", "unread_page_phrases")
