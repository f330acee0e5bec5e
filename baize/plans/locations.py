"""The warehouse jobs started from locations: where the input lies and where the output goes.

``source`` of a load or sync is a root that an earlier job published operational tables under, or an
export folder with ``oltp_<table>.parquet`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baize.plans import jobs
from baize.sources.schemas import STAGING
from baize.sources.store import SnapshotStore
from baize.sources.tables import read_changes, read_operational


def _operational(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    published = SnapshotStore(spark, source).current()
    return jobs.read_published_operational(spark, source) if published else read_operational(spark, source)


def normalize_extract(spark: SparkSession, staging: str, out: str) -> tuple[DataFrame, bool]:
    return jobs.normalize_extract(spark, spark.read.schema(STAGING).parquet(staging), out)


def apply_change_log(spark: SparkSession, source: str, changes: str, out: str) -> DataFrame:
    return jobs.apply_change_log(spark, _operational(spark, source), read_changes(spark, changes), out)


def full_load_warehouse(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    return jobs.full_load_warehouse(spark, _operational(spark, source), warehouse)


def load_historical_warehouse(spark: SparkSession, source: str, before: str, changes: str, warehouse: str) -> dict[str, DataFrame]:
    """``before`` holds the operational tables that the changes started from, ``source`` those after them."""
    return jobs.load_historical_warehouse(spark, _operational(spark, source), _operational(spark, before), read_changes(spark, changes), warehouse)


def sync_warehouse(spark: SparkSession, source: str, warehouse: str) -> jobs.SyncOutcome:
    return jobs.sync_warehouse(spark, warehouse, _operational(spark, source))


def repair_warehouse(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    return jobs.repair_warehouse(spark, warehouse, _operational(spark, source))
