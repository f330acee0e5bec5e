"""The whole chain from the flat extract: ingest, normalise, validate, load a fresh warehouse.

One ``now`` stamps every table of the run.  When normalisation validation fails, nothing is
published and the load does not run: the warehouse rows of the report carry a null row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from baize.plans import jobs, normalize
from baize.sources import extract as ex
from baize.sources.schemas import NORMALISED, OLTP, OLTP_ORDER, WAREHOUSE_ORDER, conform
from baize.sources.store import SnapshotStore

CHAIN_REPORT = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def extract_to_warehouse(
    spark: SparkSession, extract_path: str, out_root: str, now: dt.datetime | None = None
) -> DataFrame:
    """Run the chain into ``out_root`` (``ingest/``, ``operational/``, ``warehouse/``)."""
    now = now or normalize.DEFAULT_NOW
    ingested = jobs.ingest_extract(spark, ex.read_extract(spark, extract_path), f"{out_root}/ingest")
    report, clean = jobs.normalize_extract(spark, ingested.staging, f"{out_root}/operational", now)
    rows = [("normalised", r["table_name"], r["row_count"]) for r in report.collect()]
    loaded: dict[str, int | None] = {n: None for n in WAREHOUSE_ORDER}
    if clean:
        store = SnapshotStore(spark, f"{out_root}/operational")
        record = store.current()
        oltp = {n: conform(store.read(n, NORMALISED[n], record), OLTP[n].schema) for n in OLTP_ORDER}
        summary = jobs.full_load_warehouse(spark, oltp, f"{out_root}/warehouse")
        loaded = {r["table_name"]: r["row_count"] for r in summary.collect()}
    rows += [("warehouse", n, loaded[n]) for n in WAREHOUSE_ORDER]
    return spark.createDataFrame(rows, CHAIN_REPORT)
