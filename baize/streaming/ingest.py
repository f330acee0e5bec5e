"""Ingest extract files as they arrive.

The extract folder is read as a file stream under the declared schema.  Each row gets the same
conformance check as the batch ingest; conforming rows are typed and appended to ``staging``,
the rest to ``quarantine``.  Both outputs are Parquet file sinks, whose commit logs make them
exactly-once: a restarted query neither loses nor repeats a row, and readers see only committed
files.  A row delivered twice is kept twice, as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from baize.sources import extract as ex
from baize.sources.schemas import EXTRACT, QUARANTINE, STAGING
from baize.sources.tables import stream_table


def extract_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The extract as a stream, under the declared schema; ``path`` is a folder of files or one file."""
    return stream_table(spark, path, EXTRACT, files_per_trigger)


def start_ingest(
    stream: DataFrame, out_root: str, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the two appending sinks (staging, quarantine); returns the running queries."""
    marked = ex.with_failures(stream)
    staging = ex.typed(marked.where(F.size("failed") == 0).drop("failed"))
    quarantine = marked.where(F.size("failed") > 0)
    queries = []
    for name, df in [("staging", staging), ("quarantine", quarantine)]:
        writer = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start(f"{out_root}/{name}"))
    return queries


def ingest_to_completion(
    spark: SparkSession, path: str, out_root: str, checkpoint_root: str, files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Ingest everything available now and return staging and quarantine as read back."""
    for query in start_ingest(extract_stream(spark, path, files_per_trigger), out_root, checkpoint_root):
        query.awaitTermination()
    return (
        spark.read.schema(STAGING).parquet(f"{out_root}/staging"),
        spark.read.schema(QUARANTINE).parquet(f"{out_root}/quarantine"),
    )
