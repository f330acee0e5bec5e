"""Tables that a job writes for itself on the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.session import scratch_location

_SETTINGS = {
    # Frees a job's shuffle files when it ends, rather than when the driver next collects garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Joins of all texts with a few documents first drop most of the others, at any size.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
}


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return the table that was written.

    Later steps read it any number of times, and a lost executor takes nothing with it.
    """
    spark = df.sparkSession
    where = scratch_location(spark, label)
    before = {key: spark.conf.get(key, None) for key in _SETTINGS}
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(where)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(where)


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``row_id``, which is unique and not null, and ascends with ``doc_id`` (nulls come last).

    It is the ``doc_id`` itself where that names every row.  Otherwise the rows are sorted and written
    once, so that each keeps its number.
    """
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    # The place in the input spreads rows of one doc_id over the sorted partitions.
    placed = docs.withColumn("row_id", F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), "row_id")
    return written(placed.withColumn("row_id", F.monotonically_increasing_id()), "rows")
