"""Readers and writers of managed tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from baize.sources.schemas import CHANGES, OLTP, OLTP_ORDER, conform


def read_operational(
    spark: SparkSession, root: str, pattern: str = "{root}/oltp_{name}.parquet"
) -> dict[str, DataFrame]:
    """The eight operational tables under ``root``, each under its declared schema.

    ``pattern`` places a table: the default matches an operational export folder holding
    ``oltp_customers.parquet`` and so on.
    """
    return {
        name: spark.read.schema(OLTP[name].schema).parquet(pattern.format(root=root, name=name))
        for name in OLTP_ORDER
    }


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The change log under its declared schema."""
    return spark.read.schema(CHANGES).parquet(path)


def write_table(df: DataFrame, path: str, schema, mode: str = "errorifexists") -> None:
    """Write ``df`` conformed to ``schema`` (declared order and types) as Parquet."""
    conform(df, schema).write.mode(mode).parquet(path)


def stream_table(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """The files of a table as a stream.  ``path`` is a folder of part files or a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isFile():
        # A stream lists folders only.
        return reader.option("pathGlobFilter", location.getName()).parquet(location.getParent().toString())
    return reader.parquet(path)
