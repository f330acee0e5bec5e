"""Turn a folder of documents into packed training sequences.

Each stage takes the documents that the stage before it kept.  The last one returns the sequences.
Every row is a document of its own, also where its ``doc_id`` is null or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baize.llm import benchmarks, jaccard, packing, quality, substrings
from baize.llm.queries import quality_net, vocabulary
from baize.llm.scratch import numbered, written


def _named_by_row(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row_id").alias("doc_id"), "text")


def drop_bad(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality_net(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares most of its five-word shingles."""
    rows = numbered(docs)
    groups = jaccard.similar_sets(_named_by_row(rows), n=5, percent=80)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(first, "row_id", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut text of 100 bytes or more that an earlier document has.

    More than 50 words take up at least 101 bytes, so no such passage is left twice.  A document
    that consists of such text goes.
    """
    rows = numbered(docs)
    cut = substrings.without_repeats(_named_by_row(rows), threshold=100, characters=True)
    cut = cut.where("n_spans = 0 or octet_length(kept) > 0")
    text = F.when(F.col("n_spans") == 0, F.col("text")).otherwise(F.decode("kept", "UTF-8"))
    left = rows.drop("text", "n_chars").join(cut.select(F.col("doc_id").alias("row_id"), text.alias("text")), "row_id")
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark text."""
    rows = numbered(docs)
    found = benchmarks.find_benchmarks(_named_by_row(rows), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(found.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("quality classifier", drop_bad),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "stage")
    return docs
