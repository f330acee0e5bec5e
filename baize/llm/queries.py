"""Named corpus queries over a folder of tables, each a function of ``(spark, folder)``.

The folder has ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels``
(``doc_id``, ``quality`` and ``toxic``, 0 or 1) for some of them, and ``benchmark`` (``item_id``,
``text``).  The environment variable ``TOKENIZER_DIR`` names the folder of vocabulary files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baize.llm import alignment, benchmarks, jaccard, lm, merkle, packing, phrases, quality, sentences, simhash, substrings, tokens, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The vocabulary that lengths are measured in."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document's label is kept for measuring, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_net(docs: DataFrame, labels: DataFrame) -> quality.Net | None:
    """Learn quality from labelled good documents and documents without a label, held-out ones apart."""
    labels = labels.where("quality is not null")
    good = labels.where((F.col("quality") == 1) & ~_held_out(4, 2))
    unlabelled = docs.where(~_held_out(4, 2)).select("doc_id").join(labels, "doc_id", "left_anti")
    return quality.learn_quality(docs, good, unlabelled)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    docs = _table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality_net(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(~_held_out(5, 0)))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary())


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like the labelled good ones than like the whole corpus."""
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return lm.score_domain(_table(spark, folder, "documents"), good)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether it is over 1024."""
    return tokens.count_tokens(_table(spark, folder, "documents"), vocabulary())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """A fingerprint of every document, before and after an edit, with likenesses."""
    return merkle.fingerprints(_table(spark, folder, "documents"))


def without_repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of three sentences that occurred before in the corpus."""
    return sentences.without_repeated_sentences(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their shingles of four words."""
    return jaccard.similar_sets(_table(spark, folder, "documents"), n=4, percent=85)


def without_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier document has."""
    cut = substrings.without_repeats(_table(spark, folder, "documents"), threshold=50)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark texts, with the texts and how much of them is there."""
    return benchmarks.find_benchmarks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary correspond in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.align_tokenizers(_table(spark, folder, "documents"), vocabulary(), pieces)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than by chance."""
    return phrases.collocations(_table(spark, folder, "documents"))
