from __future__ import annotations

import pytest

import corpus_pipeline
from baize.llm.scratch import written


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stages_keep_clean_documents_and_the_columns(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema = docs.dtypes
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "stage")
        assert docs.dtypes == schema
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] > 0.6 * counts[0]
    assert docs.where("n_chars <> length(text)").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_rows_with_null_and_repeated_ids_are_documents_of_their_own(spark, scratch):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in ("ant", "bee", "cat", "dog"))
    rows = [(None, a), (None, b), (1, c), (1, c), (1, d), (None, a)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars bigint").repartition(3)
    spark.createDataFrame([(1, c), (2, a)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    once = sorted([a, b, c, d])
    for stage, left in ((corpus_pipeline.drop_near_duplicates, once), (corpus_pipeline.cut_repeats, once), (corpus_pipeline.drop_leaks, [b, d])):
        assert sorted(r.text for r in stage(spark, docs, scratch).collect()) == left
