from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from baize.llm import lm, queries, quality, toxicity
from baize.llm.traits import COUNT, traits

SCHEMA = "doc_id bigint, text string"
ODD = [None, "", " \n", "!!!", "x", "é" * 9000, "word " * 9000]


def held_out(spark, folder: str, scores, label: str) -> tuple[float, float]:
    """How many held-out documents of label 1 and of label 0 are predicted right."""
    rows = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select(label, "predicted").collect()
    return tuple(np.mean([r.predicted == kind for r in rows if r[label] == kind]) for kind in (1, 0))


def test_quality_on_held_out_labels(spark, data_dir):
    good, bad = held_out(spark, f"{data_dir}/sf0.1", queries.quality_scores(spark, f"{data_dir}/sf0.1"), "quality")
    assert good > 0.95
    assert bad > 0.9


def test_toxicity_on_held_out_labels(spark, data_dir):
    toxic, harmless = held_out(spark, f"{data_dir}/sf0.1", queries.toxicity_scores(spark, f"{data_dir}/sf0.1"), "toxic")
    assert toxic > 0.8  # some insults never occur among the few labels there are to learn from
    assert harmless > 0.98


def test_prior_and_risk_with_hidden_classes():
    rng = np.random.default_rng(0)

    def draw(n: int, good: bool) -> np.ndarray:
        return rng.normal(1.5 if good else -1.5, 1, (n, 3))

    unlabelled = np.concatenate([draw(2000, True), draw(3000, False)])
    net = quality.fit(draw(2000, True), unlabelled, 0.5, steps=800)
    good, others = (net.logits(x) for x in (draw(2000, True), np.concatenate([draw(2000, True), draw(3000, False)])))
    counts = np.bincount(np.searchsorted(quality.levels(good), others, "right"), minlength=201)
    prior = quality.estimate_prior(good, counts)
    assert abs(prior - 0.4) < 0.06
    net = quality.fit(draw(2000, True), unlabelled, prior, steps=800)
    assert (net.score(draw(1000, True)) > 0.5).mean() > 0.95
    assert (net.score(draw(1000, False)) < 0.5).mean() > 0.95


def test_misspelt_insults_are_recognised():
    rng = np.random.default_rng(1)
    plain = np.array(["the", "garden", "walk", "with", "letter", "morning", "and", "reader", "window", "table", "paper"])
    bad = ["blockhead", "blockheads", "blokhead", "blockhed"]  # insults made up for this test
    texts = [" ".join(rng.choice(plain, 40)) for _ in range(300)]
    toxic = np.arange(300) % 3 == 0
    texts = [f"{t} {bad[i % 4]} {t}" if y else t for i, (t, y) in enumerate(zip(texts, toxic, strict=True))]
    model = toxicity.train(pa.array(texts), toxic)
    score = model.score(pa.array(["the garden", "a blockheadd!", "BLOCKHEADED reader", "the table " * 3000 + "blockhead", "", None]))
    assert (score >= 0.5).tolist() == [False, True, True, True, False, False]


@pytest.mark.parametrize("rows", [list(enumerate(ODD)), []])
def test_odd_texts_and_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x"))
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert quality.learn_quality(docs, none, docs) is None
    assert toxicity.learn_toxicity(docs, none) is None
    assert traits(pa.array(ODD)).shape == (len(ODD), COUNT)
    assert np.isfinite(traits(pa.array(ODD))).all()
    net = quality.fit(traits(pa.array(ODD)), traits(pa.array(ODD)), 0.5, steps=5)
    for scores in (quality.score_quality(docs, None), quality.score_quality(docs, net), toxicity.score_toxicity(docs, None)):
        found = scores.collect()
        assert sorted(r.doc_id for r in found) == [i for i, _ in rows]
        assert all(0 <= r.score <= 1 for r in found)
    assert quality.keep_good(docs, None).count() == len(rows)
    assert quality.keep_good(docs, net).columns == docs.columns


def test_language_models_by_hand(spark):
    target = [("a b a b",), ("a b c",), (None,)]
    background = [("c a",), ("b b b z",)]
    docs = spark.createDataFrame([(1, "a b"), (2, "b b"), (3, None), (4, "new a")], SCHEMA).withColumn("n_words", F.lit(1))
    got = {r.doc_id: r for r in lm.score_domain(docs, *(spark.createDataFrame(t, "text string") for t in (target, background))).collect()}

    def loss(texts, words):
        """The loss of a text by the models' formula; with few words, every one has its own class."""
        texts = [[None, *t.split()] for t, in texts if t]
        flat = [w for t in texts for w in t[1:]]
        read = [None, *(w if w in "abcz" else "?" for w in words)]
        total = 0.0
        for before, word in zip(read, read[1:], strict=False):
            after = [w for t in texts for h, w in zip(t, t[1:], strict=False) if h == before]
            total -= np.log(0.7 * after.count(word) / max(len(after), 1) + 0.3 * (flat.count(word) + 1) / (len(flat) + 5))
        return total / len(words)

    for i, words in ((1, ["a", "b"]), (2, ["b", "b"]), (4, ["new", "a"])):
        assert got[i].target_loss == pytest.approx(loss(target, words), abs=1e-5)
        assert got[i].background_loss == pytest.approx(loss(background, words), abs=1e-5)
        assert got[i].score == pytest.approx(got[i].target_loss - got[i].background_loss)
    assert (got[3].n_words, got[3].score) == (0, 0)


def test_target_named_by_ids_equals_its_texts_in_several_chunks(spark, monkeypatch):
    monkeypatch.setattr(lm, "CHUNK", 500)
    rows = [(i, f"w{i % 7} w{i % 5} common w{i % 3} " * (i % 4)) for i in range(90)] + [(None, "common w1"), (200, None), (200, "again"), (200, "again")]
    docs = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (*range(0, 90, 3), 200, 999, None)], "doc_id bigint")
    by_id = lm.score_domain(docs, ids)
    by_text = lm.score_domain(docs, docs.join(ids, "doc_id", "left_semi").select("text"), docs.select("text"))
    got, want = (sorted(([r.doc_id or -1, r.n_words, r.target_loss, r.background_loss] for r in df.collect())) for df in (by_id, by_text))
    assert len(got) == len(rows)
    assert np.allclose(got, want)


def test_good_documents_read_like_good_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = queries.domain_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("score", "quality").collect()
    good, bad = (np.array([r.score for r in rows if r.quality == kind]) for kind in (1, 0))
    assert np.searchsorted(np.sort(bad), good, "right").mean() / len(bad) < 0.3  # lower is more alike
