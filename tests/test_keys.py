"""Gap-free keys: equal to a sorted numbering, independent of partitioning, no single-partition plan."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from baize.operators.keys import dense_keys, row_keys


def _frame(spark, rows, parts):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    return spark.createDataFrame(rows, schema).repartition(parts)


def test_row_keys_match_sorted_order(spark):
    rnd = random.Random(7)
    rows = list({(rnd.choice([None, "x", "y", "z", "é", "Z"]), rnd.randint(-50, 50)) for _ in range(400)})
    for parts in (1, 3, 11):
        got = row_keys(_frame(spark, rows, parts), ["a", "b"], "k", start=100).collect()
        want = sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), r[1]))
        by_key = {r["k"]: (r["a"], r["b"]) for r in got}
        assert sorted(by_key) == list(range(101, 101 + len(rows)))
        assert [by_key[k] for k in sorted(by_key)] == want


def test_dense_keys_share_ids_and_have_no_gaps(spark):
    rows = [("b", 1), ("a", 2), ("b", 3), (None, 4), ("a", 5), ("c", 6)]
    got = {r["b"]: r["k"] for r in dense_keys(_frame(spark, rows, 4), ["a"], "k").collect()}
    assert got == {4: 1, 2: 2, 5: 2, 1: 3, 3: 3, 6: 4}


def test_dense_keys_carry_over_many_ranges(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, "x", "é", "Z", f"n{rnd.randrange(60)}"]), i) for i in range(500)]
    rank = {v: k for k, v in enumerate(sorted({a for a, _ in rows}, key=lambda a: (a is not None, (a or "").encode())), 11)}
    out = dense_keys(_frame(spark, rows, 5), ["a"], "k", start=10)
    assert {(r["b"], r["k"]) for r in out.collect()} == {(b, rank[a]) for a, b in rows}
    # Only the offsets are joined, and they are broadcast.
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_empty_input_gets_no_keys(spark):
    df = _frame(spark, [], 2)
    out = row_keys(df, ["a"], "k")
    assert out.count() == 0 and "k" in out.columns


def test_no_single_partition_exchange(spark):
    rows = [(str(i), i) for i in range(50)]
    out = row_keys(_frame(spark, rows, 4), ["a"], "k")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_keys_stable_across_actions(spark):
    rows = [(str(i % 7), i) for i in range(200)]
    out = row_keys(_frame(spark, rows, 5).withColumn("c", F.col("b") * 2), ["b"], "k")
    first = {r["b"]: r["k"] for r in out.collect()}
    second = {r["b"]: r["k"] for r in out.collect()}
    assert first == second
