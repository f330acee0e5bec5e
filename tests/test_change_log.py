"""The change log applied by Spark equals a one-change-at-a-time Python model."""

from __future__ import annotations

from collections import Counter

import pytest

from baize import queries as q
from tests import brute_force as bf
from tests.helpers import rows_of, tuples

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    state = bf.read_state(root)
    changes = bf.read_rows(f"{root}/oltp_changes.parquet")
    final, outcomes = bf.apply_log(state, changes)
    return root, state, changes, final, outcomes


STAMPED = {
    "customers": q.stamp_customers,
    "staff": q.stamp_staff,
    "billiardtables": q.stamp_billiardtables,
    "services": q.stamp_services,
    "sessions": q.stamp_sessions,
    "payments": q.stamp_payments,
}


@pytest.mark.parametrize("table", sorted(STAMPED))
def test_stamped_tables(spark, case, table):
    root, _, _, final, _ = case
    df = STAMPED[table](spark, root)
    assert rows_of(df) == tuples(final[table].values(), df.columns)


def test_unstamped_tables(spark, case):
    root, _, _, final, _ = case
    got = rows_of(q.apply_unstamped_changes(spark, root))
    want = Counter()
    for r in final["tabletypes"].values():
        want[("tabletypes", r["tabletypeid"], None, r["typename"], r["modifiedon"])] += 1
    for r in final["session_services"].values():
        want[("session_services", r["sessionid"], r["serviceid"], None, r["modifiedon"])] += 1
    assert got == want


def test_apply_summary(spark, case):
    root, _, _, final, outcomes = case
    got = {r["table_name"]: tuple(r)[1:] for r in q.apply_change_log(spark, root).collect()}
    rejecting = {"unknown_op", "no_image", "insert_existing", "update_missing", "delete_missing"}
    for t in bf.TABLES:
        mine = [o for o in outcomes if o["change"]["table_name"] == t]
        eff = lambda op: len({o["change"]["change_id"] for o in mine if o["effective"] and o["change"]["op"] == op})
        rejected = len({o["change"]["change_id"] for o in mine if rejecting & set(o["problems"])})
        assert got[t] == (len(final[t]), eff("insert"), eff("update"), eff("delete"), rejected), t


def test_check_change_log(spark, case):
    root, _, changes, _, outcomes = case
    got = rows_of(q.check_change_log(spark, root))
    want = Counter()
    counts = Counter(c["change_id"] for c in changes)
    first = {}
    for c in changes:
        first.setdefault(c["change_id"], c)
    for cid, n in counts.items():
        if n > 1:
            want[(cid, first[cid]["table_name"], first[cid]["op"], "repeated")] += 1
    for o in outcomes:
        c = o["change"]
        for p in o["problems"]:
            want[(c["change_id"], c["table_name"], c["op"], p)] += 1
    assert got == want


def test_merge_classify(spark, case):
    root, state, _, final, _ = case
    got = rows_of(q.merge_classify(spark, root))
    want = Counter()
    for t in bf.TABLES:
        for k in set(state[t]) | set(final[t]):
            b, a = state[t].get(k), final[t].get(k)
            if b is None:
                status = "inserted"
            elif a is None:
                status = "deleted"
            elif any(b[c] != a[c] for c in bf.VALUES[t]):
                status = "changed"
            else:
                status = "unchanged"
            want[(t, k[0], k[1] if len(k) > 1 else None, status)] += 1
    assert got == want


def test_arrival_order_and_repeats_do_not_matter(spark, data_dir):
    """Reversing arrival order and delivering every change twice gives the same tables."""
    from pyspark.sql import functions as F

    from baize.plans import changelog

    root = f"{data_dir}/sf0.001"
    oltp = q.operational_of(spark, root)
    ch = q.changes_of(spark, root)
    doubled = ch.unionByName(ch).repartition(3).orderBy(F.col("received_at").desc())
    for t in ["customers", "sessions", "session_services"]:
        a = rows_of(changelog.apply_table(t, oltp[t], ch))
        b = rows_of(changelog.apply_table(t, oltp[t], doubled))
        assert a == b


def test_hot_key_spanning_partitions(spark):
    """One key owning most of the log (made-up changes) is sequenced across many partitions."""
    import datetime as dt

    from baize.plans import changelog
    from baize.sources.schemas import CHANGES, OLTP

    base = dt.datetime(2025, 11, 1)
    rows, image = [], lambda i: {f.name: None for f in CHANGES["image"].dataType.fields} | {
        "staffname": f"name {i}", "staffrole": "coach"}
    ops = ["insert", "update", "delete", "delete", "insert", "update", "update", "insert"]
    for i in range(300):
        op = ops[i % len(ops)]
        rows.append((i + 1, i // 3, base + dt.timedelta(minutes=i // 3), base, "staff", op, 7, None,
                     None if op == "delete" else image(i)))
    for j in range(40):
        rows.append((1000 + j, 500 + j, base + dt.timedelta(minutes=j), base, "staff", "update", 100 + j,
                     None, image(1000 + j)))
    changes = spark.createDataFrame(rows, CHANGES)
    table_rows = [(100 + j, f"old {j}", "cleaner", base) for j in range(20)] + [(7, "seven", "coach", base)]
    table = spark.createDataFrame(table_rows, OLTP["staff"].schema)
    state = {"staff": {(r[0],): dict(zip(["staffid", "staffname", "staffrole", "modifiedon"], r)) for r in table_rows}}
    for t in bf.TABLES:
        state.setdefault(t, {})
    want, _ = bf.apply_log(state, [dict(zip([f.name for f in CHANGES.fields], r)) | {
        "image": r[8]} for r in rows])
    previous = {k: spark.conf.get(k) for k in ["spark.sql.shuffle.partitions",
                                               "spark.sql.adaptive.coalescePartitions.enabled"]}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = rows_of(changelog.apply_table("staff", table, changes))
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert got == tuples(want["staff"].values(), ["staffid", "staffname", "staffrole", "modifiedon"])
