"""The replay equals one sync after each batch, also where syncs are blocked and freed again, and after a stop."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from baize import queries as q
from baize.plans import jobs
from baize.plans.replay import replay_change_batches
from baize.sources.schemas import CHANGES, OLTP
from tests import brute_force as bf
from tests.helpers import rows_of, tuples

IMAGE = {f.name: None for f in CHANGES["image"].dataType.fields}


def _made_up_log(state: dict, batches: int, seed: int) -> list[dict]:
    """Changes made up for the test: a few related rows are deleted, brought back and moved at random."""
    pick = random.Random(seed)
    sessions = sorted(state["sessions"].values(), key=lambda r: r["sessionid"])[:4]
    ids = {r["sessionid"] for r in sessions}
    rows = {
        "sessions": sessions,
        "customers": [r for r in state["customers"].values() if r["customerid"] in {s["customerid"] for s in sessions}],
        "billiardtables": [r for r in state["billiardtables"].values() if r["tablenumber"] == sessions[0]["tablenumber"]],
        "payments": [r for r in state["payments"].values() if r["sessionid"] in ids],
        "session_services": [r for r in state["session_services"].values() if r["sessionid"] in ids],
    }
    rows["services"] = [r for r in state["services"].values() if r["serviceid"] in {s["serviceid"] for s in rows["session_services"]}]
    log = []
    for batch in range(1, batches + 1):
        for _ in range(pick.randint(1, 4)):
            table = pick.choice([*rows, "sessions"])
            row = dict(pick.choice(rows[table]))
            op = pick.choice(["delete", "insert", "insert", "update"])
            if table == "sessions":
                row["customerid"] = pick.choice(rows["customers"])["customerid"]
            if table == "payments":
                row["sessionid"] = pick.choice(sessions)["sessionid"]
            key = [row[k] for k in OLTP[table].key]
            at = dt.datetime(2025, 11, 1) + dt.timedelta(hours=batch)
            log.append({
                "change_id": len(log) + 1, "batch_id": batch, "batch_time": at, "received_at": at, "table_name": table, "op": op,
                "key_id": key[0], "key_id2": key[1] if len(key) > 1 else None,
                "image": None if op == "delete" else IMAGE | {c: row[c] for c in OLTP[table].values if c in IMAGE},
            })
    return log


def _check(spark, root: str, want: tuple[dict, dict]) -> None:
    tables, marks = jobs.read_warehouse(spark, root)
    assert marks == want[1]
    for name, rows in want[0].items():
        assert rows_of(tables[name]) == tuples(rows, tables[name].columns), name


def test_blocked_and_freed_syncs_equal_one_sync_per_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    state, oltp = bf.read_state(root), q.operational_of(spark, root)
    log = _made_up_log(state, 14, seed=9)
    changes = spark.createDataFrame([tuple(c[f] for f in CHANGES.names) for c in log], CHANGES)
    # Syncs are blocked from the sixth batch to the twelfth; the first run ends in between.
    replay_change_batches(spark, oltp, changes.where("batch_id <= 8"), scratch)
    _check(spark, f"{scratch}/warehouse", bf.replay(state, [c for c in log if c["batch_id"] <= 8]))
    replay_change_batches(spark, oltp, changes, scratch)
    _check(spark, f"{scratch}/warehouse", bf.replay(state, log))


def test_jobs_do_not_grow_with_the_batches(spark, data_dir, scratch):
    """Customers made up for the test, a new one with every batch."""
    oltp = q.operational_of(spark, f"{data_dir}/sf0.001")
    at = F.timestamp_seconds(F.lit(1_762_000_000) + F.col("id") * 60)
    image = F.struct(*[(F.concat(F.lit("made up "), "id") if n == "customername" else F.lit(None)).alias(n) for n in IMAGE])
    columns = {
        "change_id": F.col("id"), "batch_id": F.col("id"), "batch_time": at, "received_at": at, "table_name": F.lit("customers"),
        "op": F.lit("insert"), "key_id": F.col("id") + 900_000, "key_id2": F.lit(None), "image": image,
    }
    log = spark.range(150).select(*[columns[f.name].cast(f.dataType).alias(f.name) for f in CHANGES.fields])
    log.write.parquet(f"{scratch}/log")
    before = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)
    replay_change_batches(spark, oltp, spark.read.parquet(f"{scratch}/log"), scratch)
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before < 300
    store = jobs.SnapshotStore(spark, f"{scratch}/warehouse")
    assert store.current()["seq"] == 151
    tables, marks = jobs.read_warehouse(spark, f"{scratch}/warehouse")
    keys = {r["customer_id"]: r["customer_key"] for r in tables["dim_customer"].where("customer_id >= 900000").collect()}
    assert keys == {900_000 + i: marks["dim_customer"] - 149 + i for i in range(150)}
