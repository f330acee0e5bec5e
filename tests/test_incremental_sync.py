"""The sync of touched rows equals the full sync, publishes row changes, and takes late batches in order."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from baize import queries as q
from baize.plans import changelog, incremental, jobs
from baize.plans.replay import replay_change_batches
from baize.sources.schemas import WAREHOUSE, WAREHOUSE_ORDER
from tests import brute_force as bf
from tests.helpers import _norm, rows_of, tuples

AMOUNT = {"dim_billiardtable": "hourly_rate", "dim_service": "service_cost", "fact_session": "amount_billed",
          "fact_payment": "payment_amount", "fact_session_service": "service_cost"}


def _differences(target, nxt) -> Counter:
    """Every warehouse row that two modelled warehouses do not share."""
    want = Counter()
    for t in WAREHOUSE_ORDER:
        key = WAREHOUSE[t].key
        old, new = ({tuple(r[k] for k in key): r for r in wh[t]} for wh in (target, nxt))
        for k in set(old) | set(new):
            if k in old and k in new:
                if old[k] == new[k] or t not in ("dim_customer", "dim_staff", "dim_billiardtable", "dim_service"):
                    continue
                action = "update"
            else:
                action = "insert" if k in new else "delete"
            row = new.get(k) or old[k]
            want[(t, action, k[0], k[1] if len(k) > 1 else None, _norm(row[AMOUNT[t]]) if t in AMOUNT else None)] += 1
    return want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_rows_equal_the_full_sync(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    state = bf.read_state(root)
    final, _ = bf.apply_log(state, bf.read_rows(f"{root}/oltp_changes.parquet"))
    target, high_water = bf.full_load(state)
    nxt, _ = bf.sync(target, high_water, final)
    assert rows_of(q.incremental_sync_warehouse(spark, root)) == _differences(target, nxt)


def test_published_row_changes_read_back_as_the_next_warehouse(spark, data_dir, scratch):
    """Inserts and updates alone block nothing, so both syncs publish; the second builds on the first."""
    root, wh = f"{data_dir}/sf0.001", f"{scratch}/warehouse"
    oltp = q.operational_of(spark, root)
    jobs.full_load_warehouse(spark, oltp, wh)
    state = bf.read_state(root)
    target, high_water = bf.full_load(state)
    for ops in (["insert"], ["insert", "update"]):
        changes = q.changes_of(spark, root).where(F.col("op").isin(ops))
        after = changelog.apply_all(oltp, changes)
        outcome = jobs.sync_touched_rows(spark, wh, after, incremental.touched_by(changes, after))
        assert outcome.published
        final, _ = bf.apply_log(state, [c for c in bf.read_rows(f"{root}/oltp_changes.parquet") if c["op"] in ops])
        target, high_water = bf.sync(target, high_water, final)
        tables, marks = jobs.read_warehouse(spark, wh)
        assert marks == high_water
        for name, rows in target.items():
            assert rows_of(tables[name]) == tuples(rows, tables[name].columns), name
    again = jobs.sync_touched_rows(spark, wh, after, incremental.touched_by(changes, after))
    assert again.published and all(tuple(r)[1:] == (0, 0, 0, 0) for r in again.report.collect())
    full = jobs.sync_warehouse(spark, wh, after)
    assert full.published and all((r["updated"], r["inserted"], r["deleted"]) == (0, 0, 0) for r in full.report.collect())


def test_late_batch_does_not_undo_later_ones(spark, data_dir, scratch):
    """Staff changes made up for the test: the batch of the second day arrives after the third's."""
    from baize.sources.schemas import CHANGES

    oltp = q.operational_of(spark, f"{data_dir}/sf0.001")
    one = oltp["staff"].orderBy("staffid").first()["staffid"]
    image = {f.name: None for f in CHANGES["image"].dataType.fields}
    rows = [
        (day, day, dt.datetime(2025, 11, day), dt.datetime(2025, 11, day), "staff", op, key, None, image | {"staffname": name})
        for day, op, key, name in [(1, "update", one, "first"), (2, "insert", 900001, "new"), (3, "update", 900001, "renamed"), (4, "update", one, "last")]
    ]
    log = spark.createDataFrame(rows, CHANGES)
    replay_change_batches(spark, oltp, log.where("batch_id <> 2"), scratch)
    replay_change_batches(spark, oltp, log, scratch)
    tables, _ = jobs.read_warehouse(spark, f"{scratch}/warehouse")
    names = {r["staff_id"]: r["staff_name"] for r in tables["dim_staff"].collect()}
    assert (names[one], names[900001]) == ("last", "renamed")
