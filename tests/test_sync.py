"""The warehouse sync computed by Spark equals the Python model, and obeys its laws."""

from __future__ import annotations

from collections import Counter

import pytest

from baize import queries as q
from baize.plans import jobs
from baize.sources.schemas import WAREHOUSE
from tests import brute_force as bf
from tests.helpers import rows_of, tuples

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    state = bf.read_state(root)
    final, _ = bf.apply_log(state, bf.read_rows(f"{root}/oltp_changes.parquet"))
    target, hw = bf.full_load(state)
    nxt, next_hw = bf.sync(target, hw, final)
    return root, target, hw, nxt, next_hw, final


SYNCED = {
    "dim_customer": q.sync_dim_customer,
    "dim_staff": q.sync_dim_staff,
    "dim_billiardtable": q.sync_dim_billiardtable,
    "dim_service": q.sync_dim_service,
    "dim_date": q.sync_dim_date,
    "fact_session": q.sync_fact_session,
    "fact_payment": q.sync_fact_payment,
    "fact_session_service": q.sync_fact_session_service,
}


@pytest.mark.parametrize("table", sorted(SYNCED))
def test_next_tables(spark, case, table):
    root, _, _, nxt, _, _ = case
    df = SYNCED[table](spark, root)
    assert df.columns == [f.name for f in WAREHOUSE[table].schema.fields]
    assert rows_of(df) == tuples(nxt[table], df.columns)


def test_identity_keys(spark, case):
    root, target, hw, nxt, _, _ = case
    got = rows_of(q.identity_keys(spark, root))
    want = Counter()
    for t, key in bf.SURROGATE.items():
        old = {r[key] for r in target[t]}
        new = sorted((r for r in nxt[t] if r[key] not in old), key=lambda r: r[bf.NATURAL[t]])
        assert [r[key] for r in new] == list(range(hw[t] + 1, hw[t] + 1 + len(new)))
        for r in new:
            want[(t, r[bf.NATURAL[t]], r[key])] += 1
    assert got == want


RESTRICTIONS = [
    ("dim_customer", "customer_key", "fact_session", "customer_key"),
    ("dim_staff", "staff_key", "fact_session", "staff_key"),
    ("dim_billiardtable", "table_key", "fact_session", "table_key"),
    ("dim_service", "service_key", "fact_session_service", "service_key"),
    ("fact_session", "session_key", "fact_payment", "session_key"),
    ("fact_session", "session_key", "fact_session_service", "session_key"),
]


def _blocked(target, nxt):
    want = Counter()
    for parent, key, child, col in RESTRICTIONS:
        gone = {r[key] for r in target[parent]} - {r[key] for r in nxt[parent]}
        refs = Counter(r[col] for r in nxt[child] if r[col] in gone)
        for k, n in refs.items():
            want[(parent, k, child, n)] += 1
    return want


def test_restricted_deletes(spark, case):
    root, target, _, nxt, _, _ = case
    assert rows_of(q.check_restricted_deletes(spark, root)) == _blocked(target, nxt)


def test_sync_job_report_and_rerun(spark, case, scratch):
    root, target, hw, nxt, next_hw, final = case
    oltp = q.operational_of(spark, root)
    wh = f"{scratch}/warehouse"
    jobs.full_load_warehouse(spark, oltp, wh)
    after = q.after_changes_of(spark, root)
    outcome = jobs.sync_warehouse(spark, wh, after)
    rows = {r["table_name"]: r for r in outcome.report.collect()}
    blocked = _blocked(target, nxt)
    for t in WAREHOUSE:
        key = [bf.SURROGATE[t]] if t in bf.SURROGATE else list(WAREHOUSE[t].key)
        old = {tuple(r[k] for k in key): r for r in target[t]}
        new = {tuple(r[k] for k in key): r for r in nxt[t]}
        kept = set(old) & set(new)
        vals = [c for c in old[next(iter(old))] if c not in key] if old else []
        updated = sum(1 for k in kept if any(old[k][c] != new[k][c] for c in vals)) if t.startswith("dim_") and t != "dim_date" else 0
        n_blocked = len({(p, k) for (p, k, _, _) in blocked if p == t})
        assert tuple(rows[t])[1:] == (len(kept), updated, len(set(new) - kept), len(set(old) - kept), n_blocked), t
    current, current_hw = jobs.read_warehouse(spark, wh)
    if outcome.published:
        assert current_hw == next_hw
        again = jobs.sync_warehouse(spark, wh, after)
        for r in again.report.collect():
            assert (r["updated"], r["inserted"], r["deleted"]) == (0, 0, 0)
    else:
        # A blocked sync publishes nothing: the loaded warehouse stays current.
        assert current_hw == hw


def test_stale_fact_report(spark, case):
    root, _, _, nxt, _, final = case
    reloaded, _ = bf.full_load(final)
    got = rows_of(q.stale_fact_report(spark, root))

    def readable(wh):
        c = {r["customer_key"]: r["customer_id"] for r in wh["dim_customer"]}
        t = {r["table_key"]: r["table_number"] for r in wh["dim_billiardtable"]}
        s = {r["staff_key"]: r["staff_id"] for r in wh["dim_staff"]}
        sv = {r["service_key"]: r["service_id"] for r in wh["dim_service"]}
        fs = {r["session_key"]: r["session_id"] for r in wh["fact_session"]}
        sessions = {r["session_id"]: {"customer_id": c.get(r["customer_key"]),
                                      "table_number": t.get(r["table_key"]),
                                      "staff_id": s.get(r["staff_key"]),
                                      **{k: r[k] for k in ["start_date_key", "end_date_key",
                                                            "total_time_hours", "amount_billed"]}}
                    for r in wh["fact_session"]}
        payments = {r["payment_id"]: {"session_id": fs.get(r["session_key"]),
                                      **{k: r[k] for k in ["payment_date_key", "payment_amount",
                                                            "payment_status"]}}
                    for r in wh["fact_payment"]}
        bridge = {(fs.get(r["session_key"]), sv.get(r["service_key"])): {"service_cost": r["service_cost"]}
                  for r in wh["fact_session_service"]}
        return {"fact_session": sessions, "fact_payment": payments, "fact_session_service": bridge}

    a, b = readable(nxt), readable(reloaded)
    want = Counter()
    for t in a:
        for k in set(a[t]) & set(b[t]):
            if t == "fact_session_service" and (k[0] is None or k[1] is None):
                continue
            for col, v in a[t][k].items():
                if v != b[t][k][col]:
                    ids = k if isinstance(k, tuple) else (k, None)
                    want[(t, ids[0], ids[1], col)] += 1
    assert got == want


def test_replay_batch_by_batch(spark, data_dir, scratch):
    from baize.plans.replay import replay_change_batches

    root = f"{data_dir}/sf0.001"
    changes = bf.read_rows(f"{root}/oltp_changes.parquet")
    wh, hw = bf.replay(bf.read_state(root), changes)
    got = {r["table_name"]: r for r in replay_change_batches(
        spark, q.operational_of(spark, root), q.changes_of(spark, root), f"{scratch}/replay").collect()}
    for t, rows in wh.items():
        assert got[t]["row_count"] == len(rows), t
        if t in bf.SURROGATE:
            assert got[t]["high_water"] == hw[t], t
    amounts = {"fact_session": "amount_billed", "fact_payment": "payment_amount",
               "fact_session_service": "service_cost"}
    for t, c in amounts.items():
        assert got[t]["amount_sum"] == sum(r[c] for r in wh[t] if r[c] is not None), t
