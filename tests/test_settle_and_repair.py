"""A settled extract can be normalised and loaded, and a repaired warehouse matches its source."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from baize import queries as q
from baize.plans import changelog, jobs, settle
from baize.sources.schemas import STAGING
from tests import brute_force as bf
from tests.helpers import rows_of, tuples


def _pick(rows: list[dict], column: str):
    given = [(r["start_time"] or dt.datetime.min, r[column]) for r in rows if r[column] is not None]
    return max(given)[1] if given else None


def _settled(rows: list[dict]) -> list[dict]:
    def settle(rows, key, columns):
        groups = {}
        for r in rows:
            k = r[key].rstrip(" ").lower() if isinstance(r[key], str) else r[key]
            groups.setdefault(k, []).append(r)
        return [{**r, **({c: kept[c] for c in columns} if k is not None else {})}
                for k, group in groups.items() for kept in [{c: _pick(group, c) for c in columns}] for r in group]

    rows = settle(rows, "session_id", ["customer_email", "staff_name", "table_number", "start_time", "end_time", "total_time_hours", "amount_billed"])
    rows = [r for r in rows if None not in (r["session_id"], r["customer_email"], r["staff_name"])]
    for key, columns in [("customer_email", ["customer_name", "customer_phone"]), ("staff_name", ["staff_role"]),
                         ("table_number", ["table_type", "hourly_rate"]), ("service_name", ["service_cost"])]:
        rows = settle(rows, key, columns)
    return [r for r in rows if r["table_number"] is None or r["table_type"] is not None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_settled_extract_is_published_and_loaded(spark, data_dir, scratch, folder):
    staging = q.staging_of(spark, f"{data_dir}/{folder}")
    rows = [r.asDict() for r in staging.collect()]
    settled = jobs.settle_extract(spark, staging, f"{scratch}/settled")
    assert rows_of(settled.staging) == tuples(_settled(rows), STAGING.names)
    assert settled.staging.count() + settled.set_aside.count() == len(rows)
    assert settled.set_aside.where("reason is null").isEmpty()
    emails = {}
    for r in rows:
        if r["session_id"] is not None and r["customer_email"] is not None:
            emails.setdefault(str(r["session_id"]), set()).add(r["customer_email"])
    told = settled.corrections.where("key_column = 'session_id' and column_name = 'customer_email'").collect()
    assert {r["key_value"] for r in told} == {k for k, v in emails.items() if len(v) > 1}
    report, published = jobs.normalize_extract(spark, settled.staging, f"{scratch}/operational")
    assert published, report.collect()
    loaded = jobs.full_load_warehouse(spark, jobs.read_published_operational(spark, f"{scratch}/operational"), f"{scratch}/warehouse")
    assert all(r["row_count"] for r in loaded.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_warehouse_matches_its_source(spark, data_dir, scratch, folder):
    root, wh = f"{data_dir}/{folder}", f"{scratch}/warehouse"
    state = bf.read_state(root)
    final, _ = bf.apply_log(state, bf.read_rows(f"{root}/oltp_changes.parquet"))
    target, marks = bf.full_load(state)
    want, _ = bf.sync(target, marks, final)
    for name, build in [("fact_session", lambda: bf.session_rows(final, want)), ("fact_payment", lambda: bf.payment_rows(final, want["fact_session"]))]:
        key, natural = bf.SURROGATE[name], bf.NATURAL[name]
        keys = {r[natural]: r[key] for r in target[name]}
        rows = sorted(build(), key=lambda r: r[natural])
        fresh = iter(range(marks[name] + 1, marks[name] + 1 + len(rows)))
        want[name] = [{**r, key: keys[r[natural]] if r[natural] in keys else next(fresh)} for r in rows]
    costs = {(r["session_key"], r["service_key"]): r["service_cost"] for r in target["fact_session_service"]}
    links = bf.bridge_rows(final, want["fact_session"], want["dim_service"])
    want["fact_session_service"] = [{**r, "service_cost": costs.get((r["session_key"], r["service_key"]), r["service_cost"])} for r in links]

    oltp = q.operational_of(spark, root)
    after = changelog.apply_all(oltp, q.changes_of(spark, root))
    jobs.full_load_warehouse(spark, oltp, wh)
    report = {r["table_name"]: r for r in jobs.repair_warehouse(spark, wh, after).collect()}
    tables, _ = jobs.read_warehouse(spark, wh)
    for name, rows in want.items():
        assert rows_of(tables[name]) == tuples(rows, tables[name].columns), name
        key = [bf.SURROGATE[name]] if name in bf.SURROGATE else [c for c in tables[name].columns if c.endswith("_key")]
        old, new = ({tuple(r[k] for k in key): r for r in t} for t in (target[name], rows))
        kept = set(old) & set(new)
        counts = (len(kept), sum(old[k] != new[k] for k in kept), len(new) - len(kept), len(old) - len(kept))
        assert tuple(report[name])[1:5] == counts, name
    amount = sum((r["amount_billed"] for r in want["fact_session"] if r["amount_billed"] is not None), Decimal(0))
    assert report["fact_session"]["amount_sum"] == amount
    again = jobs.repair_warehouse(spark, wh, after).collect()
    assert Counter((r["updated"], r["inserted"], r["deleted"]) for r in again) == {(0, 0, 0): 8}
    synced = jobs.sync_warehouse(spark, wh, after)
    assert synced.published, "a repaired warehouse blocks nothing"


def test_settling_few_values_leaves_the_rows_where_they_lie(spark, data_dir):
    plan = settle.settle(q.staging_of(spark, f"{data_dir}/sf0.001")).staging._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 4
    assert "hashpartitioning" not in plan
