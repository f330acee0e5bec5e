"""Dimension history and reports equal plain Python models."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations
from math import prod

import pytest

from baize import queries as q
from baize.plans import reports
from baize.plans.history import ATTRIBUTES, HISTORY
from baize.sources.schemas import OLTP
from tests import brute_force as bf
from tests.helpers import rows_of, tuples


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_loading_the_dimensions_after_every_batch(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    state = {t: r if t not in ("sessions", "payments", "session_services") else {} for t, r in bf.read_state(root).items()}
    tables = {"customers", "staff", "tabletypes", "billiardtables", "services"}
    changes = [c for c in bf.read_rows(f"{root}/oltp_changes.parquet") if c["table_name"] in tables]
    open_versions, want = {}, []
    for time in [None, *sorted({c["batch_time"] for c in changes})]:
        if time is not None:
            state, _ = bf.apply_log(state, [c for c in changes if c["batch_time"] == time])
        loaded, _ = bf.full_load(state)
        now = {}
        for name in ("dim_customer", "dim_staff", "dim_billiardtable", "dim_service"):
            for r in loaded[name]:
                now[name, r[bf.NATURAL[name]]] = {a: r.get(a) for a in ATTRIBUTES}
        for key in set(open_versions) | set(now):
            since, values = open_versions.get(key, (None, None))
            if values != now.get(key):
                if values is not None:
                    want.append({"table_name": key[0], "natural_key": key[1], "valid_from": since, "valid_to": time, **values})
                open_versions.pop(key, None)
                if key in now:
                    open_versions[key] = (time, now[key])
    want += [{"table_name": k[0], "natural_key": k[1], "valid_from": s, "valid_to": None, **v} for k, (s, v) in open_versions.items()]
    assert rows_of(q.dimension_history(spark, root)) == tuples(want, HISTORY.names)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_historical_sessions_keep_the_values_of_their_time(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    state, _ = bf.apply_log(bf.read_state(root), bf.read_rows(f"{root}/oltp_changes.parquet"))
    versions, links = {}, {}
    for r in q.dimension_history(spark, root).collect():
        versions.setdefault((r.table_name, r.natural_key), []).append(r)
    for r in state["session_services"].values():
        links.setdefault(r["sessionid"], []).append(r["serviceid"])

    def at(table: str, key, time):
        known = sorted(versions.get((table, key), []), key=lambda v: v.valid_from or dt.datetime.min)
        held = [v for v in known if time is not None and (v.valid_from or dt.datetime.min) <= time]
        return (held[-1:] or known[:1] or [None])[0]

    want = []
    for s in state["sessions"].values():
        of = [at(t, s[c], s["starttime"]) for t, c in (("dim_customer", "customerid"), ("dim_staff", "staffid"), ("dim_billiardtable", "tablenumber"))]
        if None not in of:
            services = [v for v in (at("dim_service", i, s["starttime"]) for i in links.get(s["sessionid"], [])) if v]
            total = sum((v.service_cost or Decimal(0) for v in services), Decimal(0))
            want.append((s["sessionid"], of[0].customer_name, of[0].customer_phone, of[1].staff_role, of[2].table_type, of[2].hourly_rate,
                         len(services), total, s["amountbilled"]))
    df = q.load_historical_warehouse(spark, root)
    assert rows_of(df) == tuples([dict(zip(df.columns, w, strict=True)) for w in want], df.columns) and want


def test_retention_counts_each_customer_once_a_month(spark, data_dir):
    months, first = {}, {}
    for r in bf.read_state(f"{data_dir}/odd")["sessions"].values():
        if r["customerid"] is not None and r["starttime"] is not None:
            month = r["starttime"].date().replace(day=1)
            months.setdefault((r["customerid"], month), []).append(r["amountbilled"] or Decimal(0))
            first[r["customerid"]] = min(month, first.get(r["customerid"], month))
    sums = {}
    for (customer, month), amounts in months.items():
        start = first[customer]
        row = sums.setdefault((start, (month.year - start.year) * 12 + month.month - start.month), [0, 0, Decimal(0)])
        for i, n in enumerate((1, len(amounts), sum(amounts, Decimal(0)))):
            row[i] += n
    sizes = Counter(first.values())
    df = q.customer_retention(spark, f"{data_dir}/odd")
    assert df.columns == ["cohort_month", "months_since", "cohort_size", "active", "sessions", "revenue"]
    assert rows_of(df) == tuples([dict(zip(df.columns, (*k, sizes[k[0]], *v), strict=True)) for k, v in sums.items()], df.columns) and sums


def test_services_sold_together(spark, data_dir):
    baskets = {}
    for r in bf.read_state(f"{data_dir}/odd")["session_services"].values():
        baskets.setdefault(r["sessionid"], set()).add(r["serviceid"])
    counts, n = Counter(c for b in baskets.values() for k in range(1, len(b) + 1) for c in combinations(sorted(b), k)), len(baskets)
    want = {c: (m, m / n, m / n / prod(counts[i,] / n for i in c)) for c, m in counts.items() if len(c) > 1 and m * 1000 >= n}
    got = {tuple(r.services): tuple(r)[1:] for r in q.services_sold_together(spark, f"{data_dir}/odd").collect()}
    assert got.keys() == want.keys() and want
    assert all(got[c] == pytest.approx(want[c]) for c in want)


def _occupancy(sessions: list[tuple]) -> Counter:
    """Minute by minute, for sessions that begin and end on whole minutes."""
    minutes, seen = {}, {}
    for i, (table, start, end) in enumerate(sessions):
        at = start
        while table is not None and start and end and at < end:
            minutes.setdefault((table, at.date()), Counter())[at] += 1
            seen.setdefault((table, at.date()), set()).add(i)
            at += dt.timedelta(minutes=1)
    return Counter((*k, len(seen[k]), round(len(m) / 60, 9), round(sum(n > 1 for n in m.values()) / 60, 9)) for k, m in minutes.items())


def test_occupancy_of_touching_nested_and_long_sessions(spark):
    day = dt.datetime(2025, 3, 1)
    hours = [(1, 10, 12), (1, 12, 13), (1, 12.5, 12.75), (1, 12.5, 14), (2, 20, 24), (2, 24, 25), (2, 30, 80), (3, 5, 5), (3, 6, 5),
             (None, 1, 2), (4, None, 3), (4, 3, None), (5, 1, 2), (5, 1, 2), (5, 1, 2)]
    sessions = [(t, *[None if h is None else day + dt.timedelta(hours=h) for h in (a, b)]) for t, a, b in hours]
    rows = [(i, None, t, None, a, b, None, None, None) for i, (t, a, b) in enumerate(sessions)]
    assert rows_of(reports.table_occupancy(spark.createDataFrame(rows, OLTP["sessions"].schema))) == _occupancy(sessions)


def test_unpaid_sessions(spark, data_dir):
    state = bf.read_state(f"{data_dir}/odd")
    paid = Counter()
    for r in state["payments"].values():
        if (r["paymentstatus"] or "").rstrip(" ").lower() == "paid":
            paid[r["sessionid"]] += r["paymentamount"] or 0
    want = []
    for r in state["sessions"].values():
        if r["amountbilled"] is not None and r["amountbilled"] > paid[r["sessionid"]]:
            have = Decimal(paid[r["sessionid"]])
            want.append({**r, "paid": have, "due": r["amountbilled"] - have})
    df = q.unpaid_sessions(spark, f"{data_dir}/odd")
    assert df.columns == ["sessionid", "customerid", "amountbilled", "paid", "due"]
    assert rows_of(df) == tuples(want, df.columns) and want


def test_revenue_counts_each_session_once_and_payments_in_their_own_month(spark, data_dir):
    root = f"{data_dir}/odd"
    wh, _ = bf.full_load(bf.read_state(root))
    types = {r["table_key"]: r["table_type"] for r in wh["dim_billiardtable"]}
    roles = {r["staff_key"]: r["staff_role"] for r in wh["dim_staff"]}
    of = {r["session_key"]: (types[r["table_key"]], roles[r["staff_key"]]) for r in wh["fact_session"]}
    sums = {}
    for i, rows, date, amount in [(0, wh["fact_session"], "start_date_key", "amount_billed"), (2, wh["fact_payment"], "payment_date_key", "payment_amount")]:
        for r in rows:
            if i == 0 or (r["payment_status"] or "").rstrip(" ").lower() == "paid":
                d = r[date]
                group = sums.setdefault((d and d // 10000, d and d // 100 % 100, *of[r["session_key"]]), [0, Decimal(0), 0, Decimal(0)])
                group[i] += 1
                group[i + 1] += r[amount] or 0
    columns = ["cal_year", "cal_month", "table_type", "staff_role", "sessions", "session_revenue", "payments", "payment_revenue"]
    df = q.warehouse_revenue_by_month(spark, root)
    assert df.columns == columns
    assert rows_of(df) == tuples([dict(zip(columns, [*k, *v], strict=True)) for k, v in sums.items()], columns)
