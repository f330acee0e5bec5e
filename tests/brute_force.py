"""A plain-Python model of the change log, the full load and the sync, for small inputs.

It applies changes one at a time in (batch_time, change_id) order and builds the warehouse with
dictionaries and sorted lists: slow, obvious, and independent of the Spark plans it checks.
"""

from __future__ import annotations

import pyarrow.parquet as pq

TABLES = ["customers", "staff", "tabletypes", "billiardtables", "services", "sessions",
          "session_services", "payments"]
KEYS = {
    "customers": ["customerid"], "staff": ["staffid"], "tabletypes": ["tabletypeid"],
    "billiardtables": ["tablenumber"], "services": ["serviceid"], "sessions": ["sessionid"],
    "session_services": ["sessionid", "serviceid"], "payments": ["paymentid"],
}
VALUES = {
    "customers": ["customername", "customeremail", "customerphone"],
    "staff": ["staffname", "staffrole"],
    "tabletypes": ["typename"],
    "billiardtables": ["tabletypeid", "hourlyrate"],
    "services": ["servicename", "servicecost"],
    "sessions": ["customerid", "tablenumber", "staffid", "starttime", "endtime", "totaltimehours",
                 "amountbilled"],
    "session_services": [],
    "payments": ["sessionid", "paymentdate", "paymentamount", "paymentstatus"],
}
RESTAMPED = {"customers", "staff", "billiardtables", "services", "sessions", "payments"}
OPS = ("insert", "update", "delete")


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def read_state(root: str) -> dict[str, dict[tuple, dict]]:
    state = {}
    for t in TABLES:
        state[t] = {tuple(r[k] for k in KEYS[t]): r for r in read_rows(f"{root}/oltp_{t}.parquet")}
    return state


def apply_log(state: dict, changes: list[dict]):
    """Apply changes in order.  Returns (final state, per-change outcomes)."""
    state = {t: {k: dict(v) for k, v in rows.items()} for t, rows in state.items()}
    once = {}
    for ch in changes:
        once.setdefault(ch["change_id"], ch)
    outcomes = []
    for ch in sorted(once.values(), key=lambda c: (c["batch_time"], c["change_id"])):
        t, op, img = ch["table_name"], ch["op"], ch["image"]
        probs = []
        if t not in state:
            probs.append("unknown_table")
            if op not in OPS:
                probs.append("unknown_op")
            if op in ("insert", "update") and img is None:
                probs.append("no_image")
            outcomes.append({"change": ch, "problems": probs, "effective": False})
            continue
        k = (ch["key_id"],) if len(KEYS[t]) == 1 else (ch["key_id"], ch["key_id2"])
        present = k in state[t]
        if op not in OPS:
            probs.append("unknown_op")
        if op in ("insert", "update") and img is None:
            probs.append("no_image")
        if op == "insert" and present:
            probs.append("insert_existing")
        if op == "update" and not present:
            probs.append("update_missing")
        if op == "delete" and not present:
            probs.append("delete_missing")
        effective = False
        if op == "insert" and img is not None and not present:
            row = dict(zip(KEYS[t], k))
            row.update({c: img[c] for c in VALUES[t]})
            row["modifiedon"] = ch["batch_time"]
            state[t][k] = row
            effective = True
        elif op == "update" and img is not None and present:
            row = state[t][k]
            row.update({c: img[c] for c in VALUES[t]})
            if t in RESTAMPED:
                row["modifiedon"] = ch["batch_time"]
            effective = True
        elif op == "delete" and present:
            del state[t][k]
            effective = True
        outcomes.append({"change": ch, "problems": probs, "effective": effective})
    return state, outcomes


def date_key(d) -> int | None:
    return None if d is None else d.year * 10000 + d.month * 100 + d.day


def full_load(state: dict) -> tuple[dict[str, list[dict]], dict[str, int]]:
    """The warehouse built from empty, with its high-water marks."""
    wh: dict[str, list[dict]] = {}

    def numbered(rows, key, natural):
        rows = sorted(rows, key=lambda r: r[natural])
        for i, r in enumerate(rows, 1):
            r[key] = i
        return rows

    wh["dim_customer"] = numbered(
        [{"customer_id": r["customerid"], "customer_name": r["customername"],
          "customer_email": r["customeremail"], "customer_phone": r["customerphone"]}
         for r in state["customers"].values()], "customer_key", "customer_id")
    wh["dim_staff"] = numbered(
        [{"staff_id": r["staffid"], "staff_name": r["staffname"], "staff_role": r["staffrole"]}
         for r in state["staff"].values()], "staff_key", "staff_id")
    wh["dim_billiardtable"] = numbered(dimension_tables(state), "table_key", "table_number")
    wh["dim_service"] = numbered(
        [{"service_id": r["serviceid"], "service_name": r["servicename"],
          "service_cost": r["servicecost"]} for r in state["services"].values()],
        "service_key", "service_id")
    wh["dim_date"] = dates(state)
    wh["fact_session"] = numbered(session_rows(state, wh), "session_key", "session_id")
    wh["fact_payment"] = numbered(payment_rows(state, wh["fact_session"]), "payment_key", "payment_id")
    wh["fact_session_service"] = bridge_rows(state, wh["fact_session"], wh["dim_service"])
    hw = {t: max((r[k] for r in wh[t]), default=0) for t, k in SURROGATE.items()}
    return wh, hw


SURROGATE = {"dim_customer": "customer_key", "dim_staff": "staff_key",
             "dim_billiardtable": "table_key", "dim_service": "service_key",
             "fact_session": "session_key", "fact_payment": "payment_key"}
NATURAL = {"dim_customer": "customer_id", "dim_staff": "staff_id",
           "dim_billiardtable": "table_number", "dim_service": "service_id",
           "fact_session": "session_id", "fact_payment": "payment_id"}


def dimension_tables(state):
    types = {}
    for r in state["tabletypes"].values():
        types.setdefault(r["tabletypeid"], []).append(r["typename"])
    out = []
    for r in state["billiardtables"].values():
        for name in types.get(r["tabletypeid"], []) if r["tabletypeid"] is not None else []:
            out.append({"table_number": r["tablenumber"], "table_type": name,
                        "hourly_rate": r["hourlyrate"]})
    return out


def dates(state):
    ds = set()
    for r in state["sessions"].values():
        for c in ("starttime", "endtime"):
            if r[c] is not None:
                ds.add(r[c].date())
    for r in state["payments"].values():
        if r["paymentdate"] is not None:
            ds.add(r["paymentdate"])
    return [{"date_key": date_key(d), "full_date": d, "cal_year": d.year, "cal_month": d.month,
             "cal_day": d.day} for d in ds]


def session_rows(state, dims):
    c = {r["customer_id"]: r["customer_key"] for r in dims["dim_customer"]}
    t = {r["table_number"]: r["table_key"] for r in dims["dim_billiardtable"]}
    s = {r["staff_id"]: r["staff_key"] for r in dims["dim_staff"]}
    out = []
    for r in state["sessions"].values():
        if r["customerid"] in c and r["tablenumber"] in t and r["staffid"] in s:
            out.append({
                "session_id": r["sessionid"], "customer_key": c[r["customerid"]],
                "table_key": t[r["tablenumber"]], "staff_key": s[r["staffid"]],
                "start_date_key": date_key(r["starttime"]), "end_date_key": date_key(r["endtime"]),
                "total_time_hours": r["totaltimehours"], "amount_billed": r["amountbilled"],
            })
    return out


def payment_rows(state, fact_session):
    fs = {r["session_id"]: r["session_key"] for r in fact_session}
    return [
        {"payment_id": r["paymentid"], "session_key": fs[r["sessionid"]],
         "payment_date_key": date_key(r["paymentdate"]), "payment_amount": r["paymentamount"],
         "payment_status": r["paymentstatus"]}
        for r in state["payments"].values() if r["sessionid"] in fs
    ]


def bridge_rows(state, fact_session, dim_service):
    fs = {r["session_id"]: r["session_key"] for r in fact_session}
    ds = {r["service_id"]: r for r in dim_service}
    return [
        {"session_key": fs[r["sessionid"]], "service_key": ds[r["serviceid"]]["service_key"],
         "service_cost": ds[r["serviceid"]]["service_cost"]}
        for r in state["session_services"].values() if r["sessionid"] in fs and r["serviceid"] in ds
    ]


def sync(target: dict, hw: dict, state: dict):
    """The next warehouse and high-water marks, merging ``state`` into ``target``."""
    nxt: dict[str, list[dict]] = {}
    hw = dict(hw)
    fresh_dims, _ = full_load(state)
    for name in ["dim_customer", "dim_staff", "dim_billiardtable", "dim_service"]:
        key, nat = SURROGATE[name], NATURAL[name]
        old = {r[nat]: r[key] for r in target[name]}
        src = [{k: v for k, v in r.items() if k != key} for r in fresh_dims[name]]
        rows, new = [], []
        for r in src:
            if r[nat] in old:
                rows.append({**r, key: old[r[nat]]})
            else:
                new.append(r)
        for i, r in enumerate(sorted(new, key=lambda r: r[nat]), hw[name] + 1):
            rows.append({**r, key: i})
        hw[name] = max([hw[name]] + [r[key] for r in rows])
        nxt[name] = rows
    src_dates = {r["date_key"]: r for r in dates(state)}
    nxt["dim_date"] = list(src_dates.values()) + [r for r in target["dim_date"] if r["date_key"] not in src_dates]

    def facts(name, src, match):
        key = SURROGATE.get(name)
        ids = {tuple(r[m] for m in match) for r in src}
        old = {tuple(r[m] for m in match) for r in target[name]}
        rows = [r for r in target[name] if tuple(r[m] for m in match) in ids]
        new = sorted([r for r in src if tuple(r[m] for m in match) not in old],
                     key=lambda r: tuple(r[m] for m in match))
        if key:
            for i, r in enumerate(new, hw[name] + 1):
                rows.append({**r, key: i})
            hw[name] = max([hw[name]] + [r[key] for r in rows])
        else:
            rows.extend(new)
        return rows

    nxt["fact_session"] = facts("fact_session", session_rows(state, nxt), ["session_id"])
    nxt["fact_payment"] = facts("fact_payment", payment_rows(state, nxt["fact_session"]), ["payment_id"])
    nxt["fact_session_service"] = facts(
        "fact_session_service",
        bridge_rows(state, nxt["fact_session"], nxt["dim_service"]),
        ["session_key", "service_key"],
    )
    return nxt, hw


RESTRICTIONS = [
    ("dim_customer", "customer_key", "fact_session", "customer_key"),
    ("dim_staff", "staff_key", "fact_session", "staff_key"),
    ("dim_billiardtable", "table_key", "fact_session", "table_key"),
    ("dim_service", "service_key", "fact_session_service", "service_key"),
    ("fact_session", "session_key", "fact_payment", "session_key"),
    ("fact_session", "session_key", "fact_session_service", "session_key"),
]


def blocked(target: dict, nxt: dict) -> bool:
    """True when the sync deletes a row that the next snapshot still references."""
    for parent, key, child, col in RESTRICTIONS:
        gone = {r[key] for r in target[parent]} - {r[key] for r in nxt[parent]}
        if any(r[col] in gone for r in nxt[child]):
            return True
    return False


def replay(state: dict, changes: list[dict]):
    """Apply each batch in (batch_time, batch_id) order, syncing after each; keep blocked ones out."""
    wh, hw = full_load(state)
    batches = sorted({(c["batch_time"], c["batch_id"]) for c in changes})
    for _, batch_id in batches:
        state, _ = apply_log(state, [c for c in changes if c["batch_id"] == batch_id])
        nxt, next_hw = sync(wh, hw, state)
        if not blocked(wh, nxt):
            wh, hw = nxt, next_hw
    return wh, hw
