"""A plain-Python model of normalisation, for small extracts: dictionaries and sets, row by row."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

NOW = dt.datetime(2026, 1, 1)


def fold(value):
    return value.rstrip(" ").lower() if isinstance(value, str) else value


class Extract:
    """The eight operational tables of some staging rows, each a list of dictionaries."""

    def __init__(self, staging: list[dict]):
        self.staging = staging
        customer, customers = self.entity("customerid", customeremail="customer_email", customername="customer_name", customerphone="customer_phone")
        person, staff = self.entity("staffid", staffname="staff_name", staffrole="staff_role")
        kind, types = self.entity("tabletypeid", typename="table_type")
        service, services = self.entity("serviceid", servicename="service_name", servicecost="service_cost")
        tables, sessions, links, paid = set(), set(), set(), defaultdict(list)
        for r in staging:
            email, name, offered = (fold(r[c]) for c in ("customer_email", "staff_name", "service_name"))
            if r["table_number"] is not None and r["table_type"] is not None:
                tables.add((r["table_number"], kind[fold(r["table_type"])], r["hourly_rate"]))
            if email is not None and name is not None:
                visit = (r[c] for c in ("start_time", "end_time", "total_time_hours", "amount_billed"))
                sessions.add((r["session_id"], customer[email], r["table_number"], person[name], *visit))
            if offered is not None:
                links.add((r["session_id"], service[offered]))
            if r["payment_date"] is not None:
                paid[r["session_id"], r["payment_date"], r["payment_amount"], fold(r["payment_status"])].append(r["payment_status"])

        def named(columns: str, rows) -> list[dict]:
            return [dict(zip(columns.split(), row, strict=True), modifiedon=NOW) for row in rows]

        order = sorted(paid, key=lambda k: [(v is not None, v.encode() if isinstance(v, str) else v) for v in k])
        payments = [(i, k[0], k[1].date(), k[2], min(paid[k]) if k[3] is not None else None) for i, k in enumerate(order, 1)]
        self.tables = {
            "customers": customers,
            "staff": staff,
            "tabletypes": types,
            "billiardtables": named("tablenumber tabletypeid hourlyrate", tables),
            "services": services,
            "sessions": named("sessionid customerid tablenumber staffid starttime endtime totaltimehours amountbilled", sessions),
            "session_services": named("sessionid serviceid", links),
            "payments": named("paymentid sessionid paymentdate paymentamount paymentstatus", payments),
        }

    def entity(self, key: str, **columns: str) -> tuple[dict, list[dict]]:
        """Ids by folded name (the first column), and the rows that differ by more than spelling."""
        spelled = defaultdict(list)
        for r in self.staging:
            values = [r[c] for c in columns.values()]
            if values[0] is not None:
                spelled[tuple(map(fold, values))].append(values)
        ids = {name: i for i, name in enumerate(sorted({k[0] for k in spelled}, key=str.encode), 1)}
        kept = {k: [min(v) if v[0] is not None else None for v in zip(*rows, strict=True)] for k, rows in spelled.items()}
        return ids, [{key: ids[k[0]], **dict(zip(columns, values, strict=True)), "modifiedon": NOW} for k, values in kept.items()]

    def repeated_keys(self, keys: dict[str, list[str]]) -> list[tuple]:
        found = []
        for table, key in keys.items():
            for values, n in Counter(tuple(r[c] for c in key) for r in self.tables[table]).items():
                if n > 1 or None in values:
                    found.append((table, *values, *[None] * (2 - len(values)), n))
        return found

    def dangling(self, references: list[tuple[str, str, str, str]]) -> list[tuple]:
        found = []
        for child, column, parent, key in references:
            known = {r[key] for r in self.tables[parent]} | {None}
            found += [(child, column, v, n) for v, n in Counter(r[column] for r in self.tables[child]).items() if v not in known]
        return found

    def dropped(self) -> list[tuple]:
        """Sessions that did not become one: id, no email, no staff name, and their links and payments."""
        kept = {r["sessionid"] for r in self.tables["sessions"]}
        links, payments = (Counter(r["sessionid"] for r in self.tables[t]) for t in ("session_services", "payments"))
        rows = defaultdict(list)
        for r in self.staging:
            rows[r["session_id"]].append(r)
        return [
            (i, *(all(r[c] is None for r in some) for c in ("customer_email", "staff_name")), links[i], payments[i])
            for i, some in rows.items()
            if i not in kept
        ]
