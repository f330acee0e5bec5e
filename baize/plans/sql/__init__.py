"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each entry reads the export tables as views named after their files (``flat_extract``,
``oltp_customers``, …) and returns the rows the query of the same name must return.  The SQL is
written independently of the Spark plans (window ranks instead of range-partitioned keys) and is
used by the tests to check them.  Shared steps (the typed staging rows and the numbered entities)
are common table expressions.
"""

from __future__ import annotations

# Load time of the named queries (one literal per run).
NOW = "TIMESTAMP '2026-01-01 00:00:00'"

TIME_RE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?'"
DATE_RE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _ts(c: str) -> str:
    return f"try_cast(replace({c}, 'T', ' ') AS TIMESTAMP)"


def _time_ok(c: str) -> str:
    return f"({c} IS NULL OR (regexp_full_match({c}, {TIME_RE}) AND {_ts(c)} IS NOT NULL))"


def _date_ok(c: str) -> str:
    return (
        f"({c} IS NULL OR ((regexp_full_match({c}, {TIME_RE}) OR regexp_full_match({c}, {DATE_RE}))"
        f" AND {_ts(c)} IS NOT NULL))"
    )


TEXT_LIMITS = {
    "customer_name": 255, "customer_email": 255, "customer_phone": 50, "staff_name": 255,
    "staff_role": 100, "table_type": 50, "service_name": 100, "payment_status": 50,
}
MONEY = ["hourly_rate", "amount_billed", "service_cost", "payment_amount"]


def _fails() -> list[tuple[str, str, str]]:
    out = []
    for c, n in TEXT_LIMITS.items():
        out.append((c, "too_long", f"coalesce(length({c}) > {n}, false)"))
    for c in MONEY:
        out.append((c, "overflow", f"coalesce(abs({c}) >= 100000000, false)"))
    for c in ["start_time", "end_time"]:
        out.append((c, "unparseable", f"NOT {_time_ok(c)}"))
    out.append(("payment_date", "unparseable", f"NOT {_date_ok('payment_date')}"))
    return sorted(out)


CONFORMS = " AND ".join(f"NOT ({cond})" for _, _, cond in _fails())

STAGING_CTE = f"""
staging AS (
  SELECT session_id, customer_name, customer_email, customer_phone, staff_name, staff_role,
         table_number, table_type, hourly_rate::DECIMAL(10,2) AS hourly_rate,
         {_ts('start_time')} AS start_time, {_ts('end_time')} AS end_time, total_time_hours,
         amount_billed::DECIMAL(10,2) AS amount_billed, service_name,
         service_cost::DECIMAL(10,2) AS service_cost, {_ts('payment_date')} AS payment_date,
         payment_amount::DECIMAL(10,2) AS payment_amount, payment_status
  FROM flat_extract
  WHERE {CONFORMS}
)"""


def fold(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


ENTITY_CTES = f"""
customers AS (
  SELECT dense_rank() OVER (ORDER BY fe) AS customerid, customername, customeremail,
         customerphone, {NOW} AS modifiedon
  FROM (SELECT {fold('customer_name')} fn, {fold('customer_email')} fe, {fold('customer_phone')} fp,
               min(customer_name) customername, min(customer_email) customeremail,
               min(customer_phone) customerphone
        FROM staging WHERE customer_email IS NOT NULL GROUP BY 1, 2, 3)
),
staff AS (
  SELECT dense_rank() OVER (ORDER BY fn) AS staffid, staffname, staffrole, {NOW} AS modifiedon
  FROM (SELECT {fold('staff_name')} fn, {fold('staff_role')} fr, min(staff_name) staffname,
               min(staff_role) staffrole
        FROM staging WHERE staff_name IS NOT NULL GROUP BY 1, 2)
),
tabletypes AS (
  SELECT dense_rank() OVER (ORDER BY ft) AS tabletypeid, typename, {NOW} AS modifiedon
  FROM (SELECT {fold('table_type')} ft, min(table_type) typename
        FROM staging WHERE table_type IS NOT NULL GROUP BY 1)
),
services AS (
  SELECT dense_rank() OVER (ORDER BY fn) AS serviceid, servicename, servicecost, {NOW} AS modifiedon
  FROM (SELECT {fold('service_name')} fn, service_cost servicecost, min(service_name) servicename
        FROM staging WHERE service_name IS NOT NULL GROUP BY 1, 2)
),
payments AS (
  SELECT row_number() OVER (ORDER BY session_id NULLS FIRST, payment_date NULLS FIRST,
                                     payment_amount NULLS FIRST, fs NULLS FIRST) AS paymentid,
         session_id AS sessionid, CAST(payment_date AS DATE) AS paymentdate,
         payment_amount AS paymentamount, paymentstatus, {NOW} AS modifiedon
  FROM (SELECT session_id, payment_date, payment_amount, {fold('payment_status')} fs,
               min(payment_status) paymentstatus
        FROM staging WHERE payment_date IS NOT NULL GROUP BY 1, 2, 3, 4)
)"""

OLTP_NAMES = ["customers", "staff", "tabletypes", "billiardtables", "services", "sessions",
              "session_services", "payments"]
PRIMARY_KEYS = {
    "customers": ["customerid"], "staff": ["staffid"], "tabletypes": ["tabletypeid"],
    "billiardtables": ["tablenumber"], "services": ["serviceid"], "sessions": ["sessionid"],
    "session_services": ["sessionid", "serviceid"], "payments": ["paymentid"],
}
REFERENCES = [
    ("billiardtables", "tabletypeid", "tabletypes", "tabletypeid"),
    ("sessions", "customerid", "customers", "customerid"),
    ("sessions", "tablenumber", "billiardtables", "tablenumber"),
    ("sessions", "staffid", "staff", "staffid"),
    ("session_services", "sessionid", "sessions", "sessionid"),
    ("session_services", "serviceid", "services", "serviceid"),
    ("payments", "sessionid", "sessions", "sessionid"),
]


def _pk_sql() -> str:
    parts = []
    for t, key in PRIMARY_KEYS.items():
        k2 = key[1] if len(key) > 1 else "NULL"
        nulls = " OR ".join(f"{k} IS NULL" for k in key)
        parts.append(
            f"SELECT '{t}' AS table_name, {key[0]}::BIGINT AS key_id, {k2}::BIGINT AS key_id2, "
            f"count(*)::BIGINT AS n_rows FROM {t} GROUP BY {', '.join(key)} "
            f"HAVING count(*) > 1 OR {nulls}"
        )
    return "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for t, c in [("customers", "customeremail"), ("tabletypes", "typename")]:
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, min({c}) AS value, "
            f"count(*)::BIGINT AS n_rows FROM {t} GROUP BY {fold(c)} HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    parts = []
    for child, col, parent, pcol in REFERENCES:
        parts.append(
            f"SELECT '{child}' AS child_table, '{col}' AS column_name, {col}::BIGINT AS key_value, "
            f"count(*)::BIGINT AS n_rows FROM {child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} "
            f"WHERE {pcol} IS NOT NULL) GROUP BY {col}"
        )
    return "\nUNION ALL\n".join(parts)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def _oltp_views() -> str:
    return ",\n".join(f"{t} AS (SELECT * FROM oltp_{t})" for t in OLTP_NAMES)


def _domain_sql() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, '{v}' AS violation, "
        f"count(*) FILTER (WHERE {cond})::BIGINT AS n_rows FROM flat_extract"
        for c, v, cond in _fails()
    ]
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE n_rows > 0"


def _quarantine_sql() -> str:
    flags = ", ".join(f"CASE WHEN {cond} THEN '{c}' END" for c, _, cond in _fails())
    return (
        "SELECT * FROM (SELECT *, list_filter([" + flags + "], lambda x: x IS NOT NULL) AS failed "
        "FROM flat_extract) WHERE len(failed) > 0"
    )


def _norm(name: str, cols: str = "*") -> str:
    return _with(STAGING_CTE, ENTITY_CTES) + f"SELECT {cols} FROM {name}"


def _folding_sql() -> str:
    cols = list(TEXT_LIMITS)
    unpivot = "\nUNION\n".join(
        f"SELECT '{c}' AS column_name, {c} AS spelling FROM staging WHERE {c} IS NOT NULL" for c in cols
    )
    return _with(STAGING_CTE) + f"""
SELECT column_name, {fold('spelling')} AS folded_value, count(*)::BIGINT AS spellings,
       min(spelling) AS kept
FROM ({unpivot})
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def _email_keys_sql() -> str:
    return _with(STAGING_CTE) + f"""
SELECT dense_rank() OVER (ORDER BY fe) AS customerid, email, n::BIGINT AS n_rows
FROM (SELECT {fold('customer_email')} fe, min(customer_email) email, count(*) n
      FROM staging WHERE customer_email IS NOT NULL GROUP BY 1)
"""


def oracle_queries() -> dict[str, str]:
    """Query name → SQL text."""
    return {
        "check_extract_domains": _domain_sql(),
        "extract_quarantine": _quarantine_sql(),
        "ingest_extract": _with(STAGING_CTE) + "SELECT * FROM staging",
        "norm_customers": _norm("customers"),
        "norm_staff": _norm("staff"),
        "norm_tabletypes": _norm("tabletypes"),
        "norm_services": _norm("services"),
        "norm_payments": _norm("payments"),
        "customer_email_keys": _email_keys_sql(),
        "text_folding_variants": _folding_sql(),
        "check_normalized_unique": _with(STAGING_CTE, ENTITY_CTES) + _unique_sql(),
        "check_oltp_primary_keys": _with(_oltp_views()) + _pk_sql(),
        "check_oltp_unique": _with(_oltp_views()) + _unique_sql(),
        "check_oltp_foreign_keys": _with(_oltp_views()) + _fk_sql(),
    }
