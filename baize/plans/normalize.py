"""Normalisation: the flat staging rows → eight operational (3NF) tables.

Entities are extracted by grouping on folded attributes and numbered by dense rank of their
folded natural key; links and transactions swap text keys for those ids through equi-joins.
Every table is deduplicated *before* it joins a lookup (the extract repeats a session once per
service and payment), so the joins shuffle distinct tuples, not raw rows.  Conflicts such as one
email with two phones are kept as two rows with one id and left for the checks to report; no
survivor is ever picked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baize.functions.text import fold
from baize.operators.keys import dense_keys, row_keys
from baize.operators.quality import check_foreign_key, check_primary_key, check_unique_folded
from baize.session import in_parallel
from baize.sources.schemas import NORMALISED, OLTP, OLTP_REFERENCES

# Load time used when a caller gives none: one literal for the whole run.
DEFAULT_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)


def _now(now: dt.datetime | None) -> Column:
    return F.lit(now or DEFAULT_NOW).cast("timestamp_ntz")


def _entity(
    staging: DataFrame,
    natural: str,
    attrs: list[tuple[str, bool]],
    id_col: str,
    names: list[str],
    now: dt.datetime | None,
) -> DataFrame:
    """Distinct folded attribute tuples with a non-null natural key, numbered by that key.

    ``attrs`` lists (column, is_text); text compares folded and keeps its smallest spelling.
    """
    rows = staging.where(F.col(natural).isNotNull())
    group, keep = [], []
    for i, (c, is_text) in enumerate(attrs):
        if is_text:
            group.append(fold(c).alias(f"__f{i}"))
            keep.append(F.min(c).alias(names[i]))
        else:
            group.append(F.col(c).alias(names[i]))
    grouped = rows.groupBy(*group).agg(*keep) if keep else rows.select(*group).distinct()
    natural_i = [c for c, _ in attrs].index(natural)
    order = f"__f{natural_i}"
    keyed = dense_keys(grouped, [order], id_col)
    return keyed.select(id_col, *names, _now(now).alias("modifiedon"))


def customers(staging: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Distinct folded (name, email, phone) with an email; id = dense rank of the folded email."""
    return _entity(
        staging,
        "customer_email",
        [("customer_name", True), ("customer_email", True), ("customer_phone", True)],
        "customerid",
        ["customername", "customeremail", "customerphone"],
        now,
    )


def staff(staging: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Distinct folded (name, role) with a name; id = dense rank of the folded name."""
    return _entity(
        staging,
        "staff_name",
        [("staff_name", True), ("staff_role", True)],
        "staffid",
        ["staffname", "staffrole"],
        now,
    )


def tabletypes(staging: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Distinct folded table types; id = dense rank of the folded type."""
    return _entity(staging, "table_type", [("table_type", True)], "tabletypeid", ["typename"], now)


def services(staging: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Distinct (folded name, cost) with a name; id = dense rank of the folded name."""
    return _entity(
        staging,
        "service_name",
        [("service_name", True), ("service_cost", False)],
        "serviceid",
        ["servicename", "servicecost"],
        now,
    )


def _name_ids(table: DataFrame, text: str, id_col: str) -> DataFrame:
    """Folded natural key → id.  Every spelling of one folded key carries the same id."""
    return table.select(fold(text).alias("__name"), F.col(id_col)).distinct()


def billiardtables(
    staging: DataFrame, types: DataFrame, now: dt.datetime | None = None
) -> DataFrame:
    """Distinct (number, type id, rate) of rows with a number and a known folded type."""
    rows = (
        staging.where(F.col("table_number").isNotNull() & F.col("table_type").isNotNull())
        .select("table_number", fold("table_type").alias("__name"), "hourly_rate")
        .distinct()
    )
    joined = rows.join(_name_ids(types, "typename", "tabletypeid"), "__name")
    return joined.select(
        F.col("table_number").alias("tablenumber"),
        "tabletypeid",
        F.col("hourly_rate").alias("hourlyrate"),
        _now(now).alias("modifiedon"),
    ).distinct()


def sessions(
    staging: DataFrame, custs: DataFrame, staff_: DataFrame, now: dt.datetime | None = None
) -> DataFrame:
    """Distinct sessions whose folded email and staff name resolve; the table number is copied."""
    rows = (
        staging.where(F.col("customer_email").isNotNull() & F.col("staff_name").isNotNull())
        .select(
            "session_id",
            fold("customer_email").alias("__email"),
            "table_number",
            fold("staff_name").alias("__staff"),
            "start_time",
            "end_time",
            "total_time_hours",
            "amount_billed",
        )
        .distinct()
    )
    emails = _name_ids(custs, "customeremail", "customerid").withColumnRenamed("__name", "__email")
    names = _name_ids(staff_, "staffname", "staffid").withColumnRenamed("__name", "__staff")
    joined = rows.join(emails, "__email").join(names, "__staff")
    return joined.select(
        F.col("session_id").alias("sessionid"),
        "customerid",
        F.col("table_number").alias("tablenumber"),
        "staffid",
        F.col("start_time").alias("starttime"),
        F.col("end_time").alias("endtime"),
        F.col("total_time_hours").alias("totaltimehours"),
        F.col("amount_billed").alias("amountbilled"),
        _now(now).alias("modifiedon"),
    )


def session_services(
    staging: DataFrame, servs: DataFrame, now: dt.datetime | None = None
) -> DataFrame:
    """Distinct (session, service id) of rows whose folded service name resolves."""
    rows = (
        staging.where(F.col("service_name").isNotNull())
        .select("session_id", fold("service_name").alias("__name"))
        .distinct()
    )
    joined = rows.join(_name_ids(servs, "servicename", "serviceid"), "__name")
    return joined.select(
        F.col("session_id").alias("sessionid"), "serviceid", _now(now).alias("modifiedon")
    ).distinct()


def payments(staging: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Distinct payments numbered by (session, payment time, amount, folded status), then dated.

    Deduplication precedes the date cut, so one amount at two times of a day stays two payments.
    """
    grouped = (
        staging.where(F.col("payment_date").isNotNull())
        .groupBy(
            "session_id", "payment_date", "payment_amount", fold("payment_status").alias("__status")
        )
        .agg(F.min("payment_status").alias("paymentstatus"))
    )
    keyed = row_keys(grouped, ["session_id", "payment_date", "payment_amount", "__status"], "paymentid")
    return keyed.select(
        "paymentid",
        F.col("session_id").alias("sessionid"),
        F.to_date("payment_date").alias("paymentdate"),
        F.col("payment_amount").alias("paymentamount"),
        "paymentstatus",
        _now(now).alias("modifiedon"),
    )


def customer_email_keys(staging: DataFrame) -> DataFrame:
    """The key map behind customer ids: folded email → (id, kept spelling, staging rows)."""
    grouped = (
        staging.where(F.col("customer_email").isNotNull())
        .groupBy(fold("customer_email").alias("__email"))
        .agg(F.min("customer_email").alias("email"), F.count(F.lit(1)).alias("n_rows"))
    )
    return row_keys(grouped, ["__email"], "customerid").select("customerid", "email", "n_rows")


def build_all(staging: DataFrame, now: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All eight normalised tables with one ``now``.

    The five keyed tables are numbered concurrently (each numbering is checkpointed); the other
    three are joins over them and stay lazy.
    """
    keyed = in_parallel({
        "customers": lambda: customers(staging, now),
        "staff": lambda: staff(staging, now),
        "tabletypes": lambda: tabletypes(staging, now),
        "services": lambda: services(staging, now),
        "payments": lambda: payments(staging, now),
    })
    return {
        "customers": keyed["customers"],
        "staff": keyed["staff"],
        "tabletypes": keyed["tabletypes"],
        "billiardtables": billiardtables(staging, keyed["tabletypes"], now),
        "services": keyed["services"],
        "sessions": sessions(staging, keyed["customers"], keyed["staff"], now),
        "session_services": session_services(staging, keyed["services"], now),
        "payments": keyed["payments"],
    }


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate or null primary keys of the eight tables, one row per table and key value."""
    parts = []
    for name in OLTP:
        key = OLTP[name].key
        found = check_primary_key(tables[name], key)
        parts.append(
            found.select(
                F.lit(name).alias("table_name"),
                F.col(key[0]).cast("bigint").alias("key_id"),
                (F.col(key[1]) if len(key) > 1 else F.lit(None)).cast("bigint").alias("key_id2"),
                "n_rows",
            )
        )
    return _union(parts)


UNIQUE_COLUMNS = [("customers", "customeremail"), ("tabletypes", "typename")]


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Folded emails and type names on more than one row."""
    parts = [
        check_unique_folded(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "n_rows"
        )
        for t, c in UNIQUE_COLUMNS
    ]
    return _union(parts)


def reference_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """References that point at no parent row; null references pass."""
    parts = [
        check_foreign_key(tables[child], col, tables[parent], pcol).select(
            F.lit(child).alias("child_table"),
            F.lit(col).alias("column_name"),
            F.col("key_value").cast("bigint").alias("key_value"),
            "n_rows",
        )
        for child, col, parent, pcol in OLTP_REFERENCES
    ]
    return _union(parts)


def dropped_sessions(staging: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Staged session ids with no row in ``sessions``, with the links and payments they orphan.

    A null session id is one value throughout (null-safe joins).
    """
    staged = staging.groupBy("session_id").agg(
        F.count("customer_email").alias("__emails"), F.count("staff_name").alias("__staff")
    )
    kept = tables["sessions"].select(F.col("sessionid").alias("session_id")).distinct()
    dropped = staged.join(kept, staged["session_id"].eqNullSafe(kept["session_id"]), "left_anti")
    links = tables["session_services"].groupBy(F.col("sessionid").alias("s")).agg(
        F.count(F.lit(1)).alias("links")
    )
    pays = tables["payments"].groupBy(F.col("sessionid").alias("p")).agg(
        F.count(F.lit(1)).alias("payments")
    )
    out = dropped.join(links, dropped["session_id"].eqNullSafe(links["s"]), "left").join(
        pays, dropped["session_id"].eqNullSafe(pays["p"]), "left"
    )
    return out.select(
        "session_id",
        (F.col("__emails") == 0).alias("missing_email"),
        (F.col("__staff") == 0).alias("missing_staff"),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
    )


FOLDED_COLUMNS = [
    "customer_name",
    "customer_email",
    "customer_phone",
    "staff_name",
    "staff_role",
    "table_type",
    "service_name",
    "payment_status",
]


def folding_variants(staging: DataFrame) -> DataFrame:
    """Folded texts that occur in two or more exact spellings, per examined column.

    The columns are unpivoted, reduced to distinct (column, spelling) pairs map-side, and only
    then grouped on the folded value.
    """
    stacked = ", ".join(f"'{c}', {c}" for c in FOLDED_COLUMNS)
    pairs = (
        staging.selectExpr(f"stack({len(FOLDED_COLUMNS)}, {stacked}) as (column_name, spelling)")
        .where(F.col("spelling").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("column_name", fold("spelling").alias("folded_value"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.min("spelling").alias("kept"))
        .where(F.col("spellings") >= 2)
    )


def conform_normalised(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table in its declared column order and types."""
    return {
        name: tables[name].select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in NORMALISED[name].fields]
        )
        for name in OLTP
    }


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
