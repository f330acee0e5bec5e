"""Full warehouse load: operational tables → four dimensions, a date dimension, two facts, a bridge.

Dimensions copy their source rows and number them by natural key; the table dimension folds in
the type name.  The session fact resolves three dimension keys with inner equi-joins (a miss
drops the row, there is no "unknown" member) and two date keys; payments and the bridge resolve
the session fact's key by a shuffle join on the session id.  Join strategies are left to the
optimizer: small dimensions become broadcast joins at run time, large ones sort-merge joins, and
a hot customer is split by adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.functions.dates import date_key, date_parts
from baize.operators.keys import row_keys
from baize.operators.quality import check_foreign_key, check_primary_key
from baize.session import in_parallel
from baize.sources.schemas import SURROGATE, WAREHOUSE, WAREHOUSE_ORDER, WAREHOUSE_REFERENCES

DIMENSION_SOURCES = {
    "dim_customer": ("customers", ["customerid", "customername", "customeremail", "customerphone"]),
    "dim_staff": ("staff", ["staffid", "staffname", "staffrole"]),
    "dim_service": ("services", ["serviceid", "servicename", "servicecost"]),
}


# The sources below take ``join``, which joins two tables on a column, and ``more``, columns that every
# table has besides its own and that the result keeps.  So they also serve tables whose rows carry the
# time for which they hold.
Join = Callable[[DataFrame, DataFrame, str], DataFrame]


def dimension_source(
    name: str, oltp: dict[str, DataFrame], join: Join = DataFrame.join, more: Sequence[str] = ()
) -> DataFrame:
    """The rows a dimension is built from, under the dimension's column names (no key yet)."""
    cols = [f.name for f in WAREHOUSE[name].schema.fields][1:]
    if name == "dim_billiardtable":
        tables = oltp["billiardtables"].select("tablenumber", "tabletypeid", "hourlyrate", *more)
        types = oltp["tabletypes"].select("tabletypeid", "typename", *more)
        return join(tables, types, "tabletypeid").select(
            F.col("tablenumber").alias("table_number"),
            F.col("typename").alias("table_type"),
            F.col("hourlyrate").alias("hourly_rate"),
            *more,
        )
    table, source_cols = DIMENSION_SOURCES[name]
    return oltp[table].select(*[F.col(s).alias(d) for s, d in zip(source_cols, cols)], *more)


def date_source(oltp: dict[str, DataFrame], more: Sequence[str] = ()) -> DataFrame:
    """Every distinct start, end and payment date; nulls ignored; no gaps filled."""
    s = oltp["sessions"]
    dates = (
        s.select(F.to_date("starttime").alias("d"), *more)
        .union(s.select(F.to_date("endtime").alias("d"), *more))
        .union(oltp["payments"].select(F.col("paymentdate").alias("d"), *more))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    return dates.select(date_key("d").alias("date_key"), F.col("d").alias("full_date"), *date_parts("d"), *more)


def session_source(
    oltp: dict[str, DataFrame], customer: DataFrame, table: DataFrame, staff: DataFrame,
    join: Join = DataFrame.join, more: Sequence[str] = (),
) -> DataFrame:
    """Sessions with resolved dimension keys and date keys (no session key yet)."""
    s = oltp["sessions"].select(
        "sessionid", "customerid", "tablenumber", "staffid", "starttime", "endtime",
        "totaltimehours", "amountbilled", *more,
    )
    c = customer.select(F.col("customer_id").alias("customerid"), "customer_key", *more)
    t = table.select(F.col("table_number").alias("tablenumber"), "table_key", *more)
    st = staff.select(F.col("staff_id").alias("staffid"), "staff_key", *more)
    joined = join(join(join(s, c, "customerid"), t, "tablenumber"), st, "staffid")
    return joined.select(
        F.col("sessionid").alias("session_id"),
        "customer_key",
        "table_key",
        "staff_key",
        date_key("starttime").alias("start_date_key"),
        date_key("endtime").alias("end_date_key"),
        F.col("totaltimehours").alias("total_time_hours"),
        F.col("amountbilled").alias("amount_billed"),
        *more,
    )


def payment_source(
    oltp: dict[str, DataFrame], fact_session: DataFrame, join: Join = DataFrame.join, more: Sequence[str] = ()
) -> DataFrame:
    """Payments of sessions in the session fact, with its key and a date key."""
    fs = fact_session.select(F.col("session_id").alias("sessionid"), "session_key", *more)
    joined = join(oltp["payments"], fs, "sessionid")
    return joined.select(
        F.col("paymentid").alias("payment_id"),
        "session_key",
        date_key("paymentdate").alias("payment_date_key"),
        F.col("paymentamount").alias("payment_amount"),
        F.col("paymentstatus").alias("payment_status"),
        *more,
    )


def bridge_source(
    oltp: dict[str, DataFrame], fact_session: DataFrame, service: DataFrame,
    join: Join = DataFrame.join, more: Sequence[str] = (),
) -> DataFrame:
    """Links of sessions in the fact to services in the dimension, with the current cost."""
    fs = fact_session.select(F.col("session_id").alias("sessionid"), "session_key", *more)
    ds = service.select(F.col("service_id").alias("serviceid"), "service_key", "service_cost", *more)
    links = oltp["session_services"].select("sessionid", "serviceid", *more)
    return join(join(links, fs, "sessionid"), ds, "serviceid").select(
        "session_key", "service_key", "service_cost", *more
    )


def with_keys(name: str, source: DataFrame, start: int = 0) -> DataFrame:
    """Number a source by its natural key from ``start`` + 1, in the table's declared columns."""
    key, natural = SURROGATE[name]
    keyed = row_keys(source, [natural], key, start)
    return keyed.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE[name].schema.fields])


def declared(name: str, df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE[name].schema.fields])


def high_water(tables: dict[str, DataFrame]) -> dict[str, int]:
    """The largest surrogate key in each table that has one, 0 if it is empty."""
    keyed = {n: key for n, (key, _) in SURROGATE.items() if n in tables}
    return in_parallel({n: (lambda n=n, key=key: tables[n].agg(F.max(key)).first()[0] or 0) for n, key in keyed.items()})


def full_load(oltp: dict[str, DataFrame], wanted: Collection[str] = WAREHOUSE_ORDER) -> dict[str, DataFrame]:
    """Warehouse tables from an empty warehouse (key counters start at 0): all eight, or the
    ``wanted`` ones, which must include the tables they read.

    Keyed tables are checkpointed by the key operator, so their keys are fixed before the facts
    that refer to them read them.
    """
    dims = in_parallel({
        name: (lambda name=name: with_keys(name, dimension_source(name, oltp)))
        for name in ["dim_customer", "dim_staff", "dim_billiardtable", "dim_service"] if name in wanted
    })
    tables = dict(dims)
    if "dim_date" in wanted:
        tables["dim_date"] = declared("dim_date", date_source(oltp))
    if "fact_session" in wanted:
        sessions = session_source(oltp, dims["dim_customer"], dims["dim_billiardtable"], dims["dim_staff"])
        tables["fact_session"] = with_keys("fact_session", sessions)
    if "fact_payment" in wanted:
        tables["fact_payment"] = with_keys("fact_payment", payment_source(oltp, tables["fact_session"]))
    if "fact_session_service" in wanted:
        links = bridge_source(oltp, tables["fact_session"], dims["dim_service"])
        tables["fact_session_service"] = declared("fact_session_service", links)
    return tables


AMOUNT_COLUMNS = {
    "fact_session": "amount_billed",
    "fact_payment": "payment_amount",
    "fact_session_service": "service_cost",
}


def summary(tables: dict[str, DataFrame], high_water: dict[str, int | None] | None = None) -> DataFrame:
    """One row per warehouse table: row_count, high_water (largest key issued), amount_sum.

    ``high_water`` overrides the largest key present (keys of deleted rows count as issued).
    Each table is aggregated once; the eight one-row results are unioned.
    """
    parts = []
    for name in WAREHOUSE_ORDER:
        df = tables[name]
        aggs = [F.count(F.lit(1)).alias("row_count")]
        if name in SURROGATE:
            aggs.append(F.max(SURROGATE[name][0]).cast("bigint").alias("high_water"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias("high_water"))
        if name in AMOUNT_COLUMNS:
            aggs.append(F.sum(AMOUNT_COLUMNS[name]).cast("decimal(22,2)").alias("amount_sum"))
        else:
            aggs.append(F.lit(None).cast("decimal(22,2)").alias("amount_sum"))
        row = df.agg(*aggs).select(F.lit(name).alias("table_name"), "*")
        if high_water is not None and name in SURROGATE:
            hw = high_water.get(name)
            row = row.withColumn(
                "high_water",
                F.greatest(F.col("high_water"), F.lit(hw).cast("bigint")) if hw is not None
                else F.col("high_water"),
            )
        parts.append(row)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        F.col("row_count").cast("bigint"),
        "high_water",
        "amount_sum",
    )


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key and reference violations of a warehouse, one row per violation."""
    parts = []
    for name in WAREHOUSE_ORDER:
        key = WAREHOUSE[name].key
        found = check_primary_key(tables[name], key)
        parts.append(
            found.select(
                F.lit(name).alias("table_name"),
                F.lit("primary_key").alias("kind"),
                F.lit(",".join(key)).alias("column_name"),
                F.col(key[0]).cast("bigint").alias("key_value"),
                (F.col(key[1]) if len(key) > 1 else F.lit(None)).cast("bigint").alias("key_value2"),
                "n_rows",
            )
        )
    for child, col, parent, pcol in WAREHOUSE_REFERENCES:
        found = check_foreign_key(tables[child], col, tables[parent], pcol)
        parts.append(
            found.select(
                F.lit(child).alias("table_name"),
                F.lit("foreign_key").alias("kind"),
                F.lit(col).alias("column_name"),
                F.col("key_value").cast("bigint").alias("key_value"),
                F.lit(None).cast("bigint").alias("key_value2"),
                "n_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dropped_rows(oltp: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """Operational rows a full load leaves out of the facts and bridge, one row per failed lookup."""
    s = oltp["sessions"]
    parts = []
    lookups = [
        ("customer", "customerid", tables["dim_customer"], "customer_id"),
        ("table", "tablenumber", tables["dim_billiardtable"], "table_number"),
        ("staff", "staffid", tables["dim_staff"], "staff_id"),
    ]
    for lookup, col, dim, dcol in lookups:
        keys = dim.select(F.col(dcol).alias(col)).distinct()
        missing = s.join(keys, col, "left_anti")
        parts.append(
            missing.select(
                F.lit("sessions").alias("table_name"),
                F.col("sessionid").alias("key_id"),
                F.lit(None).cast("bigint").alias("key_id2"),
                F.lit(lookup).alias("lookup"),
                F.col(col).isNull().alias("null_value"),
            )
        )
    fs_ids = tables["fact_session"].select(F.col("session_id").alias("sessionid")).distinct()
    pay_missing = oltp["payments"].join(fs_ids, "sessionid", "left_anti")
    parts.append(
        pay_missing.select(
            F.lit("payments").alias("table_name"),
            F.col("paymentid").alias("key_id"),
            F.lit(None).cast("bigint").alias("key_id2"),
            F.lit("session").alias("lookup"),
            F.col("sessionid").isNull().alias("null_value"),
        )
    )
    links = oltp["session_services"]
    ds_ids = tables["dim_service"].select(F.col("service_id").alias("serviceid")).distinct()
    for lookup, col, keys in [("session", "sessionid", fs_ids), ("service", "serviceid", ds_ids)]:
        missing = links.join(keys, col, "left_anti")
        parts.append(
            missing.select(
                F.lit("session_services").alias("table_name"),
                F.col("sessionid").alias("key_id"),
                F.col("serviceid").alias("key_id2"),
                F.lit(lookup).alias("lookup"),
                F.col(col).isNull().alias("null_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
