"""A warehouse whose facts keep the names, roles, types, rates and costs of their time.

Its dimensions have one row, with a key of its own, for each version of a customer, staff member, table or
service (see :mod:`baize.plans.history`).  A session points at the versions that held when it started, so
a later rename, role change or repricing leaves it as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baize.functions.dates import date_key
from baize.operators.changes import neighbours
from baize.operators.keys import row_keys
from baize.plans import load
from baize.plans.history import dimension_history
from baize.session import in_parallel
from baize.sources.schemas import SURROGATE, TS, WAREHOUSE

DIMENSIONS = ("dim_customer", "dim_staff", "dim_billiardtable", "dim_service")
PERIOD = [T.StructField("valid_from", TS), T.StructField("valid_to", TS)]
SCHEMAS = {n: T.StructType(spec.schema.fields + (PERIOD if n in DIMENSIONS else [])) for n, spec in WAREHOUSE.items()}


def _at_start(sessions: DataFrame, column: str, versions: DataFrame, natural: str, *wanted: str) -> DataFrame:
    """Add columns of the version that held at ``starttime``: the first one if the session started
    earlier or its start is unknown.  Rows whose ``column`` has no version go."""
    v = versions.select(F.col(natural).alias("__of"), *wanted, "valid_from", "earlier", "until")
    begun = F.col("earlier").isNull() | (F.col("starttime") >= F.col("valid_from"))
    not_over = F.col("until").isNull() | F.col("starttime").isNull() | (F.col("starttime") < F.col("until"))
    return sessions.join(v, (F.col(column) == F.col("__of")) & begun & not_over).drop("__of", "valid_from", "earlier", "until")


def load_tables(source: dict[str, DataFrame], before: dict[str, DataFrame], changes: DataFrame) -> dict[str, DataFrame]:
    """The eight warehouse tables.  ``source`` holds the operational tables after ``changes``, and
    ``before`` those that the changes started from."""
    # Which version of its row is the first, and when the next one begins: a deleted row may return later.
    history = neighbours(
        dimension_history(before, changes), ["table_name", "natural_key"], ["valid_from"],
        before={"earlier": "natural_key"}, after={"until": "valid_from"},
    )

    def versions(name: str) -> DataFrame:
        key, natural = SURROGATE[name]
        rows = history.where(F.col("table_name") == name).withColumnRenamed("natural_key", natural)
        return row_keys(rows, [natural, "valid_from"], key)

    tables = in_parallel({n: (lambda n=n: versions(n)) for n in DIMENSIONS})
    tables["dim_date"] = load.declared("dim_date", load.date_source(source))
    sessions = source["sessions"]
    for column, name in (("customerid", "dim_customer"), ("tablenumber", "dim_billiardtable"), ("staffid", "dim_staff")):
        key, natural = SURROGATE[name]
        sessions = _at_start(sessions, column, tables[name], natural, key)
    facts = sessions.select(
        F.col("sessionid").alias("session_id"), "customer_key", "table_key", "staff_key",
        date_key("starttime").alias("start_date_key"), date_key("endtime").alias("end_date_key"),
        F.col("totaltimehours").alias("total_time_hours"), F.col("amountbilled").alias("amount_billed"),
    )
    tables["fact_session"] = load.with_keys("fact_session", facts)
    tables["fact_payment"] = load.with_keys("fact_payment", load.payment_source(source, tables["fact_session"]))
    links = source["session_services"].select("sessionid", "serviceid").join(source["sessions"].select("sessionid", "starttime"), "sessionid")
    links = links.join(tables["fact_session"].select(F.col("session_id").alias("sessionid"), "session_key"), "sessionid")
    links = _at_start(links, "serviceid", tables["dim_service"], "service_id", "service_key", "service_cost")
    tables["fact_session_service"] = load.declared("fact_session_service", links)
    return tables


def sessions_of_their_time(warehouse: dict[str, DataFrame]) -> DataFrame:
    """Each session with the names, role, type, rate and service costs that it was held under."""
    money = "decimal(22,2)"
    services = warehouse["fact_session_service"].groupBy("session_key").agg(
        F.count("*").alias("services"), F.sum("service_cost").cast(money).alias("service_total")
    )
    rows = warehouse["fact_session"].join(services, "session_key", "left")
    for name in ("dim_customer", "dim_staff", "dim_billiardtable"):
        rows = rows.join(warehouse[name].drop("valid_from", "valid_to"), SURROGATE[name][0])
    return rows.select(
        "session_id", "customer_name", "customer_phone", "staff_role", "table_type", "hourly_rate",
        F.coalesce("services", F.lit(0)).cast("bigint").alias("services"),
        F.coalesce("service_total", F.lit(0)).cast(money).alias("service_total"), "amount_billed",
    )
