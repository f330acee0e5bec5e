"""Settle an extract whose rows contradict each other.

The extract repeats a session once for each service and payment, and a customer, a staff member, a table
or a service once for each of their sessions.  Where the copies differ, the value of the latest session
is kept for all of them (of several, the largest).  Sessions are settled first, since the others go by
their times.  Rows that still lack what normalisation needs are set aside.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baize.functions.text import fold
from baize.session import in_parallel, materialize, scratch_location
from baize.sources.schemas import STAGING, conform

OF_SESSION = ["customer_email", "staff_name", "table_number", "start_time", "end_time", "total_time_hours", "amount_billed"]
# What each natural key determines, and whether it is text.  Customers are many and come last: by then
# it is known which rows are set aside, and each row is shuffled to its customer only once.
OF_ENTITY = [
    ("staff_name", True, ["staff_role"]),
    ("table_number", False, ["table_type", "hourly_rate"]),
    ("service_name", True, ["service_cost"]),
    ("customer_email", True, ["customer_name", "customer_phone"]),
]


@dataclass
class Settled:
    """Settled staging rows; rows set aside with their ``reason``; and every conflict: ``key_column``,
    ``key_value``, ``column_name``, the ``kept`` value, and the ``lowest`` and ``highest`` one seen."""

    staging: DataFrame
    set_aside: DataFrame
    corrections: DataFrame


def _settled(rows: DataFrame, key: Column, columns: list[str]) -> DataFrame:
    """The value that the rows of each key settle on for each column, with the lowest and highest seen."""
    picks = []
    for c in columns:
        given = F.col(c).isNotNull()
        picks += [
            F.max(F.when(given, F.struct(F.col("start_time").alias("at"), F.col(c).alias("value")))).getField("value").alias(f"__{c}"),
            F.min(c).alias(f"__low_{c}"), F.max(c).alias(f"__high_{c}"),
        ]
    return rows.withColumn("__key", key).where("__key is not null").groupBy(F.col("__key").alias("__of")).agg(*picks)


def _apply(rows: DataFrame, settled: DataFrame, key: Column, columns: list[str]) -> DataFrame:
    """Give every row of a key the key's settled values."""
    known = F.col("__of").isNotNull()
    joined = rows.withColumn("__key", key).join(settled.select("__of", *[f"__{c}" for c in columns]), F.col("__key") == F.col("__of"), "left")
    return joined.withColumns({c: F.when(known, F.col(f"__{c}")).otherwise(F.col(c)) for c in columns}).select(*rows.columns)


def _conflicts(settled: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """One row per key and column with competing values."""
    conflicts = F.array_compact(F.array(*[
        F.when(F.col(f"__low_{c}") != F.col(f"__high_{c}"), F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"__{part}{c}").cast("string").alias(to) for part, to in (("", "kept"), ("low_", "lowest"), ("high_", "highest"))],
        )) for c in columns
    ]))
    return settled.select(F.lit(name).alias("key_column"), F.col("__of").cast("string").alias("key_value"), F.inline(conflicts))


def settle(staging: DataFrame) -> Settled:
    """Settle typed staging rows; see :class:`Settled`.  Repeated rows are kept."""
    of_session = _settled(staging, F.col("session_id"), OF_SESSION)
    rows = _apply(staging, of_session, F.col("session_id"), OF_SESSION)
    found = [_conflicts(of_session, "session_id", OF_SESSION)]
    needed = ["session_id", "customer_email", "staff_name"]
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in needed])
    rows = materialize(rows.withColumn("reason", reason))
    incomplete, rows = rows.where("reason is not null"), rows.where("reason is null").drop("reason")
    keys = {name: fold(name) if text else F.col(name) for name, text, _ in OF_ENTITY}
    where, complete = scratch_location(staging.sparkSession, "settled-values"), rows

    def write(name: str, columns: list[str]) -> DataFrame:
        # Written, so that the joins know how few they are and leave the rows where they lie.
        settled = _settled(complete, keys[name], columns)
        settled.write.parquet(f"{where}/{name}")
        return settled.sparkSession.read.schema(settled.schema).parquet(f"{where}/{name}")

    values = in_parallel({name: (lambda name=name, columns=columns: write(name, columns)) for name, _, columns in OF_ENTITY})
    for name, _, columns in OF_ENTITY:
        rows = _apply(rows, values[name], keys[name], columns)
        found.append(_conflicts(values[name], name, columns))
    untyped = F.col("table_number").isNotNull() & F.col("table_type").isNull()
    aside = incomplete.unionByName(rows.where(untyped).withColumn("reason", F.lit("no table_type")))
    return Settled(conform(rows.where(~untyped), STAGING), aside, reduce(DataFrame.unionByName, found))
