"""Every past version of the dimensions, with the period in which it held.

The warehouse sync overwrites dimension rows.  The change log still tells what they were: each row that
it names went through a series of states, and each period in which a dimension row had the same values
is one version.  A table's type comes from another row, so the periods of tables and of their types are
laid over each other first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.functions.text import null_safe_equal
from baize.operators.changes import neighbours
from baize.plans import changelog
from baize.plans.load import DIMENSION_SOURCES
from baize.sources.schemas import BIGINT, MONEY, OLTP, STR, TS, WAREHOUSE, struct

ATTRIBUTES = ["customer_name", "customer_email", "customer_phone", "staff_name", "staff_role", "table_type",
              "hourly_rate", "service_name", "service_cost"]
HISTORY = struct(
    ("table_name", STR), ("natural_key", BIGINT), ("valid_from", TS), ("valid_to", TS),
    *[(a, MONEY if a in ("hourly_rate", "service_cost") else STR) for a in ATTRIBUTES],
)


def versions(states: DataFrame, key: str, since: str, values: list[str]) -> DataFrame:
    """Join successive equal states of each key into one version.

    ``states`` has one row per key and time, with ``present`` and the values from then on; a null time
    is the beginning.  Returns the key, ``valid_from``, ``valid_to`` and the values while present.
    """
    rows = states.select(key, F.col(since).alias("valid_from"), F.struct("present", *values).alias("state"))
    rows = neighbours(rows, [key], ["valid_from"], before={"was": "state"})
    same = null_safe_equal(*[[F.col(f"{s}.{v}") for v in ("present", *values)] for s in ("state", "was")])
    begins = rows.where(F.col("was").isNull() | ~same).drop("was")
    ends = neighbours(begins, [key], ["valid_from"], after={"valid_to": "valid_from"})
    return ends.where("state.present").select(key, "valid_from", "valid_to", *[f"state.{v}" for v in values])


def _timeline(table: str, oltp: dict[str, DataFrame], changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The states of the rows that the log names, and the rows that it does not name."""
    states = changelog.states(table, oltp[table], changes)
    key = list(OLTP[table].key)
    return states, oltp[table].join(changelog.touched_keys(changes, table), key, "left_anti").select(*key, *OLTP[table].values)


def _of_tables(oltp: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Versions of the tables with their types' names."""

    def periods(table: str, since: str, until: str) -> DataFrame:
        states, untouched = _timeline(table, oltp, changes)
        present = states.where("present").drop("present").withColumnsRenamed({"batch_time": since, "until": until})
        return present.unionByName(untouched, allowMissingColumns=True)

    both = periods("billiardtables", "since", "until").join(periods("tabletypes", "type_since", "type_until"), "tabletypeid")
    # Null times are ignored here, as the beginning and the end should be.
    both = both.select("tablenumber", "typename", "hourlyrate", F.greatest("since", "type_since").alias("since"), F.least("until", "type_until").alias("until"))
    both = both.where("since is null or until is null or since < until").withColumn("present", F.lit(True))
    # A table leaves the dimension where a period ends, unless another one begins there.
    left = both.where("until is not null").select("tablenumber", F.col("until").alias("since"), F.lit(False).alias("present"))
    state = F.struct("present", "typename", "hourlyrate")
    events = both.drop("until").unionByName(left, allowMissingColumns=True).groupBy("tablenumber", "since").agg(F.max_by(state, "present").alias("state"))
    return versions(events.select("tablenumber", "since", "state.*"), "tablenumber", "since", ["typename", "hourlyrate"])


def dimension_history(oltp: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """All versions of customers, staff, tables and services, one row per version (see ``HISTORY``).

    A version without ``valid_from`` is what the given tables hold; one without ``valid_to`` still holds.
    Only rows that the log names are put in order; the others pass through.
    """
    found = {}
    for name, (table, _) in DIMENSION_SOURCES.items():
        states, untouched = _timeline(table, oltp, changes)
        past = versions(states, OLTP[table].key[0], "batch_time", OLTP[table].values)
        found[name] = past.unionByName(untouched, allowMissingColumns=True)
    found["dim_billiardtable"] = _of_tables(oltp, changes)
    parts = []
    for name, rows in found.items():
        natural, *attributes = [f.name for f in WAREHOUSE[name].schema.fields][1:]
        source = [c for c in rows.columns if c not in ("valid_from", "valid_to")]
        named = rows.withColumnsRenamed(dict(zip(source, ["natural_key", *attributes], strict=True)))
        kept = [f for f in HISTORY.fields if f.name in named.columns]
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY.fields if f.name in ATTRIBUTES and f.name not in named.columns]
        parts.append(named.select(F.lit(name).alias("table_name"), *[F.col(f.name).cast(f.dataType) for f in kept], *missing))
    return reduce(DataFrame.unionByName, parts).select(*HISTORY.names)
