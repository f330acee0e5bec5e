"""Warehouse sync restricted to the rows that a set of changes can affect.

The result is that of :mod:`baize.plans.sync`, found from the operational rows that changed:

* a dimension row can differ only if its source row changed (for tables: or their type did);
* a fact never changes once loaded, so a session can only appear or vanish: because its own row
  changed, or because a customer, table or staff member that it names appeared in or vanished from
  its dimension.  Payments and service links follow their sessions in the same way.

So each step compares the affected rows only, and passes on the keys that appeared or vanished.  The
big tables are read through semi joins with those keys and are neither shuffled nor rewritten while
the keys are few enough to broadcast.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from baize.operators.keys import row_keys
from baize.operators.merge import ACTION, apply_actions, row_actions
from baize.plans import changelog
from baize.plans.load import (
    AMOUNT_COLUMNS,
    DIMENSION_SOURCES,
    bridge_source,
    date_source,
    declared,
    dimension_source,
    payment_source,
    session_source,
)
from baize.plans.sync import DIMENSIONS, MATCH_KEYS, RESTRICTIONS, columns
from baize.session import in_parallel
from baize.sources.schemas import OLTP, OLTP_ORDER, SURROGATE, WAREHOUSE


# The dimensions that a session is looked up in, and the column that names its row there.
LOOKUPS = {"dim_customer": "customerid", "dim_billiardtable": "tablenumber", "dim_staff": "staffid"}


@dataclass(frozen=True)
class Touched:
    """Rows of an operational table that may have changed: their keys, and those that exist now."""

    keys: DataFrame
    rows: DataFrame


def touched_by(changes: DataFrame, source: dict[str, DataFrame]) -> dict[str, Touched]:
    """The rows of the operational tables that a set of logged changes names."""
    names = {r["table_name"] for r in changes.select("table_name").distinct().collect()}
    keys = {n: changelog.touched_keys(changes, n) for n in OLTP_ORDER if n in names}
    return {n: Touched(k, source[n].join(k, k.columns, "left_semi")) for n, k in keys.items()}


@dataclass
class RowMerge:
    """What a sync does to the warehouse, row by row."""

    target: dict[str, DataFrame]
    high_water: dict[str, int]
    actions: dict[str, DataFrame] = field(default_factory=dict)
    counts: Counter = field(default_factory=Counter)

    def next(self, name: str) -> DataFrame:
        """A warehouse table after the sync."""
        if name not in self.actions:
            return self.target[name]
        return apply_actions(self.target[name], self.actions[name], WAREHOUSE[name].key)

    def next_high_water(self) -> dict[str, int]:
        return {n: self.high_water.get(n, 0) + self.counts[n, "insert"] for n in SURROGATE}

    def moved(self, name: str, column: str) -> list[tuple[str, DataFrame]]:
        """The natural keys that appeared in or vanished from a table, under the name ``column`` that
        other tables refer to them by; an empty list if there are none."""
        if self.counts[name, "insert"] + self.counts[name, "delete"] == 0:
            return []
        rows = self.actions[name].where(F.col(ACTION) != "update")
        return [(column, rows.select(F.col(SURROGATE[name][1]).alias(column)))]


def merge_touched(
    target: dict[str, DataFrame],
    high_water: dict[str, int],
    source: dict[str, DataFrame],
    touched: dict[str, Touched],
    keep: Callable[[str, DataFrame], DataFrame],
) -> RowMerge:
    """Merge the operational tables ``source`` into a warehouse that reflects all but ``touched``.

    ``keep`` writes a named table and returns it as written.  Keys of operational rows are unique.
    """
    merge = RowMerge(target, high_water)

    def settle(name: str, old: DataFrame, new: DataFrame) -> None:
        key, dimension = MATCH_KEYS[name], name in DIMENSIONS
        surrogate = [SURROGATE[name][0]] if name in SURROGATE else []
        values = [c for c in columns(name) if c not in key and c not in surrogate]
        seen = Observation()
        counts = [F.count(F.when(F.col(ACTION) == a, True)).alias(a) for a in ("insert", "update", "delete")]
        rows = keep(name, row_actions(old, new, key, values, dimension).observe(seen, *counts))
        merge.counts.update({(name, a): n for a, n in seen.get.items() if n})
        if surrogate and (fresh := merge.counts[name, "insert"]):
            inserted = rows.where(F.col(ACTION) == "insert").drop(*surrogate)
            inserted = row_keys(inserted, key, surrogate[0], high_water.get(name, 0), fresh)
            rows = rows.where(F.col(ACTION) != "insert").unionByName(inserted)
        merge.actions[name] = rows.select(ACTION, *columns(name))

    for step in (_dimensions, _sessions, _payments_and_links):
        plans = step(merge, source, touched, keep)
        in_parallel({n: (lambda n=n: settle(n, *plans[n])) for n in plans})
    return merge


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _dimensions(merge: RowMerge, source, touched, keep) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Old and new rows of the four dimensions and the dates, for touched source rows."""
    plans, target = {}, merge.target
    for name, (table, _) in DIMENSION_SOURCES.items():
        if table in touched:
            natural = SURROGATE[name][1]
            ids = touched[table].keys.toDF(natural)
            plans[name] = (target[name].join(ids, natural, "left_semi"), dimension_source(name, {table: touched[table].rows}))
    if "billiardtables" in touched or "tabletypes" in touched:
        numbers = [touched["billiardtables"].keys] if "billiardtables" in touched else []
        if "tabletypes" in touched:
            of_type = source["billiardtables"].join(touched["tabletypes"].keys, "tabletypeid", "left_semi")
            numbers.append(of_type.select("tablenumber"))
        ids = _union(numbers).distinct()
        rows = source["billiardtables"].join(ids, "tablenumber", "left_semi")
        plans["dim_billiardtable"] = (
            target["dim_billiardtable"].join(ids.toDF("table_number"), "table_number", "left_semi"),
            dimension_source("dim_billiardtable", {"billiardtables": rows, "tabletypes": source["tabletypes"]}),
        )
    if "sessions" in touched or "payments" in touched:
        dated = {n: touched[n].rows if n in touched else source[n].where(F.lit(False)) for n in ("sessions", "payments")}
        dates = declared("dim_date", date_source(dated))
        plans["dim_date"] = (target["dim_date"].join(dates.select("date_key"), "date_key", "left_semi"), dates)
    return plans


def _affected(table: str, source, touched, moved: list[tuple[str, DataFrame]], keep) -> Touched | None:
    """Rows of a table that changed or that refer to something in ``moved``."""
    key = list(OLTP[table].key)
    needed = [*key, *OLTP[table].values]
    found = [source[table].select(*needed).join(values, column, "left_semi").select(*needed) for column, values in moved]
    if not found:
        return touched.get(table)
    if table in touched:
        found.append(touched[table].rows.select(*needed))
    # Written, so that the joins that follow know how few they are.
    rows = keep(f"affected_{table}", _union(found).dropDuplicates(key))
    keys = rows.select(*key)
    return Touched(keys.union(touched[table].keys).distinct() if table in touched else keys, rows)


def _sessions(merge: RowMerge, source, touched, keep) -> dict[str, tuple[DataFrame, DataFrame]]:
    moved = [m for dim, column in LOOKUPS.items() for m in merge.moved(dim, column)]
    rows = _affected("sessions", source, touched, moved, keep)
    if rows is None:
        return {}
    return {"fact_session": (
        merge.target["fact_session"].join(rows.keys.toDF("session_id"), "session_id", "left_semi"),
        session_source({"sessions": rows.rows}, *[merge.next(dim) for dim in LOOKUPS]),
    )}


def _payments_and_links(merge: RowMerge, source, touched, keep) -> dict[str, tuple[DataFrame, DataFrame]]:
    plans, target = {}, merge.target
    of_sessions = merge.moved("fact_session", "sessionid")
    if payments := _affected("payments", source, touched, of_sessions, keep):
        ids = payments.keys.toDF("payment_id")
        plans["fact_payment"] = (
            target["fact_payment"].join(ids, "payment_id", "left_semi"),
            payment_source({"payments": payments.rows}, merge.next("fact_session")),
        )
    if links := _affected("session_services", source, touched, of_sessions + merge.moved("dim_service", "serviceid"), keep):
        # The bridge knows sessions and services by the keys that the current warehouse gave them.
        session_keys = target["fact_session"].select(F.col("session_id").alias("sessionid"), "session_key")
        service_keys = target["dim_service"].select(F.col("service_id").alias("serviceid"), "service_key")
        pairs = links.keys.join(session_keys, "sessionid").join(service_keys, "serviceid").select("session_key", "service_key")
        plans["fact_session_service"] = (
            target["fact_session_service"].join(pairs, ["session_key", "service_key"], "left_semi"),
            bridge_source({"session_services": links.rows}, merge.next("fact_session"), merge.next("dim_service")),
        )
    return plans


def blocked_rows(merge: RowMerge) -> DataFrame | None:
    """Deleted rows that the next warehouse still references, None if nothing is deleted."""
    parts = []
    for parent, child, column in RESTRICTIONS:
        if merge.counts[parent, "delete"]:
            gone = merge.actions[parent].where(F.col(ACTION) == "delete").select(F.col(SURROGATE[parent][0]).alias(column))
            # Inserted rows refer to rows that stay, so only rows of the current table can be in the way.
            held = merge.target[child].join(gone, column, "left_semi")
            if merge.counts[child, "delete"]:
                held = held.join(merge.actions[child].select(*WAREHOUSE[child].key), list(WAREHOUSE[child].key), "left_anti")
            parts.append(held.select(F.lit(parent).alias("table_name"), F.lit(None).cast("string").alias("missing"), F.col(column).alias("key")))
    return _union(parts) if parts else None


def undated_rows(merge: RowMerge) -> DataFrame | None:
    """Date keys of inserted facts that the next date dimension lacks, None if nothing is inserted.

    All other references of inserted rows come from the joins that built them.
    """
    parts = []
    for name, column in [("fact_session", "start_date_key"), ("fact_session", "end_date_key"), ("fact_payment", "payment_date_key")]:
        if merge.counts[name, "insert"]:
            fresh = merge.actions[name].where((F.col(ACTION) == "insert") & F.col(column).isNotNull())
            parts.append(fresh.select(F.lit(name).alias("table_name"), F.lit(column).alias("missing"), F.col(column).alias("date_key")))
    if not parts:
        return None
    dates = merge.target["dim_date"].select("date_key")
    if merge.counts["dim_date", "insert"]:
        dates = dates.union(merge.actions["dim_date"].select("date_key"))
    return _union(parts).join(dates, "date_key", "left_anti").select("table_name", "missing", F.col("date_key").cast("bigint").alias("key"))


def changed_rows(merge: RowMerge) -> DataFrame | None:
    """One row per warehouse row that the sync inserts, updates or deletes, with its amount; None if
    nothing was touched."""
    amounts = AMOUNT_COLUMNS | {"dim_billiardtable": "hourly_rate", "dim_service": "service_cost"}
    parts = []
    for name, actions in merge.actions.items():
        key = WAREHOUSE[name].key
        parts.append(actions.select(
            F.lit(name).alias("table_name"),
            ACTION,
            F.col(key[0]).cast("bigint").alias("key1"),
            (F.col(key[1]) if len(key) > 1 else F.lit(None)).cast("bigint").alias("key2"),
            (F.col(amounts[name]) if name in amounts else F.lit(None)).cast("decimal(10,2)").alias("amount"),
        ))
    return _union(parts) if parts else None
