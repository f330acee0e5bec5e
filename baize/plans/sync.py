"""Warehouse sync: bring a loaded warehouse up to date with changed operational tables.

Dimensions merge first (upsert + delete), then the session fact reads the *next* dimensions'
keys, then payments and the bridge read the *next* session fact.  Facts and the bridge never
update: a corrected amount, a reassigned session or a settled payment keeps its loaded values,
so a sync differs from a full reload (see :func:`stale_facts`).  Keys are never reused: new rows
are numbered past each table's stored high-water mark, not past the largest key present.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.operators.merge import (
    MergeResult,
    insert_delete,
    insert_only,
    source_key_problems,
    upsert_delete,
)
from baize.functions.text import values_differ
from baize.operators.quality import blocked_deletes
from baize.plans.load import (
    bridge_source,
    date_source,
    declared,
    dimension_source,
    payment_source,
    session_source,
)
from baize.session import in_parallel, materialize
from baize.sources.schemas import SURROGATE, WAREHOUSE, WAREHOUSE_ORDER

DIMENSIONS = ["dim_customer", "dim_staff", "dim_billiardtable", "dim_service"]

# Deleted parents that the next snapshot may still reference: (parent, child, child column).
RESTRICTIONS = [
    ("dim_customer", "fact_session", "customer_key"),
    ("dim_staff", "fact_session", "staff_key"),
    ("dim_billiardtable", "fact_session", "table_key"),
    ("dim_service", "fact_session_service", "service_key"),
    ("fact_session", "fact_payment", "session_key"),
    ("fact_session", "fact_session_service", "session_key"),
]


@dataclass
class SyncPlan:
    """The eight next tables, their merges and the next high-water marks (lazy)."""

    merges: dict[str, MergeResult]
    sources: dict[str, DataFrame]
    target: dict[str, DataFrame]
    high_water: dict[str, int]

    @property
    def next(self) -> dict[str, DataFrame]:
        return {name: self.merges[name].next for name in WAREHOUSE_ORDER}


def columns(name: str) -> list[str]:
    return [f.name for f in WAREHOUSE[name].schema.fields]


# Operational tables each warehouse table is built from, and the warehouse tables it reads.
INPUTS = {
    "dim_customer": ({"customers"}, set()),
    "dim_staff": ({"staff"}, set()),
    "dim_billiardtable": ({"billiardtables", "tabletypes"}, set()),
    "dim_service": ({"services"}, set()),
    "dim_date": ({"sessions", "payments"}, set()),
    "fact_session": ({"sessions"}, {"dim_customer", "dim_billiardtable", "dim_staff"}),
    "fact_payment": ({"payments"}, {"fact_session"}),
    "fact_session_service": ({"session_services"}, {"fact_session", "dim_service"}),
}


def with_upstream(names: Iterable[str]) -> set[str]:
    """The named warehouse tables and all those that they read."""
    needed = set(names)
    for name in reversed(WAREHOUSE_ORDER):
        if name in needed:
            needed |= INPUTS[name][1]
    return needed


def unaffected(changed: set[str] | None) -> set[str]:
    """Warehouse tables a sync can carry over unchanged.

    ``changed`` names the operational tables that changed since the target was last synced
    (None: unknown, so nothing is carried).  A table is carried when none of its operational
    inputs changed and none of the warehouse tables it reads is recomputed.
    """
    if changed is None:
        return set()
    recomputed: set[str] = set()
    for name in WAREHOUSE_ORDER:
        tables, upstream = INPUTS[name]
        if tables & changed or upstream & recomputed:
            recomputed.add(name)
    return set(WAREHOUSE_ORDER) - recomputed


def _carried(target: DataFrame) -> MergeResult:
    return MergeResult(target, target.where(F.lit(False)), target.where(F.lit(False)), target)


def plan_sync(
    target: dict[str, DataFrame], high_water: dict[str, int], oltp: dict[str, DataFrame],
    carry: set[str] = frozenset(),
) -> SyncPlan:
    """Plan the merges of all eight tables from ``target`` towards the state in ``oltp``.

    Tables in ``carry`` (see :func:`unaffected`) are taken over from the target as they are.
    """
    merges: dict[str, MergeResult] = {}
    sources: dict[str, DataFrame] = {}
    def merge_dimension(name: str) -> MergeResult:
        key, natural = SURROGATE[name]
        src = declared(name, dimension_source(name, oltp).withColumn(key, F.lit(None))).drop(key)
        sources[name] = src
        return upsert_delete(target[name], src, natural, key, columns(name), high_water.get(name, 0))

    for name in DIMENSIONS:
        if name in carry:
            merges[name] = _carried(target[name])
    merges.update(in_parallel({
        name: (lambda name=name: merge_dimension(name)) for name in DIMENSIONS if name not in carry
    }))
    if "dim_date" in carry:
        merges["dim_date"] = _carried(target["dim_date"])
    else:
        src = declared("dim_date", date_source(oltp))
        sources["dim_date"] = src
        merges["dim_date"] = insert_only(target["dim_date"], src, ["date_key"], columns("dim_date"))
    _plan_facts(target, high_water, oltp, carry, merges, sources)
    for name in WAREHOUSE_ORDER:
        merges[name].next = declared(name, merges[name].next)
    return SyncPlan(merges, sources, target, dict(high_water))


def _plan_facts(target, high_water, oltp, carry, merges, sources) -> None:
    if "fact_session" in carry:
        merges["fact_session"] = _carried(target["fact_session"])
    else:
        _plan_session_fact(target, high_water, oltp, merges, sources)
    fs_next = merges["fact_session"].next
    if "fact_payment" in carry:
        merges["fact_payment"] = _carried(target["fact_payment"])
    else:
        src = payment_source(oltp, fs_next)
        sources["fact_payment"] = src
        merges["fact_payment"] = insert_delete(
            target["fact_payment"], src, ["payment_id"], columns("fact_payment"),
            "payment_key", high_water.get("fact_payment", 0),
        )
    if "fact_session_service" in carry:
        merges["fact_session_service"] = _carried(target["fact_session_service"])
    else:
        src = bridge_source(oltp, fs_next, merges["dim_service"].next)
        sources["fact_session_service"] = src
        merges["fact_session_service"] = insert_delete(
            target["fact_session_service"], src, ["session_key", "service_key"],
            columns("fact_session_service"),
        )


def _plan_session_fact(target, high_water, oltp, merges, sources) -> None:
    src = session_source(
        oltp,
        merges["dim_customer"].next,
        merges["dim_billiardtable"].next,
        merges["dim_staff"].next,
    )
    # Three merges, the source checks and key assignment read this join, so it runs once.
    src = materialize(src)
    sources["fact_session"] = src
    merges["fact_session"] = insert_delete(
        target["fact_session"], src, ["session_id"], columns("fact_session"),
        "session_key", high_water.get("fact_session", 0),
    )


MATCH_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_staff": ["staff_id"],
    "dim_billiardtable": ["table_number"],
    "dim_service": ["service_id"],
    "dim_date": ["date_key"],
    "fact_session": ["session_id"],
    "fact_payment": ["payment_id"],
    "fact_session_service": ["session_key", "service_key"],
}


def source_problems(plan: SyncPlan) -> DataFrame:
    """Null or repeated match keys in any merge source (one aggregation per source, unioned)."""
    parts = []
    for name in WAREHOUSE_ORDER:
        if name not in plan.sources:
            continue
        on = MATCH_KEYS[name]
        found = source_key_problems(plan.sources[name], on)
        parts.append(
            found.select(
                F.lit(name).alias("table_name"),
                F.col(on[0]).cast("bigint").alias("key_value"),
                (F.col(on[1]) if len(on) > 1 else F.lit(None)).cast("bigint").alias("key_value2"),
                "n_rows",
            )
        )
    return _union(parts)


def _surrogate_or_key(name: str) -> list[str]:
    return [SURROGATE[name][0]] if name in SURROGATE else list(WAREHOUSE[name].key)


def deleted_rows(target: dict[str, DataFrame], nxt: dict[str, DataFrame], name: str) -> DataFrame:
    """Rows of the target table that the next table no longer has (by primary key)."""
    key = _surrogate_or_key(name)
    return target[name].join(nxt[name].select(*key), key, "left_anti")


def inserted_rows(target: dict[str, DataFrame], nxt: dict[str, DataFrame], name: str) -> DataFrame:
    """Rows of the next table that the target did not have (by primary key)."""
    key = _surrogate_or_key(name)
    return nxt[name].join(target[name].select(*key), key, "left_anti")


def restricted_deletes(target: dict[str, DataFrame], nxt: dict[str, DataFrame]) -> DataFrame:
    """Rows the sync deletes that the next snapshot still references.

    Deleted rows are found by diffing the two snapshots on the surrogate key, so this works on
    published (Parquet) snapshots without recomputing any merge source.
    """
    parts = []
    for parent, child, col in RESTRICTIONS:
        key = SURROGATE[parent][0]
        found = blocked_deletes(deleted_rows(target, nxt, parent), key, nxt[child], col)
        parts.append(
            found.select(
                F.lit(parent).alias("parent_table"),
                F.col("parent_key").cast("bigint"),
                F.lit(child).alias("child_table"),
                F.col("child_rows").cast("bigint"),
            )
        )
    return _union(parts)


def next_high_water(high_water: dict[str, int], nxt: dict[str, DataFrame]) -> DataFrame:
    """Per surrogate-keyed table: the larger of the stored mark and the largest key present."""
    parts = []
    for name, (key, _) in SURROGATE.items():
        hw = int(high_water.get(name, 0) or 0)
        parts.append(
            nxt[name].agg(F.max(key).alias("m")).select(
                F.lit(name).alias("table_name"),
                F.greatest(F.coalesce(F.col("m"), F.lit(hw)), F.lit(hw)).cast("bigint").alias("high_water"),
            )
        )
    return _union(parts)


def report(
    target: dict[str, DataFrame], nxt: dict[str, DataFrame], carried: set[str] = frozenset(),
    compared: Collection[str] = tuple(DIMENSIONS),
) -> DataFrame:
    """Per table: kept, updated, inserted, deleted, blocked — a diff of the two snapshots.

    Only tables in ``compared`` can have updated rows; the others are compared on their keys alone.

    Each table is compared once with a full outer join on its primary key (key columns plus the
    values, both sides already materialised), aggregated map-side to four counts.
    """
    blocked = restricted_deletes(target, nxt)
    blocked_counts = blocked.select("parent_table", "parent_key").distinct().groupBy(
        F.col("parent_table").alias("table_name")
    ).agg(F.count(F.lit(1)).alias("blocked"))
    parts = []
    for name in WAREHOUSE_ORDER:
        if name in carried:
            parts.append(
                target[name].agg(F.count(F.lit(1)).alias("kept")).select(
                    F.lit(name).alias("table_name"), "kept",
                    *[F.lit(0).cast("bigint").alias(c) for c in ["updated", "inserted", "deleted"]],
                )
            )
            continue
        key = _surrogate_or_key(name)
        vals = [c for c in columns(name) if c not in key] if name in compared else []
        t = target[name].select(*key, F.lit(True).alias("__t"), *[F.col(v).alias(f"t_{v}") for v in vals])
        n = nxt[name].select(*key, F.lit(True).alias("__n"), *[F.col(v).alias(f"n_{v}") for v in vals])
        j = t.join(n, key, "full_outer")
        both = F.col("__t").isNotNull() & F.col("__n").isNotNull()
        differs = values_differ([F.col(f"t_{v}") for v in vals], [F.col(f"n_{v}") for v in vals])
        parts.append(
            j.agg(
                F.count(F.when(both, True)).alias("kept"),
                F.count(F.when(both & differs, True)).alias("updated"),
                F.count(F.when(F.col("__t").isNull(), True)).alias("inserted"),
                F.count(F.when(F.col("__n").isNull(), True)).alias("deleted"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = _union(parts).join(blocked_counts, "table_name", "left")
    return out.select(
        "table_name",
        *[F.col(c).cast("bigint").alias(c) for c in ["kept", "updated", "inserted", "deleted"]],
        F.coalesce(F.col("blocked"), F.lit(0)).cast("bigint").alias("blocked"),
    )


def identity_keys(target: dict[str, DataFrame], nxt: dict[str, DataFrame]) -> DataFrame:
    """The surrogate keys the sync issued to new rows, per keyed table."""
    parts = []
    for name, (key, natural) in SURROGATE.items():
        parts.append(
            inserted_rows(target, nxt, name).select(
                F.lit(name).alias("table_name"),
                F.col(natural).cast("bigint").alias("natural_key"),
                F.col(key).cast("bigint").alias("new_key"),
            )
        )
    return _union(parts)


def _readable_facts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Facts with their keys read back through their own dimensions (missing → null)."""
    c = tables["dim_customer"].select("customer_key", "customer_id")
    t = tables["dim_billiardtable"].select("table_key", "table_number")
    s = tables["dim_staff"].select("staff_key", "staff_id")
    fs = tables["fact_session"]
    sessions = (
        fs.join(c, "customer_key", "left").join(t, "table_key", "left").join(s, "staff_key", "left")
    ).select(
        "session_id", "customer_id", "table_number", "staff_id", "start_date_key", "end_date_key",
        "total_time_hours", "amount_billed",
    )
    sk = fs.select("session_key", "session_id")
    payments = tables["fact_payment"].join(sk, "session_key", "left").select(
        "payment_id", "session_id", "payment_date_key", "payment_amount", "payment_status"
    )
    sv = tables["dim_service"].select("service_key", "service_id")
    bridge = (
        tables["fact_session_service"].join(sk, "session_key", "left").join(sv, "service_key", "left")
    ).select("session_id", "service_id", "service_cost")
    return {"fact_session": sessions, "fact_payment": payments, "fact_session_service": bridge}


STALE_COLUMNS = {
    "fact_session": (
        ["session_id"],
        ["customer_id", "table_number", "staff_id", "start_date_key", "end_date_key",
         "total_time_hours", "amount_billed"],
    ),
    "fact_payment": (
        ["payment_id"],
        ["session_id", "payment_date_key", "payment_amount", "payment_status"],
    ),
    "fact_session_service": (["session_id", "service_id"], ["service_cost"]),
}


def stale_facts(synced: dict[str, DataFrame], reloaded: dict[str, DataFrame]) -> DataFrame:
    """Attributes of facts that differ between a synced warehouse and a reload, by natural key."""
    a = _readable_facts(synced)
    b = _readable_facts(reloaded)
    parts = []
    for name, (ids, attrs) in STALE_COLUMNS.items():
        left = a[name].select(*ids, *[F.col(x).alias(f"s_{x}") for x in attrs])
        right = b[name].select(*ids, *[F.col(x).alias(f"r_{x}") for x in attrs])
        j = left.join(right, ids)
        diffs = F.array_compact(
            F.array(*[F.when(~F.col(f"s_{x}").eqNullSafe(F.col(f"r_{x}")), F.lit(x)) for x in attrs])
        )
        parts.append(
            j.select(
                F.lit(name).alias("fact_table"),
                F.col(ids[0]).cast("bigint").alias("id1"),
                (F.col(ids[1]) if len(ids) > 1 else F.lit(None)).cast("bigint").alias("id2"),
                F.explode(diffs).alias("column_name"),
            )
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
