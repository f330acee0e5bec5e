"""Entry-point jobs: each reads its inputs, writes its outputs and publishes them atomically.

* :func:`ingest_extract`      extract → staging + quarantine
* :func:`settle_extract`      staging with conflicts → staging that normalisation accepts
* :func:`normalize_extract`   staging → eight operational tables, validated, published together
* :func:`apply_change_log`    operational snapshot + change log → next stamped snapshot
* :func:`full_load_warehouse` operational tables → new warehouse with high-water marks
* :func:`load_historical_warehouse` the same with every past version of the dimensions
* :func:`sync_warehouse`      warehouse + changed operational tables → next warehouse, published
  only when no delete is blocked
* :func:`sync_touched_rows`   the same, given which operational rows changed: only rows that these
  can affect are compared and written
* :func:`sync_steps`          one such sync after each step of a series of changes, worked out together
* :func:`repair_warehouse`    stale or blocked warehouse → one whose facts match the operational tables

Outputs are never written over: every run writes a new snapshot and publishes it with a commit
record (:mod:`baize.sources.store`), so a failed or stopped run leaves the previous tables current.
Reports are a handful of rows (one per table) and are collected to decide whether to publish.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baize.plans import changelog, historical, incremental, load, normalize, repair, settle, stepwise, sync
from baize.session import OnDemand, in_parallel, small_key_tasks
from baize.sources import extract as ex
from baize.sources.schemas import NORMALISED, OLTP, OLTP_ORDER, QUARANTINE, STAGING, WAREHOUSE, WAREHOUSE_ORDER
from baize.sources.store import SnapshotStore


@dataclass
class Ingested:
    staging: DataFrame
    quarantine: DataFrame


def ingest_extract(spark: SparkSession, extract: DataFrame, out_root: str) -> Ingested:
    """Type the extract, write conforming rows as staging and the rest as quarantine.

    ``out_root`` must be a new location; ``staging`` and ``quarantine`` are written below it.
    """
    marked = ex.with_failures(extract)
    ok = marked.where(F.size("failed") == 0).drop("failed")
    ex.typed(ok).write.mode("errorifexists").parquet(f"{out_root}/staging")
    marked.where(F.size("failed") > 0).write.mode("errorifexists").parquet(f"{out_root}/quarantine")
    return Ingested(
        spark.read.schema(STAGING).parquet(f"{out_root}/staging"),
        spark.read.schema(QUARANTINE).parquet(f"{out_root}/quarantine"),
    )


def settle_extract(spark: SparkSession, staging: DataFrame, out_root: str) -> settle.Settled:
    """Settle conflicting and incomplete staging rows (see :mod:`baize.plans.settle`).

    ``out_root`` must be a new location.  Writes ``staging``, which :func:`normalize_extract` accepts,
    ``set_aside`` with the reason for each row left out, and ``corrections``.
    """
    settled = settle.settle(staging)
    tables = {"staging": settled.staging, "set_aside": settled.set_aside, "corrections": settled.corrections}
    in_parallel({n: (lambda n=n: tables[n].write.mode("errorifexists").parquet(f"{out_root}/{n}")) for n in tables})
    return settle.Settled(**{n: spark.read.schema(df.schema).parquet(f"{out_root}/{n}") for n, df in tables.items()})


NORMALIZE_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("violations", T.LongType()),
    ]
)


def normalize_extract(
    spark: SparkSession, staging: DataFrame, out_root: str, now: dt.datetime | None = None
) -> tuple[DataFrame, bool]:
    """Build, validate and (when clean) publish the eight operational tables.

    Returns the per-table report and whether the tables were published.  The checks read the
    written snapshot, so the keyed tables are computed once.
    """
    store = SnapshotStore(spark, out_root)
    snap = store.begin()
    built = normalize.conform_normalised(normalize.build_all(staging, now))
    written = in_parallel({n: (lambda n=n: store.write(snap, n, built[n], NORMALISED[n])) for n in OLTP_ORDER})
    counts = _union(
        [written[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "*")
         for n in OLTP_ORDER]
    )
    found = _union(
        [
            normalize.primary_key_violations(written).select("table_name"),
            normalize.unique_violations(written).select("table_name"),
            normalize.reference_violations(written).select(F.col("child_table").alias("table_name")),
        ]
    ).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    counted = counts.join(found, "table_name", "left").select(
        "table_name",
        F.col("row_count").cast("bigint"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
    )
    with small_key_tasks(spark):
        rows = counted.collect()
    clean = all(r["violations"] == 0 for r in rows)
    if clean:
        store.publish(snap, {"kind": "normalised", "now": (now or normalize.DEFAULT_NOW).isoformat()})
    else:
        store.discard(snap)
    report = spark.createDataFrame([tuple(r) for r in rows], NORMALIZE_REPORT)
    return report, clean


def read_published_operational(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight operational tables of the current snapshot under ``root``, typed as the snapshot."""
    store = SnapshotStore(spark, root)
    record = store.current()
    return {n: store.read(n, OLTP[n].schema, record) for n in OLTP_ORDER}


def apply_change_log(
    spark: SparkSession, oltp: dict[str, DataFrame], changes: DataFrame, out_root: str
) -> DataFrame:
    """Apply the whole log, write the eight tables as one new snapshot, report per table."""
    store = SnapshotStore(spark, out_root)
    snap = store.begin()
    seqs = changelog.sequence_all(oltp, changes)
    after = changelog.apply_all(oltp, changes, seqs)
    written = in_parallel({n: (lambda n=n: store.write(snap, n, after[n], OLTP[n].schema)) for n in OLTP_ORDER})
    rows = changelog.change_summary(oltp, written, changes, seqs).collect()
    store.publish(snap, {"kind": "operational"})
    return spark.createDataFrame([tuple(r) for r in rows], CHANGE_REPORT)


CHANGE_REPORT = T.StructType(
    [T.StructField(n, T.StringType() if n == "table_name" else T.LongType())
     for n in ["table_name", "row_count", "inserted", "updated", "deleted", "rejected"]]
)

LOAD_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("high_water", T.LongType()),
        T.StructField("amount_sum", T.DecimalType(22, 2)),
    ]
)


class LoadRejected(RuntimeError):
    """A warehouse failed its key or reference checks and was not published."""


def _keys_hold(spark: SparkSession, written: dict[str, DataFrame]) -> bool:
    """Whether a written warehouse has no key or reference violations."""
    with small_key_tasks(spark):
        return load.key_violations(written).isEmpty()


def full_load_warehouse(spark: SparkSession, oltp: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Build a new warehouse, check it, and publish all eight tables with their high-water marks."""
    store = SnapshotStore(spark, out_root)
    snap = store.begin()
    tables = load.full_load(oltp)
    written = in_parallel(
        {n: (lambda n=n: store.write(snap, n, tables[n], WAREHOUSE[n].schema)) for n in WAREHOUSE_ORDER}
    )
    if not _keys_hold(spark, written):
        store.discard(snap)
        raise LoadRejected("the loaded warehouse has key or reference violations")
    rows = load.summary(written).collect()
    high_water = {r["table_name"]: r["high_water"] or 0 for r in rows if r["table_name"] in load.SURROGATE}
    store.publish(snap, {"kind": "warehouse", "high_water": high_water})
    return spark.createDataFrame([tuple(r) for r in rows], LOAD_REPORT)


def load_historical_warehouse(
    spark: SparkSession, source: dict[str, DataFrame], before: dict[str, DataFrame], changes: DataFrame, out_root: str
) -> dict[str, DataFrame]:
    """Build a warehouse that keeps the past (see :mod:`baize.plans.historical`), check it, and publish
    its eight tables together; returns them as written."""
    store = SnapshotStore(spark, out_root)
    snap = store.begin()
    tables = historical.load_tables(source, before, changes)
    written = in_parallel({n: (lambda n=n: store.write(snap, n, tables[n], historical.SCHEMAS[n])) for n in WAREHOUSE_ORDER})
    if not _keys_hold(spark, written):
        store.discard(snap)
        raise LoadRejected("the loaded warehouse has key or reference violations")
    store.publish(snap, {"kind": "historical warehouse"})
    return written


def read_warehouse(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """The current warehouse under ``root`` and its high-water marks."""
    store = SnapshotStore(spark, root)
    record = store.current()
    if record is None:
        raise FileNotFoundError(f"no warehouse published under {root}")
    tables = {n: store.read(n, WAREHOUSE[n].schema, record) for n in WAREHOUSE_ORDER}
    return tables, dict(record["meta"].get("high_water", {}))


SYNC_REPORT = T.StructType(
    [T.StructField(n, T.StringType() if n == "table_name" else T.LongType())
     for n in ["table_name", "kept", "updated", "inserted", "deleted", "blocked"]]
)


class SourceRejected(ValueError):
    """A merge source has a null or repeated match key."""


@dataclass
class SyncOutcome:
    report: DataFrame
    published: bool
    changes: DataFrame | None = None


def sync_warehouse(
    spark: SparkSession,
    warehouse_root: str,
    oltp: dict[str, DataFrame],
    meta: dict | None = None,
    changed: set[str] | None = None,
) -> SyncOutcome:
    """Merge the changed operational tables into the current warehouse under ``warehouse_root``.

    All eight next tables are written into an unpublished snapshot; keys,
    references and restricted deletes are checked on that whole snapshot; the snapshot and its high-water marks are published
    together only when nothing is blocked.  Rerunning with the same source changes nothing.

    ``changed`` names the operational tables that changed since the warehouse was last synced,
    when the caller knows it; warehouse tables that none of them feeds are carried over from
    the current snapshot without being recomputed or rewritten.
    """
    store = SnapshotStore(spark, warehouse_root)
    record = store.current()
    if record is None:
        raise FileNotFoundError(f"no warehouse published under {warehouse_root}")
    target = {n: store.read(n, WAREHOUSE[n].schema, record) for n in WAREHOUSE_ORDER}
    high_water = dict(record["meta"].get("high_water", {}))
    carry = sync.unaffected(changed)
    plan = sync.plan_sync(target, high_water, oltp, carry)
    if not sync.source_problems(plan).isEmpty():
        raise SourceRejected("a merge source has a null or repeated match key")
    snap = store.begin()
    written = in_parallel({
        n: (lambda n=n: target[n] if n in carry else store.write(snap, n, plan.next[n], WAREHOUSE[n].schema))
        for n in WAREHOUSE_ORDER
    })
    rows = sync.report(target, written, carry).collect()
    hw_rows = sync.next_high_water(high_water, written).collect()
    blocked = sum(r["blocked"] for r in rows)
    report = spark.createDataFrame([tuple(r) for r in rows], SYNC_REPORT)
    if blocked or not _keys_hold(spark, written):
        store.discard(snap)
        return SyncOutcome(report, False)
    next_hw = {r["table_name"]: int(r["high_water"]) for r in hw_rows}
    carried = {n: store.files_of(n, record) for n in carry}
    store.publish(snap, {"kind": "warehouse", "high_water": next_hw, **(meta or {})}, carried)
    return SyncOutcome(report, True)


REPAIR_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    *[T.StructField(n, T.LongType()) for n in ("kept", "updated", "inserted", "deleted")],
    T.StructField("amount_sum", T.DecimalType(22, 2)),
])


def repair_warehouse(spark: SparkSession, warehouse_root: str, oltp: dict[str, DataFrame]) -> DataFrame:
    """Correct the facts of the warehouse from the operational tables (see :mod:`baize.plans.repair`).

    Publishes all tables with their high-water marks.  The old and new values of every corrected fact
    are written to ``corrections/<table>`` in the same snapshot.
    """
    store = SnapshotStore(spark, warehouse_root)
    target, high_water = read_warehouse(spark, warehouse_root)
    tables = repair.next_tables(target, high_water, oltp)
    snap = store.begin()
    written = in_parallel({n: (lambda n=n: store.write(snap, n, tables[n], WAREHOUSE[n].schema)) for n in WAREHOUSE_ORDER})
    if not _keys_hold(spark, written):
        store.discard(snap)
        raise LoadRejected("the repaired warehouse has key or reference violations")
    facts = ("fact_session", "fact_payment")
    in_parallel({
        n: (lambda n=n: repair.corrections(n, target[n], written[n]).write.parquet(f"{snap.path}/corrections/{n}")) for n in facts
    })
    amounts = load.summary(written).select("table_name", "amount_sum")
    report = sync.report(target, written, compared=WAREHOUSE_ORDER).join(amounts, "table_name").select(*REPAIR_REPORT.names).collect()
    next_marks = {r["table_name"]: int(r["high_water"]) for r in sync.next_high_water(high_water, written).collect()}
    store.publish(snap, {"kind": "warehouse", "high_water": next_marks})
    return spark.createDataFrame([tuple(r) for r in report], REPAIR_REPORT)


TOUCHED_REPORT = T.StructType(
    [T.StructField(n, T.StringType() if n == "table_name" else T.LongType())
     for n in ["table_name", "updated", "inserted", "deleted", "blocked"]]
)


def sync_touched_rows(
    spark: SparkSession,
    warehouse_root: str,
    oltp: dict[str, DataFrame],
    touched: dict[str, incremental.Touched],
    meta: dict | None = None,
) -> SyncOutcome:
    """Merge the operational rows that changed since the last published sync into the warehouse.

    Gives the same warehouse as :func:`sync_warehouse`, but compares and writes only the rows that
    ``touched`` can affect (see :mod:`baize.plans.incremental`); ``oltp`` holds the whole tables as
    they are now.  Restricted deletes and the references of inserted rows are checked before
    publishing.  When a sync is blocked, pass its touched rows again together with the next ones.

    ``changes`` of the outcome lists every affected warehouse row, also when nothing was published.
    """
    store = SnapshotStore(spark, warehouse_root)
    record = store.current()
    if record is None:
        raise FileNotFoundError(f"no warehouse published under {warehouse_root}")
    target = OnDemand(lambda n: store.read(n, WAREHOUSE[n].schema, record))
    snap = store.begin()

    def keep(name: str, rows: DataFrame) -> DataFrame:
        path = f"{snap.path}/affected/{name}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    merge = incremental.merge_touched(target, dict(record["meta"]["high_water"]), oltp, touched, keep)

    def check() -> list:
        found = [c for c in (incremental.blocked_rows(merge), incremental.undated_rows(merge)) if c is not None]
        return _union(found).groupBy("table_name", "missing").agg(F.count_distinct("key").alias("n")).collect() if found else []

    changed = sorted({n for n, _ in merge.counts})
    done = in_parallel({"": check} | {
        n: (lambda n=n: store.change(snap, n, merge.actions[n], WAREHOUSE[n].schema, WAREHOUSE[n].key, record)) for n in changed
    })
    problems = done.pop("")
    blocked = {r["table_name"]: r["n"] for r in problems if r["missing"] is None}
    rows = [(n, *[merge.counts[n, a] for a in ("update", "insert", "delete")], blocked.get(n, 0)) for n in WAREHOUSE_ORDER]
    if not problems:
        files = {n: store.files_of(n, record) for n in WAREHOUSE_ORDER} | done
        store.publish(snap, {"kind": "warehouse", "high_water": merge.next_high_water(), **(meta or {})}, files)
    return SyncOutcome(spark.createDataFrame(rows, TOUCHED_REPORT), not problems, incremental.changed_rows(merge))


def sync_steps(spark: SparkSession, warehouse_root: str, steps: stepwise.Steps, batches: DataFrame) -> tuple[int, int]:
    """Sync the warehouse after each of ``steps`` in turn, up to the first one that is blocked.

    Gives the same warehouses as :func:`sync_touched_rows` after every step (see
    :mod:`baize.plans.stepwise`) and publishes each in its own commit before the next.  ``batches`` numbers the
    batches; a commit names those that it reflects.  Returns the step that was blocked and the first one
    after it that may not be; both are the end of ``steps`` when none is.
    """
    store = SnapshotStore(spark, warehouse_root)
    record = store.current()
    target = OnDemand(lambda n: store.read(n, WAREHOUSE[n].schema, record))
    snap = store.begin()

    def keep(name: str, rows: DataFrame) -> DataFrame:
        path = f"{snap.path}/affected/{name}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    merge = stepwise.merge_steps(target, dict(record["meta"]["high_water"]), steps, keep)
    blocked, free = stepwise.blocked_steps(merge)
    if blocked > steps.start:
        batches.write.parquet(f"{snap.path}/batches")
        listed = f"{snap.path}/batches"[len(store.root) + 1:]
        changed = in_parallel({
            n: (lambda n=n: store.change_over_time(snap, n, merge.actions(n, blocked), WAREHOUSE[n].schema, WAREHOUSE[n].key, record, steps.start))
            for n in merge.rows
        })
        files = {n: store.files_of(n, record) for n in WAREHOUSE_ORDER} | changed
        for step, marks in enumerate(merge.marks(blocked), steps.start):
            at = files | {n: changed[n] | {"step": step} for n in changed}
            store.publish(snap.after(step - steps.start), {"kind": "warehouse", "high_water": marks, "batches": {"list": listed, "last": step}}, at)
    return blocked, free


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
