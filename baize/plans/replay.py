"""Catch a warehouse up batch by batch, resumably.

For each logged batch in (batch_time, batch_id) order: apply its changes to the operational state,
then sync the warehouse to that state; publish it when no delete is blocked, otherwise keep the
previous warehouse and take the batch's changes into the next sync.  Facts freeze at the batch that
first inserts them, so the result differs from one sync at the end.

The operational state is never written batch by batch, and batches are not synced one by one.  The log is
evaluated once into a small table of what each row that it names looked like after each batch.  From it
:mod:`baize.plans.stepwise` works out all syncs up to the next blocked one together.  They are then published
in order, each with a commit of its own, so that readers can see the warehouse after every batch.

Each warehouse commit names the batches it reflects.  A run that stops resumes after the last batch
synced.  A batch that turns up late is synced by the next run, which evaluates it at its own place
in time, so later changes to the same rows still win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baize.plans import changelog, jobs, load
from baize.plans.stepwise import Steps
from baize.session import in_parallel, scratch_location
from baize.sources.schemas import OLTP, OLTP_ORDER
from baize.sources.store import SINCE, UNTIL, SnapshotStore

ORDER = ("n", "change_id")


class BatchStates:
    """The operational tables as they stood after each batch of a log, batches being numbered in order."""

    def __init__(self, spark: SparkSession, oltp: dict[str, DataFrame], changes: DataFrame):
        self.oltp = oltp
        found = changes.groupBy("batch_id").agg(F.min("batch_time").alias("at")).orderBy("at", "batch_id").collect()
        # One number per batch.
        self.batches = [r["batch_id"] for r in found]
        self.numbers = spark.createDataFrame(list(enumerate(self.batches)), "n int, batch_id bigint")
        numbered = changes.join(self.numbers, "batch_id")
        where = scratch_location(spark, "batch-states")

        def write(name: str) -> DataFrame:
            states = changelog.states(name, oltp[name], numbered, ORDER, "n")
            times = {SINCE: F.coalesce("n", F.lit(-1)), UNTIL: F.coalesce(UNTIL, F.lit(len(self.batches)))}
            states.withColumns(times).drop("n").write.parquet(f"{where}/{name}")
            return spark.read.parquet(f"{where}/{name}")

        logged = {r["table_name"] for r in changes.select("table_name").distinct().collect()}
        self.states = in_parallel({n: (lambda n=n: write(n)) for n in OLTP_ORDER if n in logged})

    def steps(self, first: int, start: int) -> Steps:
        """The tables after batch number ``start`` and each later one; what batches before ``first`` changed
        is known to the warehouse."""
        end = len(self.batches)

        def rows(name: str) -> DataFrame:
            key = list(OLTP[name].key)
            whole = self.oltp[name].select(*key, *OLTP[name].values).withColumns({SINCE: F.lit(start), UNTIL: F.lit(end)})
            if name not in self.states:
                return whole
            now = self.states[name].where(F.col("present") & (F.col(UNTIL) > start)).withColumn(SINCE, F.greatest(SINCE, F.lit(start)))
            named = self.states[name].where(F.col(UNTIL) == end).select(*key)
            return whole.join(named, key, "left_anti").unionByName(now.select(*whole.columns))

        def named(name: str) -> DataFrame | None:
            if name not in self.states:
                return None
            return self.states[name].where(F.col(SINCE) >= first).select(*OLTP[name].key).distinct()

        return Steps(start, end, rows, named)


def _synced(spark: SparkSession, store: SnapshotStore) -> set[int]:
    """The batches that the current warehouse reflects."""
    batches = store.current()["meta"].get("batches")
    if batches is None:
        return set()
    listed = spark.read.parquet(f"{store.root}/{batches['list']}").where(F.col("n") <= batches["last"])
    return {r["batch_id"] for r in listed.select("batch_id").collect()}


def replay_change_batches(
    spark: SparkSession, oltp: dict[str, DataFrame], changes: DataFrame, out_root: str
) -> DataFrame:
    """Run (or resume) the batch-by-batch catch-up under ``out_root``; report the final warehouse."""
    root = f"{out_root}/warehouse"
    store = SnapshotStore(spark, root)
    if store.current() is None:
        jobs.full_load_warehouse(spark, oltp, root)
    states = BatchStates(spark, oltp, changes)
    done = _synced(spark, store)
    reached = max((n for n, b in enumerate(states.batches) if b in done), default=-1)
    first = next((n for n, b in enumerate(states.batches) if b not in done), len(states.batches))
    # A batch that turned up late is synced together with those behind it, whose outcome it may have changed.
    start = max(first, reached)
    while max(first, start) < len(states.batches):
        blocked, free = jobs.sync_steps(spark, root, states.steps(first, start), states.numbers)
        # The next sync also takes in what an earlier one was blocked on.
        first, start = blocked if blocked > start else first, free
    tables, high_water = jobs.read_warehouse(spark, root)
    rows = load.summary(tables, high_water).collect()
    return spark.createDataFrame([tuple(r) for r in rows], jobs.LOAD_REPORT)
