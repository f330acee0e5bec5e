"""Keep the warehouse current from the streaming change log.

Each micro-batch is applied to the operational snapshot (:mod:`baize.streaming.changes`); the rows it
named are then merged into the warehouse.  The warehouse commit records the micro-batch it reflects,
so a replayed micro-batch is not synced twice.  When a sync is blocked the previous warehouse stays,
and the next sync takes in every change received since the one that was last published, also after a
restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baize.plans import incremental, jobs
from baize.sources.store import SnapshotStore
from baize.streaming.changes import ChangeApplier, run_change_stream


class WarehouseFollower:
    """Syncs the warehouse under ``root`` after every applied micro-batch."""

    def __init__(self, spark: SparkSession, root: str, applier: ChangeApplier):
        self.spark = spark
        self.root = root
        self.applier = applier
        self.reports: list[tuple[int, bool]] = []

    def __call__(self, tables: dict[str, DataFrame], batch_id: int) -> None:
        synced = SnapshotStore(self.spark, self.root).current()["meta"].get("stream_batch", -1)
        if synced >= batch_id:
            return
        touched = incremental.touched_by(self.applier.received_since(synced), tables)
        outcome = jobs.sync_touched_rows(self.spark, self.root, tables, touched, meta={"stream_batch": batch_id})
        self.reports.append((batch_id, outcome.published))


def follow_changes(
    spark: SparkSession, start: dict[str, DataFrame], stream: DataFrame, out_root: str,
    checkpoint: str, available_now: bool = True,
):
    """Load a warehouse from ``start`` if none exists, then follow ``stream`` into it."""
    wh = f"{out_root}/warehouse"
    if SnapshotStore(spark, wh).current() is None:
        jobs.full_load_warehouse(spark, start, wh)
    applier = ChangeApplier(spark, start, f"{out_root}/state")
    applier.after_publish = follower = WarehouseFollower(spark, wh, applier)
    return run_change_stream(spark, stream, applier, checkpoint, available_now), follower
