"""Apply the change log as it streams in, late batches included.

A key's final state depends only on its starting row and its own changes in (batch_time,
change_id) order.  So each micro-batch:

1. drops changes already received (a repeated delivery has no further effect) and adds the rest to
   the received log as files of their own;
2. recomputes, from the starting tables and the *whole* received log, only the keys the new
   changes touch — a late change thereby takes its place in time order;
3. writes the rows with these keys as changes of their tables, publishes them with the tables'
   previous files, and records the micro-batch id.

So what a micro-batch writes follows its own size, once the first one has written the tables.

Between micro-batches readers see the last published snapshot.  A micro-batch replayed after a
restart finds its id already published and is skipped, so no change is applied twice or lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baize.functions.text import join_keys_null_safe
from baize.operators.merge import ACTION
from baize.plans import changelog
from baize.session import in_parallel
from baize.sources.schemas import CHANGES, OLTP, OLTP_ORDER
from baize.sources.store import SnapshotStore
from baize.sources.tables import stream_table

LOG = "received_changes"


def change_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The change log as a stream; ``path`` is a folder of files or one file."""
    return stream_table(spark, path, CHANGES, files_per_trigger)


class ChangeApplier:
    """Keeps a published operational snapshot current with a stream of changes."""

    def __init__(self, spark: SparkSession, start: dict[str, DataFrame], state_root: str,
                 after_publish: Callable[[dict[str, DataFrame], int], None] | None = None):
        self.spark = spark
        self.start = start
        self.store = SnapshotStore(spark, state_root)
        self.after_publish = after_publish

    def tables(self, record: dict | None = None) -> dict[str, DataFrame]:
        record = record or self.store.current()
        if record is None:
            return dict(self.start)
        return {n: self.store.read(n, OLTP[n].schema, record) for n in OLTP_ORDER}

    def log(self, record: dict | None = None) -> DataFrame:
        record = record or self.store.current()
        if record is None:
            return self.spark.createDataFrame([], CHANGES)
        return self.store.read(LOG, CHANGES, record)

    def received_since(self, stream_batch: int) -> DataFrame:
        """The changes that micro-batches after ``stream_batch`` brought."""
        record = self.store.current()
        parts = zip(record["meta"]["log_batches"], self.store.files_of(LOG, record)["table"], strict=True)
        late = [f"{self.store.root}/{path}" for batch, path in parts if batch > stream_batch]
        return self.spark.read.schema(CHANGES).parquet(*late) if late else self.spark.createDataFrame([], CHANGES)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        record = self.store.current()
        if record is None:
            snap = self.store.begin()
            in_parallel({n: (lambda n=n: self.store.write(snap, n, self.start[n], OLTP[n].schema)) for n in OLTP_ORDER})
            self.store.write(snap, LOG, self.spark.createDataFrame([], CHANGES), CHANGES)
            record = self.store.publish(snap, {"kind": "operational", "stream_batch": -1, "log_batches": [-1]})
        if record["meta"]["stream_batch"] < batch_id:
            record = self.apply(batch, batch_id, record)
        # A follower that lags behind after a restart catches up here.
        if self.after_publish is not None:
            self.after_publish(self.tables(record), batch_id)

    def apply(self, batch: DataFrame, batch_id: int, record: dict) -> dict:
        """Apply one micro-batch to the published tables and publish the result."""
        snap = self.store.begin()
        received = self.log(record).select("change_id")
        arrived = batch.dropDuplicates(["change_id"]).join(received, "change_id", "left_anti")
        files = {n: self.store.files_of(n, record) for n in OLTP_ORDER}
        files[LOG] = self.store.append(snap, LOG, arrived, CHANGES, record)
        fresh = self.spark.read.schema(CHANGES).parquet(snap.table(LOG))
        log = self.spark.read.schema(CHANGES).parquet(*[f"{self.store.root}/{p}" for p in files[LOG]["table"]])
        names = {r["table_name"] for r in fresh.select("table_name").distinct().collect()} & set(OLTP_ORDER)

        def change(name: str) -> dict:
            t = changelog.TARGETS[name]
            key = list(t.key)
            touched = changelog.touched_keys(fresh, name)
            named = log.where(F.col("table_name") == name)
            named = named.withColumns({k: F.col(c) for c, k in zip(t.key_from, key)})
            their_log = join_keys_null_safe(named, touched, key, "left_semi").drop(*key)
            start = join_keys_null_safe(self.start[name], touched, key, "left_semi")
            redone = changelog.apply_table(name, start, their_log)
            now = redone.withColumn(ACTION, F.lit("update")).unionByName(
                join_keys_null_safe(touched, redone.select(*key), key, "left_anti").withColumn(ACTION, F.lit("delete")), allowMissingColumns=True
            )
            return self.store.change(snap, name, now.select(ACTION, *OLTP[name].columns), OLTP[name].schema, key, record)

        files |= in_parallel({n: (lambda n=n: change(n)) for n in sorted(names)})
        meta = {"kind": "operational", "stream_batch": batch_id, "log_batches": [*record["meta"]["log_batches"], batch_id]}
        return self.store.publish(snap, meta, files)


def run_change_stream(
    spark: SparkSession, stream: DataFrame, applier: ChangeApplier, checkpoint: str,
    available_now: bool = True,
):
    """Drive ``applier`` from ``stream`` with a checkpointed foreachBatch query."""
    writer = stream.writeStream.foreachBatch(applier).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
