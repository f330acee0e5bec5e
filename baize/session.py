"""Session-level helpers: the shared checkpoint folder and lineage cuts.

Jobs cut lineage with reliable ``checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``, so that a lost executor never forces a recomputation that could change
range bounds or row order.  The folder is read from the session; callers that run without a
cluster setting run only in local mode, where a fresh folder of the session's own is used.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Independent jobs of one step (the four dimensions, the eight table writes) are submitted
# together; the scheduler interleaves their tasks.
PARALLEL_JOBS = 8

# Shuffled bytes that one task takes in when it groups or joins bare keys.
KEY_BYTES = "4m"
_TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        # A single-machine session has no shared folder to name; use a fresh one of its own.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="baize-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir (a folder every executor can reach)"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` (eagerly) and return the checkpointed frame."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def small_key_tasks(spark: SparkSession) -> Iterator[None]:
    """Spread the keys that actions within this block group or join over more tasks.

    Bare keys take up few bytes in a shuffle and some twenty times as many in memory, so a partition
    of the usual size would hold ten million of them.
    """
    before = spark.conf.get(_TASK_BYTES, None)
    spark.conf.set(_TASK_BYTES, KEY_BYTES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_TASK_BYTES)
        else:
            spark.conf.set(_TASK_BYTES, before)


def scratch_location(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the checkpoint folder for a run's own outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/baize-runs/{label}-{uuid.uuid4().hex[:12]}"


class OnDemand(dict):
    """Tables by name, each set up when it is first asked for."""

    def __init__(self, make: Callable[[str], DataFrame]):
        super().__init__()
        self.make = make

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self.make(name)
        return self[name]


def in_parallel(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions concurrently from the driver; results keep the keys' order."""
    if len(tasks) <= 1:
        return {k: fn() for k, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(PARALLEL_JOBS, len(tasks))) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
        return {k: f.result() for k, f in futures.items()}
