"""Gap-free key assignment without a single-partition sort.

``row_number()`` or ``dense_rank()`` over a window with no partitioning moves every row into one
task.  Instead rows are range-partitioned on the order columns and sorted within each partition;
each row gets its partition id and position, the result is checkpointed (range bounds are sampled
and could differ on recomputation), the per-partition counts are prefix-summed into offsets, and
the offsets (one row per partition, so their size is bounded by the partition count) are joined
back by broadcast.  Ties in the order columns are numbered in an arbitrary but fixed order, so
callers number unique tuples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baize.session import materialize

# Rows that one task sorts and numbers alone when their count is known.
ONE_RANGE = 1_000_000

_PART = "__part"
_POS = "__pos"
_BASE = "__base"


def _order_columns(order_by: Sequence[Column | str]) -> list[Column]:
    cols = []
    for c in order_by:
        cols.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return cols


def row_keys(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 0, count: int | None = None
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, … over ``df``'s rows in ``order_by`` order.

    String order columns sort ascending with nulls first; pass Column expressions for other
    orders.  ``start`` continues an existing key sequence (a stored high-water mark).  A caller that
    knows the ``count`` of rows saves the ranges and the checkpoint when a single one holds them all.
    """
    order = _order_columns(order_by)
    if count is not None and count <= ONE_RANGE:
        single = df.coalesce(1).sortWithinPartitions(*order)
        return single.withColumn(name, F.monotonically_increasing_id() + F.lit(start + 1).cast("bigint"))
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id())
    return _carried_on(materialize(tagged), name, start)


def _carried_on(tagged: DataFrame, name: str, start: int) -> DataFrame:
    """Turn gap-free positions within each range into keys that carry on from range to range."""
    counts = tagged.groupBy(_PART).agg(F.min(_POS).alias("p0"), F.max(_POS).alias("p1"))
    # One small row per non-empty range partition; an empty input simply has none.
    offsets = []
    running = start
    for r in sorted(counts.collect(), key=lambda r: r[_PART]):
        # key = running + (pos - p0) + 1 = pos + base
        offsets.append((r[_PART], running - r["p0"] + 1))
        running += r["p1"] - r["p0"] + 1
    schema = T.StructType(
        [T.StructField(_PART, T.IntegerType(), False), T.StructField(_BASE, T.LongType(), False)]
    )
    offsets_df = tagged.sparkSession.createDataFrame(offsets, schema)
    return (
        tagged.join(F.broadcast(offsets_df), _PART)
        .withColumn(name, (F.col(_POS) + F.col(_BASE)).cast("bigint"))
        .drop(_PART, _POS, _BASE)
    )


def dense_keys(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Add ``name`` = dense rank (from start + 1) of the ``order_by`` tuple, ascending, nulls first.

    Equal tuples fall into one range, so each range ranks its own and the numbers of distinct tuples
    are carried over.  The input is computed once.
    """
    order = _order_columns(order_by)
    ranged = df.repartitionByRange(*order).withColumn(_PART, F.spark_partition_id())
    ranked = ranged.withColumn(_POS, F.dense_rank().over(Window.partitionBy(_PART).orderBy(*order)))
    return _carried_on(materialize(ranked), name, start)
