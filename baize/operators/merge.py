"""Snapshot merges on immutable Parquet tables, as joins plus a rewrite.

Three policies cover a warehouse:

* :func:`upsert_delete` (dimensions, SCD type 1): matched rows keep their surrogate key and take
  the source's values, nulls included; source-only rows get new keys past the high-water mark;
  target-only rows are deleted.
* :func:`insert_delete` (facts and the bridge): matched rows stay exactly as they are; source-only
  rows are inserted (with new keys when the table has a surrogate key); target-only rows go.
* :func:`insert_only` (the date dimension): source-only rows are added; nothing is deleted.

None needs a full outer join: the next table is the source left-joined to the target's keys (or
the target semi-joined to the source), plus an anti join for the new rows.  Only key columns
cross the shuffle on the side that contributes no values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.functions.text import join_keys_null_safe, values_differ
from baize.operators.keys import row_keys

# What a merge does to a row: "insert", "update" or "delete".
ACTION = "action"


@dataclass
class MergeResult:
    """The next table and what the merge did."""

    next: DataFrame
    inserted: DataFrame
    deleted: DataFrame
    kept: DataFrame
    updated: DataFrame | None = None


def source_key_problems(source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Match keys of a merge source that are null or repeated (a valid source has none)."""
    any_null = None
    for c in on:
        term = F.col(c).isNull()
        any_null = term if any_null is None else any_null | term
    return (
        source.groupBy(*on)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") > 1) | any_null)
    )


def upsert_delete(
    target: DataFrame,
    source: DataFrame,
    natural: str,
    surrogate: str,
    columns: Sequence[str],
    high_water: int,
) -> MergeResult:
    """Dimension merge: overwrite matches, insert new rows with keys past ``high_water``, delete vanished."""
    values = [c for c in columns if c not in (natural, surrogate)]
    old = target.select(natural, surrogate, *[F.col(v).alias(f"__old_{v}") for v in values])
    joined = source.join(old, natural, "left")
    matched = joined.where(F.col(surrogate).isNotNull())
    fresh = joined.where(F.col(surrogate).isNull()).drop(surrogate)
    inserted = row_keys(fresh.select(natural, *values), [natural], surrogate, high_water)
    nxt = matched.select(*columns).unionByName(inserted.select(*columns))
    updated = matched.where(
        values_differ([F.col(v) for v in values], [F.col(f"__old_{v}") for v in values])
    ).select(*columns)
    deleted = target.join(source.select(natural), natural, "left_anti")
    return MergeResult(nxt, inserted.select(*columns), deleted, matched.select(*columns), updated)


def insert_delete(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    surrogate: str | None = None,
    high_water: int = 0,
) -> MergeResult:
    """Fact merge: keep matches untouched, insert new rows, delete vanished ones."""
    on = list(on)
    keys = source.select(*on)
    kept = target.join(keys, on, "left_semi")
    fresh = source.join(target.select(*on), on, "left_anti")
    if surrogate is not None:
        fresh = row_keys(fresh, on, surrogate, high_water)
    inserted = fresh.select(*columns)
    nxt = kept.select(*columns).unionByName(inserted)
    deleted = target.join(keys, on, "left_anti")
    return MergeResult(nxt, inserted, deleted, kept.select(*columns))


def insert_only(target: DataFrame, source: DataFrame, on: Sequence[str], columns: Sequence[str]) -> MergeResult:
    """Add source-only rows; matched rows take the source's (identical) values; never delete."""
    on = list(on)
    fresh = source.join(target.select(*on), on, "left_anti").select(*columns)
    stay = target.join(source.select(*on), on, "left_anti").select(*columns)
    nxt = source.select(*columns).unionByName(stay)
    empty = target.where(F.lit(False)).select(*columns)
    return MergeResult(nxt, fresh, empty, target.select(*columns))


def row_actions(old: DataFrame, new: DataFrame, key: Sequence[str], values: Sequence[str], update: bool = False) -> DataFrame:
    """What turns the rows ``old`` into the rows ``new``, matched on ``key``: ``action``, the key, values.

    An inserted or updated row has its new values, a deleted one its old values.  Matched rows are
    left out unless ``update`` is set and one of the new values differs.  ``old`` may have more columns,
    such as a surrogate key; they come along and are null for inserted rows.  Keys must be unique.
    """
    more = [c for c in old.columns if c not in key and c not in values]
    before = old.select(*key, F.struct(*values, *more).alias("__old"), F.lit(None).alias("__new"))
    after = new.select(*key, F.lit(None).alias("__old"), F.struct(*values).alias("__new"))
    rows = before.unionByName(after).groupBy(*key).agg(*[F.any_value(c, F.lit(True)).alias(c) for c in ("__old", "__new")])
    action = F.when(F.col("__old").isNull(), "insert").when(F.col("__new").isNull(), "delete")
    if update:
        action = action.when(values_differ(*[[F.col(f"{side}.{v}") for v in values] for side in ("__old", "__new")]), "update")
    now = [F.when(F.col("__new").isNull(), F.col(f"__old.{v}")).otherwise(F.col(f"__new.{v}")).alias(v) for v in values]
    return rows.withColumn(ACTION, action).where(F.col(ACTION).isNotNull()).select(ACTION, *key, *now, *[F.col(f"__old.{c}").alias(c) for c in more])


def apply_actions(table: DataFrame, actions: DataFrame, key: Sequence[str]) -> DataFrame:
    """The table after :func:`row_actions`; untouched rows pass through without a shuffle while the
    changed rows are few enough to broadcast."""
    kept = join_keys_null_safe(table, actions.select(*key), list(key), "left_anti")
    return kept.unionByName(actions.where(F.col(ACTION) != "delete").select(*table.columns))
