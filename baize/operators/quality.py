"""Constraint checks, run as jobs that return their violations.

Parquet tables carry no constraints, so primary keys, unique columns and references are checked
by grouping and anti joins.  Every check returns a DataFrame of violations (empty when the
constraint holds) and aggregates map-side before shuffling, so a hot key costs one partial count
per partition rather than a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.functions.text import fold


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values with a null part or on more than one row (nulls group together).

    Columns: the key columns, ``n_rows``.
    """
    any_null = None
    for c in key:
        term = F.col(c).isNull()
        any_null = term if any_null is None else any_null | term
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") > 1) | any_null)
    )


def check_unique_folded(df: DataFrame, column: str) -> DataFrame:
    """Folded values of ``column`` on more than one row; nulls on two or more rows count too.

    Columns: ``value`` (smallest spelling, null for the null group), ``n_rows``.
    """
    return (
        df.groupBy(fold(column).alias("__folded"))
        .agg(F.min(column).alias("value"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select("value", "n_rows")
    )


def check_foreign_key(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Non-null values of ``child.column`` that no ``parent.parent_column`` has.

    Columns: ``key_value``, ``n_rows`` = child rows with it.  Null references pass.
    """
    refs = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    keys = parent.select(F.col(parent_column).alias("key_value")).where(
        F.col("key_value").isNotNull()
    )
    return refs.join(keys.distinct(), "key_value", "left_anti")


def blocked_deletes(
    deleted: DataFrame, key: str, child: DataFrame, child_column: str
) -> DataFrame:
    """Deleted parent keys that rows of ``child`` still reference.

    Columns: ``parent_key``, ``child_rows``.
    """
    refs = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("parent_key"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    gone = deleted.select(F.col(key).alias("parent_key")).distinct()
    return refs.join(gone, "parent_key", "left_semi")
