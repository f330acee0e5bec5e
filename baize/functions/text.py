"""Text comparison helpers.

Natural keys arrive in several spellings (``Ann@example.com``, ``ann@example.com ``).  They are
compared in a folded form: lower case with trailing spaces removed; leading and inner spaces
stay.  Where folding merges spellings, the one kept is the smallest in code-point order, which is
what ``min`` gives on Spark strings (they compare as UTF-8 bytes).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Folded form of a text column: ``lower(rtrim(c))``; null stays null."""
    return F.lower(F.rtrim(_col(c)))


def null_safe_equal(left: list[Column], right: list[Column]) -> Column:
    """True when every pair is equal, treating two nulls as equal."""
    return reduce(lambda a, b: a & b, [a.eqNullSafe(b) for a, b in zip(left, right)], F.lit(True))


def values_differ(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, treating two nulls as equal."""
    return ~null_safe_equal(left, right)


def join_keys_null_safe(left, right, keys: list[str], how: str, extra: list[tuple[str, str]] = ()):
    """Join ``left`` to ``right`` on ``keys`` where two nulls count as equal.

    The right side's key columns are renamed first, so the condition never refers to two
    columns of one name (which self-joins of derived frames would make ambiguous).  ``extra``
    adds plain equalities between a left column and a right column; the right side's other
    columns are kept.
    """
    others = [c for c in right.columns if c not in keys]
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *others)
    cond = null_safe_equal([left[k] for k in keys], [F.col(f"__r_{k}") for k in keys])
    for a, b in extra:
        cond = cond & (left[a] == renamed[b])
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return left.join(renamed.select(*[f"__r_{k}" for k in keys], *[b for _, b in extra]), cond, how)
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])
