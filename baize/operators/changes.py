"""Applying a log of row changes to a keyed table, with change stamps.

Changes apply one at a time in (batch_time, change_id) order: an insert adds an absent key, an
update overwrites a present one (nulls included), a delete removes a present one; a change without
an image, or of an unknown kind, has no effect.  Since a change only touches its own key, the
final table is decided key by key:

* whether a key is present before a change is the last presence-setting change before it
  (an insert with an image sets "present", a delete "absent"), else its presence in the table;
* a key's final values are those of its last effective insert or update, else its old values.

The first is a scan in time order within each key, split so that no key's changes are gathered
into one task (:func:`neighbours`); the second a grouped ``max`` of ordered structs,
aggregated map-side.  The large table meets the change set only through a semi join (the rows
of touched keys) and an anti join (the untouched rows, which pass through unchanged), which the
optimizer broadcasts while the change set is small and sort-merges beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baize.functions.text import join_keys_null_safe
from baize.session import materialize

OPS = ("insert", "update", "delete")


def dedupe(changes: DataFrame) -> DataFrame:
    """One row per change_id: a repeated delivery counts once (its copies are identical)."""
    return changes.dropDuplicates(["change_id"])


def sequence(
    table: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    key_from: Sequence[Column],
    order: Sequence[str] = ("batch_time", "change_id"),
) -> DataFrame:
    """Evaluate each change of one table at its turn.

    ``changes`` holds one table's deduplicated changes; ``key_from`` builds the table's key
    columns from a change row.  Returns one row per change: the ``order`` columns, op, image, the key
    columns, ``before`` (key present at its turn), ``effective`` and ``setter``.

    The rows of the table that the log touches enter the scan as the first event of their key.
    """
    ch = changes.select(*order, "op", "image", *[k.alias(name) for k, name in zip(key_from, key)])
    touched = ch.select(*key).distinct()
    present = table.select(*key).join(touched, list(key), "left_semi")
    op, has_image = F.col("op"), F.col("image").isNotNull()
    setter = F.when((op == "insert") & has_image, F.lit(True)).when(op == "delete", F.lit(False))
    events = ch.withColumn("setter", setter).withColumn("__start", F.lit(False)).unionByName(
        present.withColumn("setter", F.lit(True)).withColumn("__start", F.lit(True)), allowMissingColumns=True
    )
    seq = neighbours(events, key, order, before={"__prev": "setter"}).where(~F.col("__start"))
    before = F.coalesce("__prev", F.lit(False))
    effective = (
        ((op == "insert") & has_image & ~before)
        | ((op == "update") & has_image & before)
        | ((op == "delete") & before)
    )
    return seq.withColumn("before", before).withColumn("effective", effective).drop("__prev", "__start")


def neighbours(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    before: dict[str, str] | None = None,
    after: dict[str, str] | None = None,
) -> DataFrame:
    """Add what stands next to each row in its key's order (nulls come first).

    ``before`` maps a new column to the column whose last non-null value before the row it takes,
    ``after`` to the one whose next non-null value after the row it takes.

    A key may own a large share of the rows, so they are not gathered into one task.  They are
    range-partitioned on (key, order) and checkpointed (so the bounds stay fixed); windows run per
    (partition, key) chunk, and each chunk takes over the value next to it from the key's other
    chunks through a second window over one summary row per chunk, whose count per key is bounded by
    the partition count.
    """
    key, order = list(key), list(order)
    ranged = materialize(
        rows.repartitionByRange(*[F.col(c).asc_nulls_first() for c in key + order]).withColumn("__part", F.spark_partition_id())
    )
    place = F.struct(*order)
    within, chunks, carried = {}, {}, {}
    for names, last in ((before or {}, True), (after or {}, False)):
        ways = [F.col(c).asc_nulls_first() if last else F.col(c).desc_nulls_last() for c in order]
        inside = Window.partitionBy("__part", *key).orderBy(*ways).rowsBetween(Window.unboundedPreceding, -1)
        part = F.col("__part").asc() if last else F.col("__part").desc()
        outside = Window.partitionBy(*key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
        pick = F.max_by if last else F.min_by
        for name, source in names.items():
            within[name] = F.last(source, ignorenulls=True).over(inside)
            chunks[f"__of_{name}"] = pick(F.col(source), F.when(F.col(source).isNotNull(), place))
            carried[f"__by_{name}"] = F.last(f"__of_{name}", ignorenulls=True).over(outside)
    summary = ranged.groupBy("__part", *key).agg(*[c.alias(n) for n, c in chunks.items()]).withColumns(carried)
    summary = summary.select(F.col("__part").alias("__cpart"), *key, *carried)
    joined = join_keys_null_safe(ranged.withColumns(within), summary, key, "inner", extra=[("__part", "__cpart")])
    return joined.withColumns({n: F.coalesce(n, f"__by_{n}") for n in within}).drop("__part", "__cpart", *carried)


def row_states(
    table: DataFrame, seq: DataFrame, key: Sequence[str], values: Sequence[str], order: Sequence[str], step: str
) -> DataFrame:
    """What each key that the log names looked like after every step that names it.

    ``seq`` comes from :func:`sequence`; ``step`` is one of its columns that never falls along
    ``order``, such as a batch's time or number.  Returns the key, ``step``, ``until`` (the next step
    that names the key, null for the last), ``present`` and the values, which are null where the key
    is absent.  The state that the table starts with has a null ``step``.
    """
    def state(present: Column, row: str) -> Column:
        return F.struct(present.alias("present"), *[F.when(present, F.col(f"{row}{v}")).alias(v) for v in values])

    last = [c for c in order if c != step]
    changed = seq.select(*key, *order, F.when(F.col("effective"), state(F.col("op") != "delete", "image.")).alias("state"))
    start = table.join(seq.select(*key).distinct(), list(key), "left_semi").select(*key, state(F.lit(True), "").alias("state"))
    rows = neighbours(changed.unionByName(start, allowMissingColumns=True), key, order, before={"was": "state"})
    rows = rows.withColumn("state", F.coalesce("state", "was"))
    # Nulls sort first in a struct, and every group has its own step.
    steps = rows.groupBy(*key, step).agg(F.max_by("state", F.struct(*last)).alias("state"))
    steps = neighbours(steps, key, [step], after={"until": step})
    return steps.select(*key, step, "until", F.coalesce("state.present", F.lit(False)).alias("present"), *[f"state.{v}" for v in values])


def problems(seq: DataFrame) -> DataFrame:
    """Reasons a sequenced change had no effect: one row per (change_id, problem)."""
    op = F.col("op")
    img = F.col("image").isNull()
    checks = [
        ("unknown_op", ~op.isin(*OPS) | op.isNull()),
        ("no_image", op.isin("insert", "update") & img),
        ("insert_existing", (op == "insert") & F.col("before")),
        ("update_missing", (op == "update") & ~F.col("before")),
        ("delete_missing", (op == "delete") & ~F.col("before")),
    ]
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return seq.select("change_id", "op", F.explode(found).alias("problem"))


def apply_sequence(
    table: DataFrame,
    seq: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    stamp: str | None,
    stamp_column: str = "modifiedon",
) -> DataFrame:
    """The table after its sequenced changes.

    ``stamp`` is ``"write"`` (inserted and updated rows take the change's batch_time),
    ``"insert"`` (only inserted rows do; updates keep the old stamp) or ``None``.
    """
    op = F.col("op")
    eff = F.col("effective")
    order = ["batch_time", "change_id"]
    fin = seq.groupBy(*key).agg(
        F.max(F.when(F.col("setter").isNotNull(), F.struct(*order, "setter"))).alias("__set"),
        F.max(F.when(eff & op.isin("insert", "update"), F.struct(*order, "image"))).alias("__write"),
        F.max(F.when(eff & (op == "insert"), F.struct(*order))).alias("__insert"),
    )
    old = table.join(fin.select(*key), list(key), "left_semi").withColumn("__row", F.lit(True))
    rows = fin.join(old, list(key), "left")
    present = F.coalesce(F.col("__set.setter"), F.col("__row").isNotNull())
    wrote = F.col("__write").isNotNull()
    out = [F.col(k) for k in key]
    for c in table.columns:
        if c in key:
            continue
        if c == stamp_column and stamp is not None:
            if stamp == "write":
                out.append(F.when(wrote, F.col("__write.batch_time")).otherwise(F.col(c)).alias(c))
            else:
                ins = F.col("__insert").isNotNull()
                out.append(F.when(ins, F.col("__insert.batch_time")).otherwise(F.col(c)).alias(c))
        elif c in values:
            out.append(F.when(wrote, F.col(f"__write.image.{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    changed = rows.where(present).select(*out)
    untouched = table.join(fin.select(*key), list(key), "left_anti")
    return untouched.unionByName(changed.select(*table.columns))
