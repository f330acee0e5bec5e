"""The salon's change log applied to its operational tables.

Six tables stamp ``modifiedon`` with a change's batch time whenever a row is inserted or updated,
even when no value changed; table types and session-service links are stamped only on insert.
The log may deliver a change twice and out of order; changes are deduplicated on change_id and
ordered by (batch_time, change_id), so arrival order never matters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baize.functions.text import join_keys_null_safe, null_safe_equal, values_differ
from baize.operators.changes import apply_sequence, dedupe, problems, row_states, sequence
from baize.session import in_parallel
from baize.sources.schemas import OLTP, OLTP_ORDER


@dataclass(frozen=True)
class ChangeTarget:
    """How the log addresses one table: its key built from the change row, and its stamp rule."""

    table: str
    key_from: tuple[str, ...]
    stamp: str | None

    @property
    def key(self) -> tuple[str, ...]:
        return OLTP[self.table].key

    def key_columns(self) -> list[Column]:
        return [F.col(c) for c in self.key_from]


TARGETS: dict[str, ChangeTarget] = {
    "customers": ChangeTarget("customers", ("key_id",), "write"),
    "staff": ChangeTarget("staff", ("key_id",), "write"),
    "tabletypes": ChangeTarget("tabletypes", ("key_id",), "insert"),
    "billiardtables": ChangeTarget("billiardtables", ("key_id",), "write"),
    "services": ChangeTarget("services", ("key_id",), "write"),
    "sessions": ChangeTarget("sessions", ("key_id",), "write"),
    "session_services": ChangeTarget("session_services", ("key_id", "key_id2"), "insert"),
    "payments": ChangeTarget("payments", ("key_id",), "write"),
}


def changes_for(changes: DataFrame, table: str) -> DataFrame:
    """One table's changes, each change_id once."""
    return dedupe(changes.where(F.col("table_name") == table))


def touched_keys(changes: DataFrame, table: str) -> DataFrame:
    """The keys of one table that the changes name, each once."""
    t = TARGETS[table]
    named = changes.where(F.col("table_name") == table)
    return named.select(*[F.col(c).alias(k) for c, k in zip(t.key_from, t.key)]).distinct()


def sequenced(
    table: str, current: DataFrame, changes: DataFrame, order: Sequence[str] = ("batch_time", "change_id")
) -> DataFrame:
    t = TARGETS[table]
    return sequence(current, changes_for(changes, table), list(t.key), t.key_columns(), order)


def states(
    table: str, current: DataFrame, changes: DataFrame, order: Sequence[str] = ("batch_time", "change_id"), step: str = "batch_time"
) -> DataFrame:
    """What the rows named by the log looked like after each step (see :func:`baize.operators.changes.row_states`)."""
    seq = sequenced(table, current, changes, order)
    return row_states(current, seq, TARGETS[table].key, OLTP[table].values, order, step)


def apply_table(
    table: str, current: DataFrame, changes: DataFrame, seq: DataFrame | None = None
) -> DataFrame:
    """One operational table after every logged change to it."""
    t = TARGETS[table]
    seq = seq if seq is not None else sequenced(table, current, changes)
    return apply_sequence(current, seq, list(t.key), OLTP[table].values, t.stamp)


def sequence_all(oltp: dict[str, DataFrame], changes: DataFrame) -> dict[str, DataFrame]:
    """Each table's changes evaluated at their turn (the eight are sequenced concurrently)."""
    return in_parallel({n: (lambda n=n: sequenced(n, oltp[n], changes)) for n in OLTP_ORDER})


def apply_all(
    oltp: dict[str, DataFrame], changes: DataFrame, seqs: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """All eight operational tables after the log."""
    seqs = seqs or sequence_all(oltp, changes)
    return {name: apply_table(name, oltp[name], changes, seqs[name]) for name in OLTP_ORDER}


def outcomes(
    oltp: dict[str, DataFrame], changes: DataFrame, seqs: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Every deduplicated change of a known table with its evaluation at its turn."""
    seqs = seqs or sequence_all(oltp, changes)
    parts = []
    for name in OLTP_ORDER:
        seq = seqs[name]
        parts.append(
            seq.select(
                F.lit(name).alias("table_name"), "change_id", "op", "image", "before", "effective"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_summary(
    oltp: dict[str, DataFrame],
    after: dict[str, DataFrame],
    changes: DataFrame,
    seqs: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Per table: rows after, and distinct changes inserted, updated, deleted and rejected."""
    evaluated = outcomes(oltp, changes, seqs)
    rejected_ids = problems(evaluated).select("change_id").distinct().withColumn("__rej", F.lit(True))
    flagged = evaluated.join(rejected_ids, "change_id", "left")
    eff = F.col("effective")
    counts = flagged.groupBy("table_name").agg(
        F.count_distinct(F.when(eff & (F.col("op") == "insert"), F.col("change_id"))).alias("inserted"),
        F.count_distinct(F.when(eff & (F.col("op") == "update"), F.col("change_id"))).alias("updated"),
        F.count_distinct(F.when(eff & (F.col("op") == "delete"), F.col("change_id"))).alias("deleted"),
        F.count_distinct(F.when(F.col("__rej"), F.col("change_id"))).alias("rejected"),
    )
    rows = None
    for name in OLTP_ORDER:
        r = after[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        rows = r if rows is None else rows.unionByName(r)
    out = rows.join(counts, "table_name", "left")
    return out.select(
        "table_name",
        F.col("row_count").cast("bigint"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ["inserted", "updated", "deleted", "rejected"]
        ],
    )


def log_problems(oltp: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Repeated deliveries and every change that cannot take effect, one row per problem."""
    repeated = (
        changes.groupBy("change_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("table_name").alias("table_name"),
            F.first("op").alias("op"),
        )
        .where(F.col("n") > 1)
        .select("change_id", "table_name", "op", F.lit("repeated").alias("problem"))
    )
    unknown = (
        dedupe(changes.where(~F.col("table_name").isin(*OLTP_ORDER) | F.col("table_name").isNull()))
        .select("change_id", "table_name", "op")
    )
    unknown_table = unknown.withColumn("problem", F.lit("unknown_table"))
    op = F.col("op")
    unknown_table_ops = (
        unknown.where(~op.isin("insert", "update", "delete") | op.isNull())
        .withColumn("problem", F.lit("unknown_op"))
    )
    unknown_table_images = (
        dedupe(changes.where(~F.col("table_name").isin(*OLTP_ORDER) | F.col("table_name").isNull()))
        .where(op.isin("insert", "update") & F.col("image").isNull())
        .select("change_id", "table_name", "op", F.lit("no_image").alias("problem"))
    )
    evaluated = outcomes(oltp, changes)
    found = problems(evaluated).join(
        evaluated.select("change_id", "table_name"), "change_id"
    ).select("change_id", "table_name", "op", "problem")
    return (
        repeated.unionByName(unknown_table)
        .unionByName(unknown_table_ops)
        .unionByName(unknown_table_images)
        .unionByName(found)
    )


def unstamped_rows(after: dict[str, DataFrame]) -> DataFrame:
    """Every row of the final table types and links, in one shape."""
    types = after["tabletypes"].select(
        F.lit("tabletypes").alias("table_name"),
        F.col("tabletypeid").alias("key_id"),
        F.lit(None).cast("bigint").alias("key_id2"),
        "typename",
        "modifiedon",
    )
    links = after["session_services"].select(
        F.lit("session_services").alias("table_name"),
        F.col("sessionid").alias("key_id"),
        F.col("serviceid").alias("key_id2"),
        F.lit(None).cast("string").alias("typename"),
        "modifiedon",
    )
    return types.unionByName(links)


def classify(
    before: dict[str, DataFrame], after: dict[str, DataFrame], changes: DataFrame
) -> DataFrame:
    """Label every key of every table inserted, deleted, changed or unchanged by the log.

    Only keys the log touches can differ, so untouched keys are labelled 'unchanged' from the
    before table alone; touched keys are compared with a full outer join restricted to them.
    """
    parts = []
    for name in OLTP_ORDER:
        spec = OLTP[name]
        key = list(spec.key)
        touched = touched_keys(changes, name)
        b = join_keys_null_safe(before[name], touched, key, "left_semi")
        a = join_keys_null_safe(after[name], touched, key, "left_semi")
        vals = spec.values
        bb = b.select(*key, F.lit(True).alias("__b"), *[F.col(c).alias(f"b_{c}") for c in vals])
        aa = a.select(
            *[F.col(k).alias(f"__ak_{k}") for k in key],
            F.lit(True).alias("__a"),
            *[F.col(c).alias(f"a_{c}") for c in vals],
        )
        cond = null_safe_equal([F.col(k) for k in key], [F.col(f"__ak_{k}") for k in key])
        j = bb.join(aa, cond, "full_outer").select(
            *[F.coalesce(F.col(k), F.col(f"__ak_{k}")).alias(k) for k in key], "__b", "__a",
            *[f"b_{c}" for c in vals], *[f"a_{c}" for c in vals],
        )
        diff = values_differ([F.col(f"b_{c}") for c in vals], [F.col(f"a_{c}") for c in vals])
        status = (
            F.when(F.col("__b").isNull(), "inserted")
            .when(F.col("__a").isNull(), "deleted")
            .when(diff, "changed")
            .otherwise("unchanged")
        )
        keys2 = F.col(key[1]) if len(key) > 1 else F.lit(None)
        changed = j.select(
            F.lit(name).alias("table_name"),
            F.col(key[0]).alias("key_id"),
            keys2.cast("bigint").alias("key_id2"),
            status.alias("status"),
        )
        same = join_keys_null_safe(before[name], touched, key, "left_anti").select(
            F.lit(name).alias("table_name"),
            F.col(key[0]).alias("key_id"),
            keys2.cast("bigint").alias("key_id2"),
            F.lit("unchanged").alias("status"),
        )
        parts.append(same.unionByName(changed))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
