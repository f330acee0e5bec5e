"""A series of warehouse syncs worked out together.

The result is that of one sync after each step of a series of changes.  Instead of running them one by
one, the operational rows carry the steps during which they stand (``since`` up to, not including,
``until``), and so do the warehouse rows that come from them:

* a row is in the warehouse for as long as its source row stands and its lookups succeed without a break;
  after a break it comes back as a new row with a new key;
* a fact keeps the values of the step that inserted it, a dimension row takes those of each step;
* new rows are numbered by the step that inserts them, then by natural key.

A sync is blocked when it would delete a row that a fact which stays refers to.  All steps before the first
such one are right as worked out.  The blocked warehouse then stays as it is, so it is also known until which
step it remains blocked at least.

As in :mod:`baize.plans.incremental`, only rows that the changes can affect are compared; the number of
Spark jobs does not depend on the number of steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baize.operators.keys import row_keys
from baize.operators.merge import ACTION
from baize.plans.incremental import LOOKUPS
from baize.plans.load import (
    DIMENSION_SOURCES,
    bridge_source,
    date_source,
    declared,
    dimension_source,
    payment_source,
    session_source,
)
from baize.plans.sync import DIMENSIONS, MATCH_KEYS, RESTRICTIONS, columns
from baize.session import in_parallel
from baize.sources.schemas import OLTP, SURROGATE
from baize.sources.store import SINCE, UNTIL

TIMES = (SINCE, UNTIL)


def meet(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Join rows on ``column`` for the steps during which both stand."""
    right = right.withColumnsRenamed({SINCE: "__since", UNTIL: "__until"})
    both = left.join(right, column).withColumns({SINCE: F.greatest(SINCE, "__since"), UNTIL: F.least(UNTIL, "__until")})
    return both.where(F.col(SINCE) < F.col(UNTIL)).drop("__since", "__until")


@dataclass
class Steps:
    """Operational tables over a series of steps, from ``start`` up to, not including, ``end``.

    ``rows`` gives every row of a table with the steps during which it stands; ``named`` the keys of the rows
    that may differ from what the warehouse reflects, or None.
    """

    start: int
    end: int
    rows: Callable[[str], DataFrame]
    named: Callable[[str], DataFrame | None]


@dataclass
class StepMerge:
    """What the syncs do to the warehouse, row by row."""

    target: dict[str, DataFrame]
    high_water: dict[str, int]
    steps: Steps
    keep: Callable[[str, DataFrame], DataFrame]
    # Every affected row with its steps.  Those that the warehouse has now stand since the step before the first.
    rows: dict[str, DataFrame] = field(default_factory=dict)
    # The same without the changes of values, by natural key.
    lives: dict[str, DataFrame] = field(default_factory=dict)
    inserted: dict[str, Counter] = field(default_factory=dict)

    def over_time(self, name: str) -> DataFrame:
        """A warehouse table, each row with its steps."""
        before = F.lit(self.steps.start - 1)
        table = self.target[name].withColumns({SINCE: before, UNTIL: F.lit(self.steps.end)})
        if name not in self.rows:
            return table
        natural = SURROGATE[name][1]
        return table.join(self.rows[name].select(natural), natural, "left_anti").unionByName(self.rows[name])

    def moved(self, name: str, column: str) -> DataFrame | None:
        """The natural keys that appear in or vanish from a table at some step."""
        if name not in self.lives:
            return None
        moving = (F.col(SINCE) >= self.steps.start) | (F.col(UNTIL) < self.steps.end)
        return self.lives[name].where(moving).select(F.col(SURROGATE[name][1]).alias(column)).distinct()

    def actions(self, name: str, stop: int) -> DataFrame:
        """The changed rows of a table before step ``stop``, each with the steps for which it counts."""
        rows, start, end = self.rows[name], self.steps.start, self.steps.end
        gone = rows.where((F.col(SINCE) < start) & (F.col(UNTIL) < end)).withColumns({SINCE: F.col(UNTIL), UNTIL: F.lit(end)})
        made = rows.where(F.col(SINCE) >= start)
        both = gone.withColumn(ACTION, F.lit("delete")).unionByName(made.withColumn(ACTION, F.lit("insert")))
        return both.where(F.col(SINCE) < stop).select(ACTION, *columns(name), *TIMES)

    def marks(self, stop: int) -> list[dict[str, int]]:
        """The high-water marks after each step before ``stop``."""
        out, marks = [], {n: self.high_water.get(n, 0) for n in SURROGATE}
        for step in range(self.steps.start, stop):
            marks = {n: mark + self.inserted.get(n, {}).get(step, 0) for n, mark in marks.items()}
            out.append(marks)
        return out


def merge_steps(
    target: dict[str, DataFrame], high_water: dict[str, int], steps: Steps, keep: Callable[[str, DataFrame], DataFrame]
) -> StepMerge:
    """Work out the syncs of a warehouse after each of ``steps``, as if none were blocked.

    ``keep`` writes a named table and returns it as written.  Keys of operational rows are unique.
    """
    merge = StepMerge(target, high_water, steps, keep)
    for step in (_dimensions, _sessions, _payments_and_links):
        plans = step(merge)
        in_parallel({n: (lambda n=n: _settle(merge, n, *plans[n])) for n in plans})
    return merge


def _settle(merge: StepMerge, name: str, old: DataFrame, new: DataFrame) -> None:
    """Join up what stands of each key without a break, and number what is new."""
    key, start = MATCH_KEYS[name], merge.steps.start
    surrogate = [SURROGATE[name][0]] if name in SURROGATE else []
    values = [c for c in columns(name) if c not in key and c not in surrogate]
    old = old.select(*columns(name), F.lit(start - 1).alias(SINCE), F.lit(start).alias(UNTIL))
    turn = Window.partitionBy(*key).orderBy(SINCE)
    breaks = F.coalesce(F.lag(UNTIL).over(turn) != F.col(SINCE), F.lit(True)).cast("int")
    spans = old.unionByName(new.select(*key, *values, *TIMES), allowMissingColumns=True)
    spans = merge.keep(f"{name}/spans", spans.withColumn("break", breaks).withColumn("life", F.sum("break").over(turn)).drop("break"))
    first = [F.min_by(F.struct(*values, *surrogate), SINCE).alias("first")]
    lives = spans.groupBy(*key, "life").agg(F.min(SINCE).alias(SINCE), F.max(UNTIL).alias(UNTIL), *first)
    lives = merge.keep(f"{name}/lives", lives.select(*key, "life", *TIMES, *[f"first.{c}" for c in (*values, *surrogate)]))
    if surrogate:
        fresh = lives.where(F.col(SINCE) >= start)
        # At most one row per step.
        merge.inserted[name] = Counter({r[0]: r[1] for r in fresh.groupBy(SINCE).count().collect()})
        if count := merge.inserted[name].total():
            fresh = row_keys(fresh.drop(*surrogate), [SINCE, *key], surrogate[0], merge.high_water.get(name, 0), count)
            lives = lives.where(F.col(SINCE) < start).unionByName(fresh.withColumn(surrogate[0], F.col(surrogate[0]).cast("int")))
        merge.lives[name] = lives
    if name in DIMENSIONS:
        lives = spans.drop(*surrogate).join(lives.select(*key, "life", *surrogate), [*key, "life"])
    merge.rows[name] = declared_over_time(name, lives)


def declared_over_time(name: str, rows: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in declared(name, rows).schema.fields}
    return rows.select(*[F.col(c).cast(t) for c, t in types.items()], *TIMES)


def _ids(parts: list[DataFrame | None]) -> DataFrame | None:
    found = [p for p in parts if p is not None]
    out = found[0] if found else None
    for p in found[1:]:
        out = out.unionByName(p)
    return out.distinct() if found else None


def _dimensions(merge: StepMerge) -> dict[str, tuple[DataFrame, DataFrame]]:
    steps, plans = merge.steps, {}

    def plan(name: str, ids: DataFrame, tables: dict[str, DataFrame]) -> None:
        natural = SURROGATE[name][1]
        old = merge.target[name].join(ids.toDF(natural), natural, "left_semi")
        plans[name] = old, dimension_source(name, tables, meet, TIMES)

    for name, (table, _) in DIMENSION_SOURCES.items():
        if (ids := steps.named(table)) is not None:
            plan(name, ids, {table: steps.rows(table).join(ids, ids.columns, "left_semi")})
    tables, types = steps.rows("billiardtables"), steps.named("tabletypes")
    of_types = tables.join(types, "tabletypeid", "left_semi").select("tablenumber") if types is not None else None
    if (ids := _ids([steps.named("billiardtables"), of_types])) is not None:
        rows = tables.join(ids, "tablenumber", "left_semi")
        plan("dim_billiardtable", ids, {"billiardtables": rows, "tabletypes": steps.rows("tabletypes")})
    dated = {n: steps.named(n) for n in ("sessions", "payments")}
    if any(ids is not None for ids in dated.values()):
        rows = {n: steps.rows(n).where(F.lit(False)) if ids is None else steps.rows(n).join(ids, ids.columns, "left_semi") for n, ids in dated.items()}
        dates = date_source(rows, [SINCE])
        # A date stays once it is there.
        dates = dates.groupBy(*[c for c in dates.columns if c != SINCE]).agg(F.min(SINCE).alias(SINCE)).withColumn(UNTIL, F.lit(steps.end))
        known = merge.target["dim_date"].select("date_key")
        plans["dim_date"] = merge.target["dim_date"].where(F.lit(False)), dates.join(known, "date_key", "left_anti")
    return plans


def _affected(merge: StepMerge, table: str, moved: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame] | None:
    """Keys and rows of a table that the changes name, or that refer to a row of the warehouse which moves."""
    key, rows = list(OLTP[table].key), merge.steps.rows(table)
    referring = [rows.join(ids, ids.columns, "left_semi").select(*key) for n, c in moved if (ids := merge.moved(n, c)) is not None]
    ids = _ids([merge.steps.named(table), *referring])
    if ids is None:
        return None
    # Written, so that the joins that follow know how few they are.
    ids = merge.keep(f"affected/{table}", ids)
    return ids, rows.join(ids, key, "left_semi")


def _sessions(merge: StepMerge) -> dict[str, tuple[DataFrame, DataFrame]]:
    found = _affected(merge, "sessions", list(LOOKUPS.items()))
    if found is None:
        return {}
    ids, rows = found
    old = merge.target["fact_session"].join(ids.toDF("session_id"), "session_id", "left_semi")
    return {"fact_session": (old, session_source({"sessions": rows}, *[merge.over_time(n) for n in LOOKUPS], meet, TIMES))}


def _payments_and_links(merge: StepMerge) -> dict[str, tuple[DataFrame, DataFrame]]:
    plans, target = {}, merge.target
    if found := _affected(merge, "payments", [("fact_session", "sessionid")]):
        ids, rows = found
        old = target["fact_payment"].join(ids.toDF("payment_id"), "payment_id", "left_semi")
        plans["fact_payment"] = old, payment_source({"payments": rows}, merge.over_time("fact_session"), meet, TIMES)
    if found := _affected(merge, "session_services", [("fact_session", "sessionid"), ("dim_service", "serviceid")]):
        ids, rows = found
        # The bridge knows sessions and services by the keys that the current warehouse gave them.
        session_keys = target["fact_session"].select(F.col("session_id").alias("sessionid"), "session_key")
        service_keys = target["dim_service"].select(F.col("service_id").alias("serviceid"), "service_key")
        pairs = ids.join(session_keys, "sessionid").join(service_keys, "serviceid").select("session_key", "service_key")
        old = target["fact_session_service"].join(pairs, ["session_key", "service_key"], "left_semi")
        new = bridge_source({"session_services": rows}, merge.over_time("fact_session"), merge.over_time("dim_service"), meet, TIMES)
        plans["fact_session_service"] = old, new
    return plans


def blocked_steps(merge: StepMerge) -> tuple[int, int]:
    """The first step whose sync is blocked, and the first one after it that may not be."""
    end, parts = merge.steps.end, []
    for parent, child, column in RESTRICTIONS:
        # The bridge is matched on the very keys that it refers to, so its rows go with them.
        if parent not in merge.lives or child == "fact_session_service":
            continue
        key, natural = SURROGATE[parent]
        back = F.coalesce(F.lead(SINCE).over(Window.partitionBy(natural).orderBy(SINCE)), F.lit(end)).alias("back")
        gone = merge.lives[parent].select(F.col(key).alias(column), F.col(UNTIL).alias("gone"), back).where(F.col("gone") < end)
        held = merge.over_time(child).join(gone, column).where(F.col(UNTIL) > F.col("gone"))
        parts.append(held.select(F.col("gone").alias("step"), F.least("back", UNTIL).alias("free"), F.col(SINCE).alias("loaded")))
    if not parts:
        return end, end
    held = parts[0]
    for p in parts[1:]:
        held = held.unionByName(p)
    held = merge.keep("held", held.groupBy("step", "loaded").agg(F.max("free").alias("free")))
    first = held.agg(F.min("step")).first()[0]
    if first is None:
        return end, end
    free = first
    # Facts that were not loaded by then do not count; at most one row per step.
    for step, until in sorted(tuple(r) for r in held.where(F.col("loaded") < first).groupBy("step").agg(F.max("free")).collect()):
        if step > free:
            break
        free = max(free, until)
    return first, free
