"""Correct a warehouse whose facts have gone stale.

A sync never changes a loaded fact, so facts keep references to customers who have since been deleted,
and such a reference blocks every later sync.  A repair gives each fact the values that a fresh load
would, but keeps what must not change: surrogate keys, and the service costs of links already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baize.functions.text import values_differ
from baize.operators.merge import upsert_delete
from baize.plans import sync
from baize.plans.load import bridge_source, payment_source, session_source
from baize.session import materialize
from baize.sources.schemas import SURROGATE, WAREHOUSE_ORDER


def next_tables(target: dict[str, DataFrame], high_water: dict[str, int], oltp: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight tables after the repair: dimensions as a sync leaves them, facts as a load builds them."""
    facts = {"fact_session", "fact_payment", "fact_session_service"}
    tables = sync.plan_sync(target, high_water, oltp, carry=facts).next

    def merged(name: str, source: DataFrame) -> DataFrame:
        key, natural = SURROGATE[name]
        return upsert_delete(target[name], source, natural, key, sync.columns(name), high_water.get(name, 0)).next

    sessions = session_source(oltp, tables["dim_customer"], tables["dim_billiardtable"], tables["dim_staff"])
    tables["fact_session"] = materialize(merged("fact_session", sessions))
    tables["fact_payment"] = merged("fact_payment", payment_source(oltp, tables["fact_session"]))
    links = bridge_source(oltp, tables["fact_session"], tables["dim_service"])
    loaded = target["fact_session_service"].select("session_key", "service_key", F.col("service_cost").alias("loaded"), F.lit(True).alias("known"))
    cost = F.when(F.col("known"), F.col("loaded")).otherwise(F.col("service_cost")).alias("service_cost")
    tables["fact_session_service"] = links.join(loaded, ["session_key", "service_key"], "left").select("session_key", "service_key", cost)
    return {n: tables[n] for n in WAREHOUSE_ORDER}


def corrections(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of a fact whose values differ between two warehouses: the key, ``old`` and ``new`` values."""
    key = SURROGATE[name][0]
    values = [c for c in sync.columns(name) if c != key]
    both = old.select(key, F.struct(*values).alias("old")).join(new.select(key, F.struct(*values).alias("new")), key)
    return both.where(values_differ(*[[F.col(f"{side}.{v}") for v in values] for side in ("old", "new")]))
