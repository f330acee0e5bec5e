"""Named queries over an export folder.

Every function here takes ``(spark, root)``, where ``root`` is a folder holding the flat extract
(``flat_extract.parquet``), the operational snapshot (``oltp_<table>.parquet``) and the change
log (``oltp_changes.parquet``), and returns a DataFrame.  Queries that the job definitions say
must write (ingest, normalisation, loads, syncs, stamping) run the job into a fresh folder under
the session's checkpoint folder and return what it reports or wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baize.plans import changelog, historical, history, incremental, jobs, load, normalize, reports, sync
from baize.session import in_parallel, materialize, scratch_location, small_key_tasks
from baize.sources import extract as ex
from baize.sources.schemas import OLTP, WAREHOUSE, WAREHOUSE_ORDER
from baize.sources.store import SnapshotStore
from baize.sources.tables import read_changes, read_operational


def _found(violations: DataFrame) -> DataFrame:
    with small_key_tasks(violations.sparkSession):
        return materialize(violations)


# -- inputs ------------------------------------------------------------------------------------
def extract_of(spark: SparkSession, root: str) -> DataFrame:
    return ex.read_extract(spark, f"{root}/flat_extract.parquet")


def staging_of(spark: SparkSession, root: str) -> DataFrame:
    """The rows ingest keeps, typed (computed, not written)."""
    return ex.staging(extract_of(spark, root))


def operational_of(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_operational(spark, root)


def changes_of(spark: SparkSession, root: str) -> DataFrame:
    return read_changes(spark, f"{root}/oltp_changes.parquet")


def normalised_of(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return normalize.conform_normalised(normalize.build_all(staging_of(spark, root)))


def after_changes_of(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return changelog.apply_all(operational_of(spark, root), changes_of(spark, root))


# -- extract -----------------------------------------------------------------------------------
def check_extract_domains(spark: SparkSession, root: str) -> DataFrame:
    return ex.domain_counts(extract_of(spark, root))


def ingest_extract(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_location(spark, "ingest")
    return jobs.ingest_extract(spark, extract_of(spark, root), out).staging


def extract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_location(spark, "ingest")
    return jobs.ingest_extract(spark, extract_of(spark, root), out).quarantine


def settle_extract(spark: SparkSession, root: str) -> DataFrame:
    """The staging rows with one value per key, without those that cannot be normalised."""
    return jobs.settle_extract(spark, staging_of(spark, root), scratch_location(spark, "settled")).staging


# -- normalisation -----------------------------------------------------------------------------
def norm_customers(spark: SparkSession, root: str) -> DataFrame:
    return normalize.customers(staging_of(spark, root))


def norm_staff(spark: SparkSession, root: str) -> DataFrame:
    return normalize.staff(staging_of(spark, root))


def norm_tabletypes(spark: SparkSession, root: str) -> DataFrame:
    return normalize.tabletypes(staging_of(spark, root))


def norm_billiardtables(spark: SparkSession, root: str) -> DataFrame:
    st = staging_of(spark, root)
    return normalize.billiardtables(st, normalize.tabletypes(st)).select(
        F.col("tablenumber").cast("int"), "tabletypeid", "hourlyrate", "modifiedon"
    )


def norm_services(spark: SparkSession, root: str) -> DataFrame:
    return normalize.services(staging_of(spark, root))


def norm_sessions(spark: SparkSession, root: str) -> DataFrame:
    st = staging_of(spark, root)
    return normalize.sessions(st, normalize.customers(st), normalize.staff(st))


def norm_session_services(spark: SparkSession, root: str) -> DataFrame:
    st = staging_of(spark, root)
    return normalize.session_services(st, normalize.services(st))


def norm_payments(spark: SparkSession, root: str) -> DataFrame:
    return normalize.payments(staging_of(spark, root))


def customer_email_keys(spark: SparkSession, root: str) -> DataFrame:
    return normalize.customer_email_keys(staging_of(spark, root))


def text_folding_variants(spark: SparkSession, root: str) -> DataFrame:
    return normalize.folding_variants(staging_of(spark, root))


def normalize_dropped_sessions(spark: SparkSession, root: str) -> DataFrame:
    st = staging_of(spark, root)
    return normalize.dropped_sessions(st, normalize.build_all(st))


def check_normalized_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return _found(normalize.primary_key_violations(normalised_of(spark, root)))


def check_normalized_unique(spark: SparkSession, root: str) -> DataFrame:
    return _found(normalize.unique_violations(normalised_of(spark, root)))


def check_normalized_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return _found(normalize.reference_violations(normalised_of(spark, root)))


def normalize_extract(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_location(spark, "normalised")
    report, _ = jobs.normalize_extract(spark, staging_of(spark, root), out)
    return report


def extract_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    from baize.plans.chain import extract_to_warehouse as run

    return run(spark, f"{root}/flat_extract.parquet", scratch_location(spark, "chain"))


# -- operational checks ------------------------------------------------------------------------
def check_oltp_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return _found(normalize.primary_key_violations(operational_of(spark, root)))


def check_oltp_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return _found(normalize.reference_violations(operational_of(spark, root)))


def check_oltp_unique(spark: SparkSession, root: str) -> DataFrame:
    return _found(normalize.unique_violations(operational_of(spark, root)))


# -- full load ---------------------------------------------------------------------------------
def _loaded(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load.full_load(operational_of(spark, root))


def load_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return load.with_keys("dim_customer", load.dimension_source("dim_customer", operational_of(spark, root)))


def load_dim_staff(spark: SparkSession, root: str) -> DataFrame:
    return load.with_keys("dim_staff", load.dimension_source("dim_staff", operational_of(spark, root)))


def load_dim_billiardtable(spark: SparkSession, root: str) -> DataFrame:
    return load.with_keys(
        "dim_billiardtable", load.dimension_source("dim_billiardtable", operational_of(spark, root))
    )


def load_dim_service(spark: SparkSession, root: str) -> DataFrame:
    return load.with_keys("dim_service", load.dimension_source("dim_service", operational_of(spark, root)))


def load_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return load.declared("dim_date", load.date_source(operational_of(spark, root)))


def load_fact_session(spark: SparkSession, root: str) -> DataFrame:
    oltp = operational_of(spark, root)
    dims = {n: load.with_keys(n, load.dimension_source(n, oltp))
            for n in ["dim_customer", "dim_billiardtable", "dim_staff"]}
    return load.with_keys(
        "fact_session",
        load.session_source(oltp, dims["dim_customer"], dims["dim_billiardtable"], dims["dim_staff"]),
    )


def load_fact_payment(spark: SparkSession, root: str) -> DataFrame:
    return load.full_load(operational_of(spark, root), sync.with_upstream(["fact_payment"]))["fact_payment"]


def load_fact_session_service(spark: SparkSession, root: str) -> DataFrame:
    return load.full_load(operational_of(spark, root), sync.with_upstream(["fact_session_service"]))["fact_session_service"]


def load_dropped_rows(spark: SparkSession, root: str) -> DataFrame:
    oltp = operational_of(spark, root)
    return load.dropped_rows(oltp, load.full_load(oltp))


def check_warehouse_keys(spark: SparkSession, root: str) -> DataFrame:
    return _found(load.key_violations(_loaded(spark, root)))


def full_load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return jobs.full_load_warehouse(spark, operational_of(spark, root), scratch_location(spark, "warehouse"))


# -- change log --------------------------------------------------------------------------------
def _stamped(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Apply one table's changes and write the result as a new snapshot; return it."""
    oltp = operational_of(spark, root)
    after = changelog.apply_table(table, oltp[table], changes_of(spark, root))
    store = SnapshotStore(spark, scratch_location(spark, f"stamp-{table}"))
    snap = store.begin()
    written = store.write(snap, table, after, OLTP[table].schema)
    store.publish(snap, {"kind": "operational", "tables": [table]})
    return written


def stamp_customers(spark: SparkSession, root: str) -> DataFrame:
    return _stamped(spark, root, "customers")


def stamp_staff(spark: SparkSession, root: str) -> DataFrame:
    return _stamped(spark, root, "staff")


def stamp_billiardtables(spark: SparkSession, root: str) -> DataFrame:
    return _stamped(spark, root, "billiardtables")


def stamp_services(spark: SparkSession, root: str) -> DataFrame:
    return _stamped(spark, root, "services")


def stamp_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _stamped(spark, root, "sessions")


def stamp_payments(spark: SparkSession, root: str) -> DataFrame:
    return _stamped(spark, root, "payments")


def apply_unstamped_changes(spark: SparkSession, root: str) -> DataFrame:
    oltp = operational_of(spark, root)
    ch = changes_of(spark, root)
    store = SnapshotStore(spark, scratch_location(spark, "unstamped"))
    snap = store.begin()
    written = {
        t: store.write(snap, t, changelog.apply_table(t, oltp[t], ch), OLTP[t].schema)
        for t in ["tabletypes", "session_services"]
    }
    store.publish(snap, {"kind": "operational", "tables": sorted(written)})
    return changelog.unstamped_rows(written)


def apply_change_log(spark: SparkSession, root: str) -> DataFrame:
    return jobs.apply_change_log(
        spark, operational_of(spark, root), changes_of(spark, root), scratch_location(spark, "applied")
    )


def check_change_log(spark: SparkSession, root: str) -> DataFrame:
    return changelog.log_problems(operational_of(spark, root), changes_of(spark, root))


def merge_classify(spark: SparkSession, root: str) -> DataFrame:
    oltp = operational_of(spark, root)
    ch = changes_of(spark, root)
    return changelog.classify(oltp, changelog.apply_all(oltp, ch), ch)


# -- sync ------------------------------------------------------------------------------------
def _synced(
    spark: SparkSession, root: str, *names: str
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], dict[str, DataFrame]]:
    """The warehouse loaded from the snapshot, the next one after the change log, and its source.

    Only the named warehouse tables, those they read and their operational inputs are computed;
    other warehouse tables come out empty.
    """
    needed = sync.with_upstream(names)
    inputs = set().union(*(sync.INPUTS[n][0] for n in needed))
    before, changes = operational_of(spark, root), changes_of(spark, root)
    target = {n: spark.createDataFrame([], WAREHOUSE[n].schema) for n in WAREHOUSE_ORDER} | load.full_load(before, needed)
    after = before | in_parallel({t: (lambda t=t: materialize(changelog.apply_table(t, before[t], changes))) for t in inputs})
    plan = sync.plan_sync(target, load.high_water(target), after, set(WAREHOUSE_ORDER) - needed)
    return target, plan.next, after


def sync_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root, "dim_customer")[1]["dim_customer"]


def sync_dim_staff(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root, "dim_staff")[1]["dim_staff"]


def sync_dim_billiardtable(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root, "dim_billiardtable")[1]["dim_billiardtable"]


def sync_dim_service(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root, "dim_service")[1]["dim_service"]


def sync_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root, "dim_date")[1]["dim_date"]


def sync_fact_session(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root, "fact_session")[1]["fact_session"]


def sync_fact_payment(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root, "fact_payment")[1]["fact_payment"]


def sync_fact_session_service(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root, "fact_session_service")[1]["fact_session_service"]


def identity_keys(spark: SparkSession, root: str) -> DataFrame:
    target, after, _ = _synced(spark, root, *WAREHOUSE_ORDER)
    return sync.identity_keys(target, after)


def check_restricted_deletes(spark: SparkSession, root: str) -> DataFrame:
    target, after, _ = _synced(spark, root, *WAREHOUSE_ORDER)
    return sync.restricted_deletes(target, after)


def stale_fact_report(spark: SparkSession, root: str) -> DataFrame:
    _, synced, source = _synced(spark, root, *WAREHOUSE_ORDER)
    return sync.stale_facts(synced, load.full_load(source))


def sync_warehouse(spark: SparkSession, root: str) -> DataFrame:
    wh, source = scratch_location(spark, "warehouse"), scratch_location(spark, "applied")
    jobs.full_load_warehouse(spark, operational_of(spark, root), wh)
    jobs.apply_change_log(spark, operational_of(spark, root), changes_of(spark, root), source)
    return jobs.sync_warehouse(spark, wh, jobs.read_published_operational(spark, source)).report


def incremental_sync_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse row that the change log inserts, updates or deletes, found from its keys."""
    wh, source = scratch_location(spark, "warehouse"), scratch_location(spark, "applied")
    changes = changes_of(spark, root)
    jobs.full_load_warehouse(spark, operational_of(spark, root), wh)
    jobs.apply_change_log(spark, operational_of(spark, root), changes, source)
    after = jobs.read_published_operational(spark, source)
    return jobs.sync_touched_rows(spark, wh, after, incremental.touched_by(changes, after)).changes


def repair_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load a warehouse, apply the change log to its source, and correct the warehouse from that."""
    wh, source = scratch_location(spark, "warehouse"), scratch_location(spark, "applied")
    jobs.full_load_warehouse(spark, operational_of(spark, root), wh)
    jobs.apply_change_log(spark, operational_of(spark, root), changes_of(spark, root), source)
    return jobs.repair_warehouse(spark, wh, jobs.read_published_operational(spark, source))


# -- history and reports -------------------------------------------------------------------------
def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of customers, staff, tables and services, with its period of validity."""
    return history.dimension_history(operational_of(spark, root), changes_of(spark, root))


def load_historical_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Every session with the names, role, type, rate and service costs of its time."""
    source, before, changes = scratch_location(spark, "applied"), operational_of(spark, root), changes_of(spark, root)
    jobs.apply_change_log(spark, before, changes, source)
    after = jobs.read_published_operational(spark, source)
    return historical.sessions_of_their_time(
        jobs.load_historical_warehouse(spark, after, before, changes, scratch_location(spark, "historical"))
    )


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_retention(operational_of(spark, root)["sessions"])


def services_sold_together(spark: SparkSession, root: str) -> DataFrame:
    return reports.sold_together(operational_of(spark, root)["session_services"])


def table_occupancy_by_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.table_occupancy(operational_of(spark, root)["sessions"])


def unpaid_sessions(spark: SparkSession, root: str) -> DataFrame:
    oltp = operational_of(spark, root)
    return reports.unpaid_sessions(oltp["sessions"], oltp["payments"])


def warehouse_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_month(load.full_load(operational_of(spark, root), sync.with_upstream(["fact_payment"])))


# -- replay and streams ------------------------------------------------------------------------
def replay_change_batches(spark: SparkSession, root: str) -> DataFrame:
    from baize.plans.replay import replay_change_batches as run

    return run(spark, operational_of(spark, root), changes_of(spark, root), scratch_location(spark, "replay"))


def stream_ingest_extract(spark: SparkSession, root: str) -> DataFrame:
    from baize.streaming.ingest import ingest_to_completion

    out = scratch_location(spark, "stream-ingest")
    staging, _ = ingest_to_completion(spark, f"{root}/flat_extract.parquet", out, f"{out}/_checkpoints")
    return staging


def stream_change_log(spark: SparkSession, root: str) -> DataFrame:
    from baize.streaming.changes import ChangeApplier, change_stream, run_change_stream

    out = scratch_location(spark, "stream-changes")
    oltp = operational_of(spark, root)
    applier = ChangeApplier(spark, oltp, f"{out}/state")
    stream = change_stream(spark, f"{root}/oltp_changes.parquet")
    run_change_stream(spark, stream, applier, f"{out}/_checkpoint").awaitTermination()
    final = applier.tables()
    rows = changelog.change_summary(oltp, final, applier.log()).collect()
    return spark.createDataFrame([tuple(r) for r in rows], jobs.CHANGE_REPORT)


def stream_sync_warehouse(spark: SparkSession, root: str) -> DataFrame:
    from baize.streaming.changes import change_stream
    from baize.streaming.warehouse import follow_changes

    out = scratch_location(spark, "stream-warehouse")
    query, _ = follow_changes(
        spark, operational_of(spark, root), change_stream(spark, f"{root}/oltp_changes.parquet"),
        out, f"{out}/_checkpoint",
    )
    query.awaitTermination()
    tables, high_water = jobs.read_warehouse(spark, f"{out}/warehouse")
    rows = load.summary(tables, high_water).collect()
    return spark.createDataFrame([tuple(r) for r in rows], jobs.LOAD_REPORT)
