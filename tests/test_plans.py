"""Plan properties: pruned scans, pushed filters, no cartesian products, no Python UDFs."""

from __future__ import annotations

from baize import queries as q
from baize.plans import jobs, load, normalize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalisation_reads_only_the_columns_it_needs(spark, data_dir, scratch):
    ingested = jobs.ingest_extract(spark, q.extract_of(spark, f"{data_dir}/sf0.001"), f"{scratch}/in")
    services = normalize.services(ingested.staging)
    plan = _plan(normalize.session_services(ingested.staging, services))
    assert "ReadSchema: struct<session_id:bigint,service_name:string>" in plan
    assert "PushedFilters: [IsNotNull(service_name)]" in plan


def test_filters_and_pruning_reach_the_operational_scan(spark, data_dir):
    oltp = q.operational_of(spark, f"{data_dir}/sf0.001")
    dims = {n: load.with_keys(n, load.dimension_source(n, oltp))
            for n in ["dim_customer", "dim_billiardtable", "dim_staff"]}
    plan = _plan(load.session_source(oltp, dims["dim_customer"], dims["dim_billiardtable"], dims["dim_staff"]))
    assert "PushedFilters: [IsNotNull(customerid), IsNotNull(tablenumber), IsNotNull(staffid)]" in plan
    assert "modifiedon" not in plan.split("ReadSchema: struct<sessionid")[1].split(">")[0]


def test_no_cartesian_products_or_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for fn in [q.norm_sessions, q.load_dropped_rows, q.check_oltp_foreign_keys, q.merge_classify,
               q.check_change_log, q.sync_fact_session_service, q.check_restricted_deletes]:
        plan = _plan(fn(spark, root))
        for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
            assert bad not in plan, (fn.__name__, bad)
