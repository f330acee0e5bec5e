"""Publishing: all-or-nothing snapshots, failed validation publishes nothing, chain and ingest."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from baize import queries as q
from baize.plans import jobs, load
from baize.plans.chain import extract_to_warehouse
from baize.session import KEY_BYTES
from baize.sources.store import SnapshotStore

SCHEMA = T.StructType([T.StructField("x", T.LongType())])


def test_publish_and_read_latest(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/s")
    assert store.current() is None
    a = store.begin()
    store.write(a, "t", spark.createDataFrame([(1,)], SCHEMA), SCHEMA)
    store.publish(a, {"n": 1})
    b = store.begin()
    store.write(b, "t", spark.createDataFrame([(2,), (3,)], SCHEMA), SCHEMA)
    assert store.read("t", SCHEMA).count() == 1, "unpublished snapshot must not be visible"
    store.publish(b, {"n": 2})
    assert store.current()["meta"] == {"n": 2}
    assert sorted(r.x for r in store.read("t", SCHEMA).collect()) == [2, 3]


def test_two_writers_cannot_publish_one_sequence(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/s")
    a, b = store.begin(), store.begin()
    store.publish(a)
    with pytest.raises(Exception):
        store.publish(b)


def test_discard_refuses_published(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/s")
    a = store.begin()
    store.publish(a)
    with pytest.raises(ValueError):
        store.discard(a)


def test_normalize_with_violations_publishes_nothing(spark, data_dir, scratch):
    staging = q.staging_of(spark, f"{data_dir}/sf0.001")
    report, clean = jobs.normalize_extract(spark, staging, f"{scratch}/oltp")
    assert not clean
    assert sum(r["violations"] for r in report.collect()) > 0
    assert SnapshotStore(spark, f"{scratch}/oltp").current() is None


def test_chain_stops_before_the_load(spark, data_dir, scratch):
    rows = extract_to_warehouse(spark, f"{data_dir}/sf0.001/flat_extract.parquet", f"{scratch}/run").collect()
    assert {r["stage"] for r in rows} == {"normalised", "warehouse"}
    assert all(r["row_count"] is None for r in rows if r["stage"] == "warehouse")
    assert all(r["row_count"] > 0 for r in rows if r["stage"] == "normalised")


def test_full_load_publishes_high_water(spark, data_dir, scratch):
    summary = {r["table_name"]: r for r in jobs.full_load_warehouse(
        spark, q.operational_of(spark, f"{data_dir}/sf0.001"), f"{scratch}/wh").collect()}
    _, hw = jobs.read_warehouse(spark, f"{scratch}/wh")
    assert hw["fact_session"] == summary["fact_session"]["row_count"]
    assert summary["dim_date"]["high_water"] is None


def test_ingest_writes_both_outputs(spark, data_dir, scratch):
    ex = q.extract_of(spark, f"{data_dir}/odd")
    out = jobs.ingest_extract(spark, ex, f"{scratch}/ingest")
    assert out.staging.count() + out.quarantine.count() == ex.count()


def test_key_checks_of_a_load_take_few_bytes_a_task(spark, data_dir, scratch, monkeypatch):
    size, seen = "spark.sql.adaptive.advisoryPartitionSizeInBytes", []
    before = spark.conf.get(size)

    def violations(tables, check=load.key_violations):
        seen.append(spark.conf.get(size))
        return check(tables)

    monkeypatch.setattr(load, "key_violations", violations)
    jobs.full_load_warehouse(spark, q.operational_of(spark, f"{data_dir}/sf0.001"), f"{scratch}/wh")
    assert seen == [KEY_BYTES]
    assert spark.conf.get(size) == before
