"""Edge cases of ingest and normalisation on small hand-made extracts.

All names, emails and phones below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from baize.plans import normalize
from baize.sources import extract as ex
from baize.sources.schemas import EXTRACT


def row(**kw):
    base = {f.name: None for f in EXTRACT.fields}
    base.update(kw)
    return tuple(base[f.name] for f in EXTRACT.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, EXTRACT)


@pytest.mark.parametrize(
    "text, ok",
    [
        ("2024-02-29 19:00:00", True),
        ("2024-02-30 19:00:00", False),
        ("2023-05-01T17:19:00", True),
        ("2022-01-31 22:36:00.975", True),
        ("2022-01-31 24:00:00", False),
        ("2022-01-31", False),
        ("TBD", False),
        ("", False),
        ("01/02/2024 10:00", False),
        (None, True),
    ],
)
def test_start_time_conformance(spark, text, ok):
    df = frame(spark, [row(session_id=1, start_time=text)])
    assert (ex.staging(df).count() == 1) is ok
    assert (ex.quarantine(df).count() == 0) is ok


def test_payment_date_forms(spark):
    df = frame(spark, [
        row(session_id=1, payment_date="2025-11-12"),
        row(session_id=2, payment_date="2025-11-12 03:56:30"),
        row(session_id=3, payment_date="0000-00-00"),
        row(session_id=4, payment_date="2025-13-01"),
    ])
    got = {r["session_id"]: r["payment_date"] for r in ex.staging(df).collect()}
    assert got == {1: dt.datetime(2025, 11, 12), 2: dt.datetime(2025, 11, 12, 3, 56, 30)}
    failed = {r["session_id"]: r["failed"] for r in ex.quarantine(df).collect()}
    assert failed == {3: ["payment_date"], 4: ["payment_date"]}


def test_limits_and_failed_columns_sorted(spark):
    df = frame(spark, [
        row(session_id=1, customer_phone="5" * 51, amount_billed=Decimal("100000000.00"),
            start_time="TBD", customer_name="x" * 255),
        row(session_id=2, payment_amount=Decimal("-99999999.99"), customer_phone="5" * 50),
    ])
    failed = {r["session_id"]: r["failed"] for r in ex.quarantine(df).collect()}
    assert failed == {1: ["amount_billed", "customer_phone", "start_time"]}
    staged = ex.staging(df).collect()
    assert [r["session_id"] for r in staged] == [2]
    assert str(staged[0]["payment_amount"]) == "-99999999.99"
    counts = {(r["column_name"], r["violation"]): r["n_rows"] for r in ex.domain_counts(df).collect()}
    assert counts == {("amount_billed", "overflow"): 1, ("customer_phone", "too_long"): 1,
                      ("start_time", "unparseable"): 1}


def test_quarantine_and_staging_partition_the_input(spark, data_dir):
    df = ex.read_extract(spark, f"{data_dir}/odd/flat_extract.parquet")
    assert ex.staging(df).count() + ex.quarantine(df).count() == df.count()


def _staged(spark, rows):
    return ex.staging(frame(spark, rows))


def test_email_with_two_phones_is_a_key_conflict(spark):
    st = _staged(spark, [
        row(session_id=1, customer_name="Ann", customer_email="ann@example.test", customer_phone="1"),
        row(session_id=2, customer_name="Ann", customer_email="ann@example.test", customer_phone="2"),
    ])
    tables = normalize.build_all(st)
    found = normalize.primary_key_violations(tables).collect()
    assert [(r["table_name"], r["key_id"], r["n_rows"]) for r in found] == [("customers", 1, 2)]


def test_folding_merges_spellings_and_keeps_the_smallest(spark):
    st = _staged(spark, [
        row(session_id=1, customer_name="Ann", customer_email="Ann@example.test"),
        row(session_id=2, customer_name="ann ", customer_email="ann@example.test "),
        row(session_id=3, customer_name="Bo", customer_email="bo@example.test"),
    ])
    got = [(r["customerid"], r["customername"], r["customeremail"]) for r in
           normalize.customers(st).orderBy("customerid").collect()]
    assert got == [(1, "Ann", "Ann@example.test"), (2, "Bo", "bo@example.test")]


def test_payments_dedup_before_date_cut_and_ordered_ids(spark):
    st = _staged(spark, [
        row(session_id=7, payment_date="2025-01-01 10:00:00", payment_amount=Decimal("20.00"), payment_status="Paid"),
        row(session_id=7, payment_date="2025-01-01 10:00:00", payment_amount=Decimal("20.00"), payment_status="paid"),
        row(session_id=7, payment_date="2025-01-01 09:00:00", payment_amount=Decimal("20.00"), payment_status="Paid"),
        row(session_id=7, payment_date="2025-01-01", payment_amount=Decimal("10.00"), payment_status=None),
    ])
    got = [(r["paymentid"], str(r["paymentamount"]), r["paymentstatus"]) for r in
           normalize.payments(st).orderBy("paymentid").collect()]
    assert got == [(1, "10.00", None), (2, "20.00", "Paid"), (3, "20.00", "Paid")]


def test_session_without_email_orphans_its_payment(spark):
    st = _staged(spark, [
        row(session_id=1, customer_email="a@example.test", staff_name="Zed", payment_date="2025-01-01"),
        row(session_id=2, staff_name="Zed", payment_date="2025-01-02", payment_amount=Decimal("5.00")),
    ])
    tables = normalize.build_all(st)
    refs = [(r["child_table"], r["key_value"]) for r in normalize.reference_violations(tables).collect()]
    assert refs == [("payments", 2)]
    dropped = normalize.dropped_sessions(st, tables).collect()
    assert [(r["session_id"], r["missing_email"], r["missing_staff"], r["payments"]) for r in dropped] == [
        (2, True, False, 1)
    ]


def test_normalisation_ignores_row_order_partitioning_and_repeats(spark, data_dir):
    from pyspark.sql import functions as F

    from tests.helpers import rows_of

    st = ex.staging(ex.read_extract(spark, f"{data_dir}/sf0.001/flat_extract.parquet"))
    shuffled = st.unionByName(st).repartition(7).orderBy(F.rand(3))
    for build in [normalize.customers, normalize.staff, normalize.services, normalize.payments]:
        assert rows_of(build(st.coalesce(1))) == rows_of(build(shuffled)), build.__name__
