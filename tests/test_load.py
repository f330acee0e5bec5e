"""The loaded warehouse equals the Python model's."""

from __future__ import annotations

import decimal
from collections import Counter

import pytest

from baize import queries as q
from baize.sources.schemas import WAREHOUSE, WAREHOUSE_ORDER
from tests import brute_force as bf
from tests.helpers import rows_of, tuples

AMOUNTS = {"fact_session": "amount_billed", "fact_payment": "payment_amount", "fact_session_service": "service_cost"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, data_dir):
    root = f"{data_dir}/{request.param}"
    state = bf.read_state(root)
    return root, state, *bf.full_load(state)


@pytest.mark.parametrize("table", WAREHOUSE_ORDER)
def test_each_table(spark, loaded, table):
    root, _, want, _ = loaded
    df = getattr(q, f"load_{table}")(spark, root)
    assert df.columns == [f.name for f in WAREHOUSE[table].schema.fields]
    assert rows_of(df) == tuples(want[table], df.columns)


def test_load_report(spark, loaded):
    root, _, want, high_water = loaded
    for r in q.full_load_warehouse(spark, root).collect():
        amounts = [x[AMOUNTS[r.table_name]] for x in want[r.table_name]] if r.table_name in AMOUNTS else []
        amount = sum((a for a in amounts if a is not None), decimal.Decimal(0)) if amounts else None
        assert (r.row_count, r.high_water, r.amount_sum) == (len(want[r.table_name]), high_water.get(r.table_name), amount)


def test_dropped_rows(spark, loaded):
    root, state, want, _ = loaded

    def missing(table: str, lookup: str, column: str, keys: set, ids: tuple) -> Counter:
        rows = (r for r in state[table].values() if r[column] is None or r[column] not in keys)
        return Counter((table, *(r[i] if i else None for i in ids), lookup, r[column] is None) for r in rows)

    def keys(table: str, column: str) -> set:
        return {r[column] for r in want[table]}

    expected = missing("sessions", "customer", "customerid", keys("dim_customer", "customer_id"), ("sessionid", None))
    expected += missing("sessions", "table", "tablenumber", keys("dim_billiardtable", "table_number"), ("sessionid", None))
    expected += missing("sessions", "staff", "staffid", keys("dim_staff", "staff_id"), ("sessionid", None))
    sessions = keys("fact_session", "session_id")
    expected += missing("payments", "session", "sessionid", sessions, ("paymentid", None))
    expected += missing("session_services", "session", "sessionid", sessions, ("sessionid", "serviceid"))
    expected += missing("session_services", "service", "serviceid", keys("dim_service", "service_id"), ("sessionid", "serviceid"))
    assert rows_of(q.load_dropped_rows(spark, root)) == expected
