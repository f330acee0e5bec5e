"""The jobs run from locations alone, one on the output of another."""

from __future__ import annotations

from baize import queries as q
from baize.plans import locations
from tests.helpers import rows_of


def test_load_apply_and_sync_from_locations(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    locations.full_load_warehouse(spark, root, f"{scratch}/warehouse")
    applied = locations.apply_change_log(spark, root, f"{root}/oltp_changes.parquet", f"{scratch}/state")
    assert applied.count() == 8
    outcome = locations.sync_warehouse(spark, f"{scratch}/state", f"{scratch}/warehouse")
    assert rows_of(outcome.report) == rows_of(q.sync_warehouse(spark, root))
