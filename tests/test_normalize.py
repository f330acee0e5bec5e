"""Normalisation of the whole extract equals a row-by-row model."""

from __future__ import annotations

import pytest

from baize import queries as q
from baize.sources.schemas import OLTP, OLTP_REFERENCES
from tests.extract_model import Extract
from tests.helpers import rows_of, tuples


def multiset(rows: list[tuple]):
    return tuples([dict(enumerate(r)) for r in rows], range(len(rows[0]))) if rows else tuples([], [])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_normalisation_equals_the_model(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    model = Extract([r.asDict() for r in q.ingest_extract(spark, root).collect()])
    for name, rows in model.tables.items():
        got = getattr(q, f"norm_{name}")(spark, root)
        assert rows_of(got) == tuples(rows, got.columns), name
    assert rows_of(q.check_normalized_primary_keys(spark, root)) == multiset(model.repeated_keys({t: OLTP[t].key for t in OLTP}))
    assert rows_of(q.check_normalized_foreign_keys(spark, root)) == multiset(model.dangling(OLTP_REFERENCES))
    assert rows_of(q.normalize_dropped_sessions(spark, root)) == multiset(model.dropped())
