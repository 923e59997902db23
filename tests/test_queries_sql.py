"""Each query against an independent SQL statement of the same result."""

from __future__ import annotations

import pytest

from clinic_analytics import jobs
from clinic_analytics.plans import reference_sql, statement_names

from conftest import assert_same, data_dir, duck_rows, rows_of, views


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    """A table folder and an embedded SQL connection over the same files."""
    root = data_dir(request.param)
    con = views(root)
    yield root, con
    con.close()


@pytest.mark.parametrize("name", statement_names())
def test_query_matches_sql(spark, dataset, name):
    root, con = dataset
    got = rows_of(getattr(jobs, name)(spark, root))
    want = duck_rows(con, reference_sql(name))
    assert_same(got, want)


def test_last_visit_staff_for_patient_with_matches(spark, root):
    everyone = rows_of(jobs.last_visit_staff_all(spark, root))
    patient = min(r[0] for r in everyone)
    got = rows_of(jobs.last_visit_staff(spark, root, patient_id=patient))
    assert got == sorted((r[1:] for r in everyone if r[0] == patient), key=repr)
