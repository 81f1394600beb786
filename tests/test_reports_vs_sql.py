"""Every report with a reference statement equals it on the sf0.01 and odd tables."""

import os

import pytest

from cartograph.plans import jobs
from cartograph.plans.reference_sql import names, statement
from tests.compare import duck, rows_equal


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, folder):
    tables_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, tables_dir)
    got = [tuple(r) for r in df.collect()]
    con = duck(tables_dir)
    res = con.execute(statement(name))
    cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert cols == df.columns, (cols, df.columns)
    ok, why = rows_equal(got, want)
    assert ok, why
