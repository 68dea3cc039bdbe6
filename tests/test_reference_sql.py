"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from quarry.plans import (access_jobs, graph_jobs, link_jobs, ml_jobs, reference_sql,
                          reference_sql_names, text_jobs, warehouse_jobs, wide_jobs)
from tests.conftest import assert_same_rows, data_root, duck

MODULES = [text_jobs, link_jobs, graph_jobs, warehouse_jobs, wide_jobs, access_jobs, ml_jobs]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    df = job(name)(spark, data_dir)
    expected = duck(data_dir).execute(reference_sql(name)).fetchall()
    assert df.columns == [d[0] for d in duck(data_dir).execute(reference_sql(name)).description]
    assert_same_rows(df.collect(), expected, name)
