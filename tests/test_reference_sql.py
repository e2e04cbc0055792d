"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from menuscope.plans import ingest, listings, reference_sql, segments
from menuscope.streaming import jobs as streams
from tests.conftest import as_bag, duck_rows

JOBS = {
    name: getattr(module, name)
    for module in (listings, segments, ingest, streams)
    for name in dir(module)
    if callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", None) == module.__name__
    and reference_sql(name) is not None
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    got = JOBS[name](spark, tables).collect()
    want = duck_rows(tables, reference_sql(name))
    assert as_bag(got) == as_bag(want)
