"""Every job with an exactly stated result equals its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from compare import duckdb_over, rows_equal
from kontobook.plans import ingestion, reports
from kontobook.plans.reference_sql import REFERENCE_SQL


def _job(name):
    return getattr(ingestion, name, None) or getattr(reports, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference(spark, data_dir, folder, name):
    source = f"{data_dir}/{folder}"
    df = _job(name)(spark, source)
    rel = duckdb_over(source).execute(REFERENCE_SQL[name])
    assert [d[0] for d in rel.description] == df.columns
    ok, message = rows_equal(df.collect(), rel.fetchall(), df.columns)
    assert ok, message
