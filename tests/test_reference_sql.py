"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Rows are compared as multisets: they are ordered by their values with
doubles rounded to 9 significant digits, then doubles must agree within a relative 1e-9
or an absolute 1e-9.  Sums in a different order differ in the last bits,
and a value formed by cancellation (an index minus its mean, close to
zero) keeps only the absolute accuracy of its operands.  Column names and
order must match exactly.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from emberlens.plans import (calendar_jobs, county_jobs, crop_jobs, ingest_jobs, place_jobs,
                             pollution_jobs, season_jobs)
from emberlens.plans.reference import reference_queries

TABLES = ("fire_detections", "straw_reports", "counties", "maturity_rasters")
JOB_MODULES = (calendar_jobs, pollution_jobs, season_jobs, crop_jobs, county_jobs, place_jobs,
               ingest_jobs)


def _job(name):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _plain(v):
    """Python values comparable across engines (no tz, no Decimal)."""
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool, float)):
        return float(v)
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else float(f"{v:.9g}")
        return v
    return repr(tuple(k(v) for v in row))


def _rows(rows):
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _same_row(g, w) -> bool:
    return len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w))


# sf0.01 is the regular sample; odd is a small copy of the tables with
# NULLs, repeated rows and repeated keys.
DATA_SETS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=DATA_SETS)
def data_set(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(name, spark, data_set):
    folder, duck = data_set
    sql = reference_queries()[name]
    expected = duck.sql(sql)
    df = _job(name)(spark, folder)
    assert df.columns == expected.columns
    got = _rows(df.collect())
    want = _rows(expected.fetchall())
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if not _same_row(g, w)]
    assert not mismatches[:5], mismatches[:5]
