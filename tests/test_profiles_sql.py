"""Profiles that SQL states exactly, compared with their reference SQL run by DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import pandas as pd
import pytest

from screenlens.plans import prepare, profile

CASES = {
    "dedupe": (prepare.DEDUPED_SCREENINGS_SQL, prepare.dedupe_screenings_query),
    "zero_counts": (profile.ZERO_COUNTS_SQL, profile.zero_counts_query),
    "site_data_quality": (profile.SITE_DATA_QUALITY_SQL, profile.site_data_quality_query),
    "delivery_duplicates": (profile.DELIVERY_DUPLICATES_SQL, profile.delivery_duplicates_query),
    "monthly_outcome_rate": (profile.MONTHLY_OUTCOME_RATE_SQL, profile.monthly_outcome_rate_query),
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


def normalise(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    df = df[cols].copy()
    for c in cols:
        if c == "month" or str(df[c].dtype).startswith("datetime"):
            df[c] = pd.to_datetime(df[c]).dt.tz_localize(None).astype("datetime64[us]")
        elif str(df[c].dtype) in ("Int64", "int32", "int64"):
            df[c] = df[c].astype("float64")
    return df.sort_values(cols, na_position="first").reset_index(drop=True)


@pytest.mark.parametrize("case", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_equals_reference_sql(spark, case, folder, request):
    data_dir = request.getfixturevalue(folder)
    sql, query = CASES[case]
    want = duck(data_dir).sql(sql).df()
    got = query(spark, data_dir).toPandas()
    cols = list(want.columns)
    assert sorted(cols) == sorted(got.columns)
    a, b = normalise(want, cols), normalise(got, cols)
    assert len(a) == len(b)
    for c in cols:
        if a[c].dtype.kind == "f" or b[c].dtype.kind == "f":
            pd.testing.assert_series_equal(a[c].astype(float), b[c].astype(float), check_names=False, rtol=1e-9)
        else:
            assert list(a[c].astype(object)) == list(b[c].astype(object)), c
