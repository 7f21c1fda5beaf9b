"""Compare a DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

import datetime as dt
import decimal
import math

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck_rows(source_dir, sql, tables=("ods_prior", "status_counts_prior", "summary_counts_prior", "raw_files", "api_responses")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, source_dir, sql):
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted(duck_rows(source_dir, sql), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
