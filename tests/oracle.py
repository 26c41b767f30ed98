"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches(df, data_dir: str, sql: str, ordered_by: list[str] | None = None) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, f"columns differ:\n{df.columns}\n{cols}"
    got = [tuple(r) for r in df.collect()]
    g, e = normalized(got), normalized(expected)
    if g != e:
        only_g = list((g - e).items())[:5]
        only_e = list((e - g).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected\n"
                             f"only in spark: {only_g}\nonly in duckdb: {only_e}")
