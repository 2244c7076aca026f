"""Compare a Spark job with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) if v == v else v
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, columns):
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(r[c] for c in columns))
    return out


def compare(spark_df, con, sql: str, digits: int = 6):
    """Return (only_in_spark, only_in_sql) multisets after normalising values."""
    columns = spark_df.columns
    got = Counter(tuple(_norm(v, digits) for v in r) for r in rows_of_spark(spark_df, columns))
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == columns, (names, columns)
    want = Counter(tuple(_norm(v, digits) for v in r) for r in res.fetchall())
    return got - want, want - got
