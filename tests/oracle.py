"""Compare a Spark result with reference SQL run by DuckDB, as bags of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, dict):
        return ("s", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("s", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return ("v", v)


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(df, data_dir: str, sql: str) -> None:
    got_cols = df.columns
    want_cols, want = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    got = bag(tuple(r) for r in df.collect())
    exp = bag(want)
    if got != exp:
        missing = list((exp - got).items())[:5]
        extra = list((got - exp).items())[:5]
        raise AssertionError(
            f"rows differ: {sum((exp - got).values())} missing, {sum((got - exp).values())} extra\n"
            f"missing: {missing}\nextra: {extra}"
        )
