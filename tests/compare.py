"""Compare a Spark result with the rows of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, data_dir: str, sql: str) -> tuple[bool, str]:
    """Bag equality on the columns of the Spark result; returns (equal, explanation)."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(data_dir, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return False, f"columns differ: spark {scols} duckdb {dcols}"
    a = Counter(tuple(norm(v) for v in r) for r in srows)
    b = Counter(tuple(norm(v) for v in r) for r in drows)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
                   f"only in spark {only_s}; only in duckdb {only_d}")
