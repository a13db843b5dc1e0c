"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

RAW_TABLES = [
    "yellow_trips",
    "green_trips",
    "fhv_trips",
    "hvfhv_trips",
    "taxi_zones",
    "payment_types",
    "payment_lookup",
    "ride_messages",
    "api_trip_pages",
    "product_docs",
    "embeddings",
]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(df, root: str, sql: str, ordered: bool = False):
    spark_rows = [tuple(r) for r in df.collect()]
    cols, ref_rows = duckdb_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in spark_rows]
        want = [tuple(_norm(v) for v in r) for r in ref_rows]
    else:
        got, want = normalized(spark_rows), normalized(ref_rows)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
