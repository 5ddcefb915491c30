"""Compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = (
    "zone_lookup", "booth_stations", "green_trips", "yellow_trips", "fhv_trips",
    "hvfhv_trips", "turnstile_readings", "ride_messages",
)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}") if v == v else "nan"
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        g, e = [tuple(_norm(v) for v in r) for r in got], [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalised(got), normalised(expected)
    assert len(g) == len(e), f"{len(g)} rows from Spark, {len(e)} from the reference"
    for a, b in zip(g, e):
        assert a == b, f"\nspark:     {a}\nreference: {b}"
