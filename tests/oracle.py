"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["taxi_trips_raw", "taxi_trips_text", "zone_lookup", "zone_dim_prior"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class Rows:
    """Reference query result: column names and Python-typed rows."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_rows(sql: str, folder: str) -> Rows:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Rows([d[0] for d in cur.description], cur.fetchall())


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) if digits < 12 else str(v.normalize())
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalized(rows, digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck: Rows, digits: int = 9) -> None:
    """Same columns, same number of rows, and equal values row for row after sorting."""
    got_cols = spark_df.columns
    assert list(got_cols) == list(duck.columns), (got_cols, list(duck.columns))
    got = [tuple(r) for r in spark_df.collect()]
    want = duck.rows
    assert len(got) == len(want), (len(got), len(want))
    g, w = normalized(got, digits), normalized(want, digits)
    for a, b in zip(g, w):
        assert a == b, f"\nspark : {a}\nduckdb: {b}"
