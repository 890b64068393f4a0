"""Compare Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("rx_lines", "pop_estimates", "extract_catalogue", "formularies", "board_populations", "practice_list_sizes")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_rows, duck_rows):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-8, abs_tol=1e-9), (x, y)
            elif isinstance(u, (decimal.Decimal, int)) and isinstance(v, (decimal.Decimal, int)):
                assert decimal.Decimal(u) == decimal.Decimal(v), (x, y)
            else:
                assert u == v, (x, y)


def assert_matches_sql(df, sql: str, tables_dir: str):
    assert_same_rows([tuple(r) for r in df.collect()], duck(tables_dir).execute(sql).fetchall())
