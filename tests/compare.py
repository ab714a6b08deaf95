"""Helpers comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["spot_quotes", "price_bars", "fund_flows", "macro_rates", "basket_registry", "basket_edits",
          "fetch_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def mismatches(spark_rows, sql_rows, digits: int = 9, rel: float = 1e-9) -> list:
    """Row pairs that differ after sorting; floats compared with a tolerance."""
    a, b = normalize(spark_rows, digits), normalize(sql_rows, digits)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    bad = []
    for x, y in zip(a, b):
        if len(x) != len(y):
            bad.append((x, y))
            continue
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=10 ** -digits * 2):
                    bad.append((x, y))
                    break
            elif u != v:
                bad.append((x, y))
                break
    return bad
