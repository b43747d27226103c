"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from cadenza.sources.tables import OPTIONAL_SCHEMAS, TABLE_NAMES


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*TABLE_NAMES, *OPTIONAL_SCHEMAS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows(seq) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in seq), key=repr)
