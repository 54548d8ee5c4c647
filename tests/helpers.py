"""Test tables, DuckDB views over them, and comparison helpers."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os
from pathlib import Path

import duckdb


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return str(Path(data_dir()) / scale)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table of a scale folder, named after the table."""
    con = duckdb.connect()
    folder = Path(tables(scale))
    for f in sorted(folder.glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def same_rows(df, rel) -> tuple[bool, str]:
    """Whether a Spark frame and a DuckDB relation hold the same multiset of rows and columns."""
    got, exp = bag(df.collect()), bag(rel.fetchall())
    if df.columns != rel.columns:
        return False, f"columns {df.columns} != {rel.columns}"
    if got != exp:
        return False, f"only spark {list((got - exp).items())[:2]}; only duckdb {list((exp - got).items())[:2]}"
    return True, ""
