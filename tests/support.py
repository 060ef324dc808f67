"""Helpers to compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _coarse(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 3)
    return _norm(v)


def same_within_tolerance(got, want, rel: float = 1e-9) -> bool:
    """Multiset equality where floats may differ in their last bits.

    Rounding to a fixed number of decimals can split two nearly equal values that sit on
    a rounding boundary; this pairs rows by their coarse form and compares floats with a
    relative tolerance.
    """
    if len(got) != len(want):
        return False

    def order(rows):
        return sorted(rows, key=lambda r: _key(tuple(_coarse(v) for v in r)))

    for a, b in zip(order(got), order(want)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                    return False
            elif _norm(x) != _norm(y):
                return False
    return True


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_rows(base: str, sql: str) -> list[tuple]:
    return duck(base).sql(sql).fetchall()


def assert_same_rows(df, base: str, sql: str, ordered: bool = False) -> list[tuple]:
    got = spark_rows(df)
    want = sql_rows(base, sql)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalise(got), normalise(want)
        if g != w and not same_within_tolerance(got, want):
            missing = [r for r in w if r not in g][:5]
            extra = [r for r in g if r not in w][:5]
            raise AssertionError(
                f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
            )
    return got
