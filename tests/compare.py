"""Comparing a Spark result with rows from DuckDB as multisets of rows."""

from __future__ import annotations

import datetime
import math


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(actual, expected, digits: int = 6, float_cols=None):
    """Multiset equality after rounding floats to ``digits`` places."""
    a = sorted((tuple(_norm(x, digits) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    mismatches = [(x, y) for x, y in zip(a, e) if x != y]
    if mismatches:
        close = all(_close(x, y, digits) for x, y in mismatches)
        assert close, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(x, y, digits):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=10 ** -digits, abs_tol=10 ** -digits):
                return False
        elif u != v:
            return False
    return True


def check_against_sql(spark_df, con, sql: str, digits: int = 6):
    columns = spark_df.columns
    expected_rel = con.sql(sql)
    assert [c.lower() for c in expected_rel.columns] == [c.lower() for c in columns], (
        f"columns differ: {expected_rel.columns} != {columns}"
    )
    expected = expected_rel.fetchall()
    actual = rows_of_spark(spark_df, columns)
    assert_same_rows(actual, expected, digits)
