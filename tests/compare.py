"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return ("s", v)


def _key(row):
    return tuple((k, -math.inf if v is None else (round(v, 6) if isinstance(v, float) else v))
                 if k == "n" else (k, "" if v is None else str(v)) for k, v in row)


def rows_equal(spark_rows, duck_rows, columns, rel=1e-9):
    """Assert both row lists hold the same multiset of rows (floats to ``rel``)."""
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        for (ka, va), (kb, vb), col in zip(a, b, columns):
            if ka == "n" and kb == "n" and va is not None and vb is not None:
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9), f"{col}: {a} != {b}"
            else:
                assert (ka, va) == (kb, vb), f"{col}: {a} != {b}"


def assert_matches(spark_df, con, sql):
    columns = spark_df.columns
    duck = con.execute(sql)
    duck_cols = [d[0] for d in duck.description]
    assert duck_cols == columns, f"columns differ: {columns} vs {duck_cols}"
    rows_equal(spark_df.collect(), duck.fetchall(), columns)
