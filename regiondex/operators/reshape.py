"""Reshaping helpers: numeric coercion, period pivots and label lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coerce_numeric(df: DataFrame, cols: Sequence[str], to: str = "double", drop: bool = True) -> DataFrame:
    """Cast text columns to numbers; unreadable text becomes null.

    With ``drop``, rows lacking any of ``cols`` after the cast are removed.
    Commas are removed first; the cast ignores surrounding white space.
    """
    out = df
    for c in cols:
        value = F.translate(F.col(c).cast("string"), ",", "").try_cast(to)
        if to in ("double", "float"):
            value = F.when(~F.isnan(value), value)
        out = out.withColumn(c, value)
    return out.dropna(subset=list(cols)) if drop else out


def pivot_periods(df: DataFrame, keys: Sequence[str], period: str, value: str,
                  periods: Sequence, base=None, latest=None) -> DataFrame:
    """One column per listed period, plus the change between two of them.

    The periods are listed, so the pivot needs no pass to find them. Adds
    ``change`` (latest - base) and ``pct_change`` (change / base x 100, null
    unless base > 0) when both are given.
    """
    wide = df.groupBy(*keys).pivot(period, list(periods)).agg(F.max(value))
    if base is None or latest is None:
        return wide
    b, l_ = F.col(f"`{base}`"), F.col(f"`{latest}`")
    return (wide.withColumn("change", l_ - b)
            .withColumn("pct_change", F.when(b > 0, (l_ - b).cast("double") / b.cast("double") * F.lit(100.0))))


def attach_labels(df: DataFrame, labels: DataFrame, col: str, out: str = "label") -> DataFrame:
    """Look up a display label for ``col``; an unmatched key labels itself.

    ``labels`` holds (name, label) with one row per name.
    """
    lookup = labels.select(F.col("name").alias("_name"), F.col("label").alias("_label"))
    return (df.join(lookup, df[col] == lookup["_name"], "left")
            .withColumn(out, F.coalesce(F.col("_label"), F.col(col)))
            .drop("_name", "_label"))
