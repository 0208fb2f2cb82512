"""Per-series operators over a long panel (keys..., date, value).

After ingestion a panel holds at most one row per key and month, so a key's
window spans at most the months of the calendar range, however much data
there is; every window here is partitioned by its key columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiondex.constants import ANCHOR
from regiondex.functions.columns import as_jobs, index_to


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def rebase(df: DataFrame, keys: str | Sequence[str], anchor: dt.date = ANCHOR,
           value: str = "value", out: str = "pct_change") -> DataFrame:
    """Index every row to the key's value on ``anchor``: (value / base - 1) x 100.

    Keys without a row on the anchor give no rows; a base of 0 or less (or a
    null base) gives a null index, never infinity.
    """
    w = Window.partitionBy(*_keys(keys))
    has_anchor = F.max((F.col("date") == F.lit(anchor)).cast("int")).over(w)
    base = F.max(F.when(F.col("date") == F.lit(anchor), F.col(value))).over(w)
    return (df.withColumn("_has", has_anchor).withColumn("_base", base)
            .where(F.col("_has") == 1)
            .withColumn(out, index_to(F.col(value), F.col("_base")))
            .drop("_has", "_base"))


def baseline_with_fallback(df: DataFrame, keys: str | Sequence[str], anchor: dt.date = ANCHOR,
                           value: str = "value") -> DataFrame:
    """Per key: the anchor row, else the first row after it, else the first row.

    Columns: keys, baseline_date, baseline.
    """
    before = F.col("date") < F.lit(anchor)
    order = F.struct(before.alias("b"), F.col("date").alias("d"))
    return (df.groupBy(*_keys(keys))
            .agg(F.min_by(F.struct(F.col("date").alias("baseline_date"), F.col(value).alias("baseline")), order)
                 .alias("_b"))
            .select(*_keys(keys), "_b.baseline_date", "_b.baseline"))


def rebase_with_fallback(df: DataFrame, keys: str | Sequence[str], anchor: dt.date = ANCHOR,
                         value: str = "value", out: str = "pct_change") -> DataFrame:
    """Index to the fallback baseline; a baseline of 0 or less drops the key."""
    base = baseline_with_fallback(df, keys, anchor, value).where(F.col("baseline") > 0)
    return (df.join(base, _keys(keys))
            .withColumn(out, index_to(F.col(value), F.col("baseline")))
            .drop("baseline"))


def period_change(df: DataFrame, keys: str | Sequence[str], value: str = "value",
                  out: str = "change", drop_first: bool = True) -> DataFrame:
    """Difference from the key's previous row by date, even across a gap.

    Adds ``prev_date`` and ``out``; the first row per key has no previous row
    and is dropped unless ``drop_first`` is false.
    """
    w = Window.partitionBy(*_keys(keys)).orderBy("date")
    out_df = (df.withColumn("prev_date", F.lag("date").over(w))
              .withColumn(out, as_jobs(F.col(value) - F.lag(value).over(w))))
    return out_df.where(F.col("prev_date").isNotNull()) if drop_first else out_df


def trailing_window(df: DataFrame, keys: str | Sequence[str], months: int = 12) -> DataFrame:
    """Rows from the key's latest date minus (months - 1) through it, inclusive."""
    w = Window.partitionBy(*_keys(keys))
    latest = F.max("date").over(w)
    return (df.withColumn("_latest", latest)
            .where(F.col("date") >= F.add_months(F.col("_latest"), 1 - months))
            .drop("_latest"))


def latest_per_key(df: DataFrame, keys: str | Sequence[str], cols: Sequence[str],
                   date: str = "date") -> DataFrame:
    """Each key's own last row: latest_date plus ``cols`` taken from that row."""
    row = F.max_by(F.struct(*cols), F.col(date)).alias("_r")
    return (df.groupBy(*_keys(keys))
            .agg(F.max(date).alias("latest_date"), row)
            .select(*_keys(keys), "latest_date", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def extremes_with_dates(df: DataFrame, keys: str | Sequence[str], value: str,
                        min_name: str = "min_value", max_name: str = "max_value",
                        min_date: str = "min_date", max_date: str = "max_date",
                        extra: Sequence[Column] = ()) -> DataFrame:
    """Lowest and highest non-null value per key with dates; earliest date wins ties.

    ``extra`` adds further aggregates over the same rows in the same pass.
    """
    rows = df.where(F.col(value).isNotNull())
    v = F.col(value)
    return (rows.groupBy(*_keys(keys))
            .agg(F.min(v).alias(min_name),
                 F.min_by("date", F.struct(v, F.col("date"))).alias(min_date),
                 F.max(v).alias(max_name),
                 F.min_by("date", F.struct(-v, F.col("date"))).alias(max_date),
                 *extra))


def sign_counts(value: Column) -> list[Column]:
    """Aggregates counting gains (> 0), losses (< 0) and all rows."""
    return [F.count_if(value > 0).alias("gain_months"),
            F.count_if(value < 0).alias("loss_months"),
            F.count("*").alias("total_months")]


def last_n_mean(df: DataFrame, keys: str | Sequence[str], value: str, n: int = 6,
                out: str = "avg_last_n") -> DataFrame:
    """Mean of each key's last n rows by date (all if fewer), nulls ignored."""
    w = Window.partitionBy(*_keys(keys)).orderBy(F.col("date").desc())
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n)
            .groupBy(*_keys(keys))
            .agg(F.avg(F.col(value).cast("double")).alias(out)))


def change_summary(changes: DataFrame, keys: str | Sequence[str], value: str, n_recent: int = 6) -> DataFrame:
    """Largest gain and loss with dates, recent mean and sign counts per key.

    One window numbers each key's rows from the latest, and one aggregate over
    the same key partitioning computes everything else.
    """
    v = F.col(value)
    recent = Window.partitionBy(*_keys(keys)).orderBy(F.col("date").desc())
    ranked = changes.withColumn("_rn", F.row_number().over(recent))
    return (ranked.groupBy(*_keys(keys))
            .agg(F.max(v).alias("max_gain"),
                 F.min_by("date", F.struct(-v, F.col("date"))).alias("max_gain_date"),
                 F.min(v).alias("max_loss"),
                 F.min_by("date", F.struct(v, F.col("date"))).alias("max_loss_date"),
                 F.avg(F.when(F.col("_rn") <= n_recent, v.cast("double"))).alias("avg_last_6"),
                 *sign_counts(v)))


def apply_overrides(df: DataFrame, overrides: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Replace ``col`` on rows that an override names; adds no rows.

    A repeated override key uses its greatest value. Adds ``is_overridden``.
    """
    best = overrides.groupBy(*keys).agg(F.max(col).alias("_override"))
    return (df.join(best, list(keys), "left")
            .withColumn("is_overridden", F.col("_override").isNotNull())
            .withColumn(col, F.coalesce(F.col("_override").cast(df.schema[col].dataType), F.col(col)))
            .drop("_override"))


def dedupe_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the lowest ``order`` per key (ties are copies).

    A grouped ``min_by`` rather than a ranked window: partial aggregation
    keeps one row per key per task, so a key with many rows never lands whole
    in one task.
    """
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*others), F.col(order)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))
