"""Two-period comparison: resolve endpoints, sum at them, compare.

Endpoints are resolved on *distinct* observed dates per scope (an area, or a
constant scope for a global resolution), which are bounded by the calendar,
never on fact rows. The nearest-date match is an as-of lookup written as a
union of candidate dates and targets with one ordered window per scope, so it
emits no pairs. Timeframes expand by exploding a literal array, not by a
cross join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiondex.constants import DERIVED_CHILD, DERIVED_NAME, DERIVED_PARENT
from regiondex.functions.columns import as_jobs, pct_of


def observed_dates(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Distinct (scope..., date) of a panel."""
    return df.select(*scope, "date").distinct()


def latest_dates(dates: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Per scope: latest_date."""
    return dates.groupBy(*scope).agg(F.max("date").alias("latest_date"))


def expand_timeframes(latest: DataFrame, timeframes: Sequence[tuple[str, int | None, dt.date | None]],
                      name: str = "timeframe") -> DataFrame:
    """One target per scope and timeframe: latest minus months back, or a fixed date.

    ``timeframes`` holds (name, months_back, fixed_date); exactly one of the
    last two is set. Columns: scope..., latest_date, name, target_date.
    """
    items = F.array(*[
        F.struct(F.lit(tf).alias("name"),
                 F.lit(back).cast("int").alias("back"),
                 F.lit(fixed).cast("date").alias("fixed"))
        for tf, back, fixed in timeframes])
    exploded = latest.withColumn("_tf", F.explode(items))
    target = F.coalesce(F.col("_tf.fixed"), F.add_months(F.col("latest_date"), -F.col("_tf.back")))
    return (exploded.withColumn(name, F.col("_tf.name"))
            .withColumn("target_date", target)
            .drop("_tf"))


def nearest_period(dates: DataFrame, targets: DataFrame, scope: Sequence[str],
                   tie: str = "later") -> DataFrame:
    """As-of match in either direction: the observed date nearest each target.

    Distance is in days; ``tie`` ("later" or "earlier") settles equal
    distances. ``dates`` holds (scope..., date); ``targets`` holds scope...,
    target_date and any other columns. Adds ``baseline_date`` (null when the
    scope has no dates at all).
    """
    cand = dates.select(*scope, F.col("date").alias("_at"), F.lit(0).alias("_kind"),
                        F.col("date").alias("_cand"))
    tgt = targets.select("*", F.col("target_date").alias("_at"), F.lit(1).alias("_kind"))
    rows = cand.unionByName(tgt, allowMissingColumns=True)
    order = Window.partitionBy(*scope).orderBy("_at", "_kind")
    prev = F.last("_cand", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.first("_cand", ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    matched = (rows.withColumn("_prev", prev).withColumn("_next", nxt)
               .where(F.col("_kind") == 1))
    d_prev = F.datediff(F.col("target_date"), F.col("_prev"))
    d_next = F.datediff(F.col("_next"), F.col("target_date"))
    later_wins = (d_next <= d_prev) if tie == "later" else (d_next < d_prev)
    pick = (F.when(F.col("_prev").isNull(), F.col("_next"))
            .when(F.col("_next").isNull(), F.col("_prev"))
            .when(later_wins, F.col("_next"))
            .otherwise(F.col("_prev")))
    return (matched.withColumn("baseline_date", pick)
            .drop("_at", "_kind", "_cand", "_prev", "_next"))


def sum_by_category(panel: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Sum a panel per keys and date, with no completeness check."""
    return panel.groupBy(*keys, "date").agg(as_jobs(F.sum(value)).alias(value))


def derive_category(sums: DataFrame, keys: Sequence[str], category: str = "industry",
                    parent: str = DERIVED_PARENT, child: str = DERIVED_CHILD,
                    name: str = DERIVED_NAME, value: str = "value") -> DataFrame:
    """Add parent minus child where both have a sum on a date; drop the parent.

    The child stays. Adds ``is_derived`` (true only on derived rows). Written
    as a window over (keys, date), which holds one row per category, so the
    parent row turns into the derived row in place: no self-join, no union.
    """
    w = Window.partitionBy(*keys, "date")
    child_value = F.max(F.when(F.col(category) == child, F.col(value))).over(w)
    is_parent = F.col(category) == parent
    out = (sums.withColumn("_child", child_value)
           .where(~is_parent | F.col("_child").isNotNull())
           .withColumn("is_derived", is_parent)
           .withColumn(value, F.when(is_parent, as_jobs(F.col(value) - F.col("_child"))).otherwise(F.col(value)))
           .withColumn(category, F.when(is_parent, F.lit(name)).otherwise(F.col(category)))
           .drop("_child"))
    return out


def nearest_in_window(date: str, target: F.Column, w: Window, tie: str = "later") -> F.Column:
    """The date of the window's rows nearest ``target`` in days (an as-of lookup).

    ``target`` must be constant within the window. Ties go to the later date
    unless ``tie`` is "earlier".
    """
    before = F.max(F.when(F.col(date) <= target, F.col(date))).over(w)
    after = F.min(F.when(F.col(date) >= target, F.col(date))).over(w)
    d_before, d_after = F.datediff(target, before), F.datediff(after, target)
    later_wins = (d_after <= d_before) if tie == "later" else (d_after < d_before)
    return (F.when(before.isNull(), after).when(after.isNull(), before)
            .when(later_wins, after).otherwise(before))


def compare_periods(sums: DataFrame, endpoints: DataFrame, scope: Sequence[str],
                    by: Sequence[str], value: str = "value",
                    names: tuple[str, str] = ("baseline_value", "latest_value")) -> DataFrame:
    """Pair each category's value at baseline and latest; keep those with both.

    ``sums`` holds scope..., by..., date, value. ``endpoints`` holds scope...,
    any window columns, baseline_date and latest_date. The endpoints explode to
    one row per side so the fact join is a plain equi-join on (scope, date).
    Adds net_change and pct_change (null unless baseline > 0).
    """
    window_cols = [c for c in endpoints.columns if c not in (*scope, "baseline_date", "latest_date")]
    sides = endpoints.select(
        *scope, *window_cols, "baseline_date", "latest_date",
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("baseline_date").alias("date")),
            F.struct(F.lit(1).alias("side"), F.col("latest_date").alias("date")))).alias("_s"))
    sides = sides.select("*", "_s.side", "_s.date").drop("_s")
    joined = sums.select(*scope, *by, "date", value).join(sides, [*scope, "date"])
    base_name, latest_name = names
    paired = (joined.groupBy(*scope, *window_cols, *by, "baseline_date", "latest_date")
              .agg(F.max(F.when(F.col("side") == 0, F.col(value))).alias(base_name),
                   F.max(F.when(F.col("side") == 1, F.col(value))).alias(latest_name))
              .where(F.col(base_name).isNotNull() & F.col(latest_name).isNotNull()))
    return (paired.withColumn("net_change", as_jobs(F.col(latest_name) - F.col(base_name)))
            .withColumn("pct_change", pct_of(F.col("net_change"), F.col(base_name))))
