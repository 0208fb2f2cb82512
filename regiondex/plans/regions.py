"""Regional payroll analyses: totals, indexes, cuts and monthly changes.

A region's total is the sum of its member series (``region_members``). Totals
hold one row per region and month, so every window below, keyed by region,
spans at most the months of the calendar range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiondex.constants import ANCHOR, LOOKBACK_TIMEFRAMES, NATION
from regiondex.functions.columns import as_jobs, compact_label, direction, index_to, pct_of
from regiondex.operators.ranking import preview
from regiondex.operators.regions import sum_series_complete, sum_series_outer, totals_and_members
from regiondex.operators.series import apply_overrides, change_summary, period_change, rebase, trailing_window
from regiondex.plans.common import observations, tables


def regional_index(obs: DataFrame, members: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    """Region totals (any member reporting) indexed to the anchor month.

    Columns: region, date, value, n_members, pct_change.
    """
    totals = sum_series_outer(obs, members)
    return rebase(totals, "region", anchor).select("region", "date", "value", "n_members", "pct_change")


def totals_with_expected(obs: DataFrame, members: DataFrame) -> DataFrame:
    """Outer region totals with the number of members that have any data."""
    return totals_and_members(obs, members).select("region", "date", "value", "n_members", "n_expected")


def cut_to_common_month(index: DataFrame) -> DataFrame:
    """Cut all regions at the earliest of their last months; mark each last row."""
    # The cutoff is a scalar subquery: evaluated once, then a plain filter.
    cutoff = index.groupBy("region").agg(F.max("date").alias("_last")).agg(F.min("_last")).scalar()
    cut = index.where(F.col("date") <= cutoff)
    w = Window.partitionBy("region")
    return (cut.withColumn("is_latest", F.col("date") == F.max("date").over(w))
            .select("region", "date", "value", "pct_change", "is_latest"))


def snapshot_at_latest(cut: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    """Per region: value at the anchor against value at the marked last month."""
    agg = (cut.groupBy("region")
           .agg(F.max(F.when(F.col("date") == F.lit(anchor), F.col("value"))).alias("baseline_value"),
                F.max(F.when(F.col("is_latest"), F.col("date"))).alias("latest_date"),
                F.max(F.when(F.col("is_latest"), F.col("value"))).alias("latest_value")))
    net = as_jobs(F.col("latest_value") - F.col("baseline_value"))
    return agg.select("region", F.lit(anchor).alias("baseline_date"), "latest_date",
                      "baseline_value", "latest_value", net.alias("net_change"),
                      pct_of(net, F.col("baseline_value")).alias("pct_change"))


def rest_of_nation(totals: DataFrame, nation: str = NATION, anchor: dt.date = ANCHOR) -> DataFrame:
    """The nation minus each other region, indexed with the fallback baseline.

    Only dates both totals have count, so both stop at the earlier of their
    last months. The nation has one row per month, so its totals join by date
    without bringing all regions of a month together; windows per region find
    the baseline. Columns: region, date, value, baseline_date, pct_change.
    """
    per_region = Window.partitionBy("region")
    nat = totals.where(F.col("region") == nation).select("date", F.col("value").alias("_nat"))
    rest = (totals.where(F.col("region") != nation).join(nat.where(F.col("_nat").isNotNull()), "date")
            .select("region", "date", as_jobs(F.col("_nat") - F.col("value")).alias("value")))
    on_or_after = F.min(F.when(F.col("date") >= F.lit(anchor), F.col("date"))).over(per_region)
    based = rest.withColumn("baseline_date", F.coalesce(on_or_after, F.min("date").over(per_region)))
    based = based.withColumn("_base", F.max(F.when(F.col("date") == F.col("baseline_date"), F.col("value")))
                             .over(per_region))
    return (based.where(F.col("_base") > 0)
            .select("region", "date", "value", "baseline_date",
                    index_to(F.col("value"), F.col("_base")).alias("pct_change")))


def member_changes(obs: DataFrame, members: DataFrame) -> DataFrame:
    """Difference each member series, then sum on months all members report.

    Columns: region, date, monthly_change, over the whole history. A member's first
    month has no change; it still counts as a member with observations.
    """
    changes = (period_change(obs, "series_id", drop_first=False)
               .select("series_id", "date", F.col("change").alias("value")))
    return (totals_and_members(changes, members)
            .where(F.col("n_valued") == F.col("n_expected"))
            .select("region", "date", F.col("value").alias("monthly_change")))


def member_change_sums(obs: DataFrame, members: DataFrame, months: int = 12) -> DataFrame:
    """The last ``months`` calendar months of ``member_changes``, up to each region's latest one."""
    return trailing_window(member_changes(obs, members), "region", months)


def changes_by_timeframe(changes: DataFrame, keys: list[str], timeframes=LOOKBACK_TIMEFRAMES) -> DataFrame:
    """Repeat each row under every look-back timeframe that holds its date; adds ``timeframe``.

    A timeframe runs from its first month through the key's latest one.
    """
    rows = changes.withColumn("_latest", F.max("date").over(Window.partitionBy(*keys)))
    starts = F.array(*[F.struct(F.lit(name).alias("timeframe"),
                                (F.lit(fixed) if fixed else F.add_months("_latest", -back)).alias("start"))
                       for name, back, fixed in timeframes])
    held = F.transform(F.filter(starts, lambda s: F.col("date") >= s["start"]), lambda s: s["timeframe"])
    return rows.withColumn("timeframe", F.explode(held)).drop("_latest")


def total_changes(index: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Change of each region's total from its previous month, overrides applied.

    The first month is dropped. Columns: region, date, monthly_change,
    is_overridden. This is the whole history; cut it with ``trailing_window``.
    """
    changes = (period_change(index, "region", out="monthly_change")
               .select("region", "date", "monthly_change"))
    if overrides is None:
        return changes.withColumn("is_overridden", F.lit(False))
    return apply_overrides(changes, overrides.select("region", "date", "monthly_change"),
                           ["region", "date"], "monthly_change")


def labelled_changes(changes: DataFrame) -> DataFrame:
    """Add a gain/loss direction and a compact K/M label to each change."""
    return changes.select("region", "date", "monthly_change",
                          direction(F.col("monthly_change")).alias("direction"),
                          compact_label(F.col("monthly_change")).alias("label"))


# Table-folder jobs ---------------------------------------------------------

def _index(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return regional_index(observations(t), t.region_members)


def regional_job_index(spark: SparkSession, root: str) -> DataFrame:
    """Each region's summed payroll total indexed to February 2020."""
    return _index(spark, root)


def regional_totals_outer(spark: SparkSession, root: str) -> DataFrame:
    """Region totals on every month any member reports, with member counts."""
    t = tables(spark, root)
    return totals_with_expected(observations(t), t.region_members)


def regional_totals_complete(spark: SparkSession, root: str) -> DataFrame:
    """Region totals only on months every member with data reports."""
    t = tables(spark, root)
    return sum_series_complete(observations(t), t.region_members)


def recovery_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Regional indexes cut to the last month every region reports."""
    return cut_to_common_month(_index(spark, root))


def recovery_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per region: jobs at February 2020 against jobs at the common last month."""
    return snapshot_at_latest(cut_to_common_month(_index(spark, root)))


def rest_of_region_index(spark: SparkSession, root: str) -> DataFrame:
    """The nation minus each region, indexed with the fallback baseline."""
    return rest_of_nation(_index(spark, root).select("region", "date", "value"))


def monthly_job_change(spark: SparkSession, root: str) -> DataFrame:
    """Last twelve months of member-differenced regional job change."""
    t = tables(spark, root)
    return member_change_sums(observations(t), t.region_members)


def _adjusted_history(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return total_changes(regional_index(observations(t), t.region_members), t.change_overrides)


def adjusted_job_change(spark: SparkSession, root: str) -> DataFrame:
    """Last twelve months of regional total change with manual corrections."""
    return trailing_window(_adjusted_history(spark, root), "region", 12)


def job_change_timeframes(spark: SparkSession, root: str) -> DataFrame:
    """Monthly job change per region for every look-back timeframe, by both methods."""
    t = tables(spark, root)
    members = member_changes(observations(t), t.region_members).withColumn("method", F.lit("members"))
    total = _adjusted_history(spark, root).drop("is_overridden").withColumn("method", F.lit("total"))
    return changes_by_timeframe(members.unionByName(total), ["region", "method"]).select(
        "region", "method", "timeframe", "date", "monthly_change")


def job_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per region: largest gain and loss, recent mean, sign counts (whole history)."""
    return change_summary(_adjusted_history(spark, root), "region", "monthly_change").select(
        "region", "max_gain", "max_gain_date", "max_loss", "max_loss_date", "avg_last_6",
        "gain_months", "loss_months", "total_months")


def label_job_changes(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted monthly changes with a direction and a compact label."""
    return labelled_changes(adjusted_job_change(spark, root))


def preview_regional_index(spark: SparkSession, root: str) -> DataFrame:
    """The first 200 rows of the regional index by region and date."""
    return preview(_index(spark, root), ["region", "date"], 200)
