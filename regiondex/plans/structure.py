"""Industry structure of areas against the nation: growth effects, specialization, seasonal patterns.

All three start from jobs per area, industry and month. The nation has one row per
industry and month, so its side of a join is bounded by industries and months
however many areas there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiondex.constants import ANCHOR, NATION, TOTAL_NONFARM
from regiondex.functions.columns import as_jobs
from regiondex.operators.periods import sum_by_category
from regiondex.plans.common import catalog, observations, tables
from regiondex.session import Tables
from regiondex.sources.payroll import ingest_by_area


def area_industry_jobs(t: Tables) -> DataFrame:
    """(area, industry, date, value) of all catalogued series, all-industry totals included."""
    return sum_by_category(ingest_by_area(t.payroll_results, catalog(t)), ["area", "industry"])


def nation_jobs(jobs: DataFrame, nation: str = NATION) -> DataFrame:
    """(industry, date, nation_jobs, nation_total) of the nation's industries on dates with a national total."""
    rows = jobs.where(F.col("area") == nation)
    total = rows.where(F.col("industry") == TOTAL_NONFARM).select("date", F.col("value").alias("nation_total"))
    return (rows.where(F.col("industry") != TOTAL_NONFARM).join(total, "date")
            .select("industry", "date", F.col("value").alias("nation_jobs"), "nation_total"))


def shift_share(jobs: DataFrame, nation: str = NATION, anchor: dt.date = ANCHOR) -> DataFrame:
    """Split each area industry's change since the anchor month into three effects that add up to it.

    The last month is the last that the area's industry, the nation's industry and
    the nation's total share. National effect: the industry had grown like all jobs of
    the nation. Industry effect: what the nation's industry grew beyond that. Local
    effect: the rest. Industries without jobs at the anchor on any level give no row.
    """
    local = jobs.where((F.col("area") != nation) & (F.col("industry") != TOTAL_NONFARM))
    levels = F.struct(F.col("value").alias("own"), F.col("nation_jobs").alias("industry"), F.col("nation_total").alias("total"))
    # Named as the side to send out: by their estimated sizes the areas' rows could be taken for the smaller side.
    ends = (local.join(F.broadcast(nation_jobs(jobs, nation)), ["industry", "date"])
            .groupBy(F.col("area").alias("region"), "industry")
            .agg(F.max("date").alias("latest_date"), F.max_by(levels, "date").alias("last"),
                 F.max(F.when(F.col("date") == F.lit(anchor), levels)).alias("first"))
            .where("first.own > 0 and first.industry > 0 and first.total > 0"))

    def growth(level: str) -> F.Column:
        return F.col(f"last.{level}").cast("double") / F.col(f"first.{level}").cast("double") - 1

    base, net = F.col("first.own").cast("double"), as_jobs(F.col("last.own") - F.col("first.own"))
    return ends.select(
        "region", "industry", F.lit(anchor).alias("baseline_date"), "latest_date", F.col("first.own").alias("baseline_value"),
        F.col("last.own").alias("latest_value"), net.alias("net_change"), (base * growth("total")).alias("national_effect"),
        (base * (growth("industry") - growth("total"))).alias("industry_effect"),
        (net.cast("double") - base * growth("industry")).alias("local_effect"))


def specialization(jobs: DataFrame, nation: str = NATION, anchor: dt.date = ANCHOR) -> DataFrame:
    """Location quotients: an industry's share of an area's jobs over its share of the nation's.

    The last date with a quotient against the anchor month, ranked within the area.
    """
    total = F.max(F.when(F.col("industry") == TOTAL_NONFARM, F.col("value"))).over(Window.partitionBy("area", "date"))
    national = (nation_jobs(jobs, nation).where((F.col("nation_jobs") > 0) & (F.col("nation_total") > 0))
                .select("industry", "date", (F.col("nation_jobs").cast("double") / F.col("nation_total").cast("double")).alias("nation_share")))
    rows = (jobs.where(F.col("area") != nation).withColumn("area_total", total)
            .where((F.col("industry") != TOTAL_NONFARM) & (F.col("area_total") > 0))
            .join(F.broadcast(national), ["industry", "date"])
            .withColumn("share", F.col("value").cast("double") / F.col("area_total").cast("double"))
            .withColumn("quotient", F.col("share") / F.col("nation_share")))
    ends = (rows.groupBy("area", "industry")
            .agg(F.max("date").alias("latest_date"), F.max_by("share", "date").alias("latest_share"),
                 F.max_by("quotient", "date").alias("latest_quotient"),
                 F.max(F.when(F.col("date") == F.lit(anchor), F.col("quotient"))).alias("base_quotient")))
    within = Window.partitionBy("area").orderBy(F.col("latest_quotient").desc(), "industry")
    return ends.select("area", "industry", "latest_date", "latest_share", "latest_quotient", "base_quotient",
                       (F.col("latest_quotient") - F.col("base_quotient")).alias("quotient_change"),
                       F.row_number().over(within).cast("int").alias("rank"))


def seasonally_adjusted(panel: DataFrame, keys: list[str]) -> DataFrame:
    """Divide each value by its calendar month's factor, the median ratio to a centred yearly trend.

    ``panel`` holds keys, date and value, one row per key and month. The trend is the
    mean of the 13 months around a month, the outer two with half the weight; it needs
    all 13 with a value above 0. Factors average 1 over the twelve calendar months. A key
    that lacks the factor of any calendar month keeps its values without adjustment
    (both columns null). Every window spans one key's months.
    """
    month = F.year("date") * 12 + F.month("date")
    around = Window.partitionBy(*keys).orderBy("_month")
    wide, near = around.rangeBetween(-6, 6), around.rangeBetween(-5, 5)
    value = F.col("value").cast("double")
    trend = F.when(F.count_if(F.col("value") > 0).over(wide) == 13, (F.sum(value).over(wide) + F.sum(value).over(near)) / 24)
    whole, same = Window.partitionBy(*keys), Window.partitionBy(*keys, "_calendar")
    rows = (panel.withColumn("_month", month).withColumn("_calendar", F.month("date"))
            .withColumn("_ratio", value / trend)
            .withColumn("_raw", F.median("_ratio").over(same)))
    # One entry per calendar month: of equal pairs the set keeps one.
    factors = F.collect_set(F.when(F.col("_raw").isNotNull(), F.struct("_calendar", "_raw"))).over(whole)
    mean = F.aggregate(F.array_sort("_factors"), F.lit(0.0), lambda total, f: total + f["_raw"]) / 12
    factor = F.when(F.size("_factors") == 12, F.col("_raw") / mean)
    return (rows.withColumn("_factors", factors).withColumn("seasonal_factor", factor)
            .withColumn("adjusted_value", value / F.col("seasonal_factor"))
            .drop("_month", "_calendar", "_ratio", "_raw", "_factors"))


# Table-folder jobs ---------------------------------------------------------

def shift_share_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Job change since February 2020 by national growth, industry trend and local performance."""
    return shift_share(area_industry_jobs(tables(spark, root)))


def industry_specialization(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each area depends on each industry compared with the nation."""
    return specialization(area_industry_jobs(tables(spark, root)))


def seasonally_adjusted_industries(spark: SparkSession, root: str) -> DataFrame:
    """Monthly industry jobs per series, with and without their seasonal pattern."""
    t = tables(spark, root)
    series = catalog(t).where(F.col("industry") != TOTAL_NONFARM).select("series_id", "area", "industry")
    return seasonally_adjusted(observations(t).join(series, "series_id"), ["series_id"]).select(
        "series_id", "area", "industry", "date", "value", "seasonal_factor", "adjusted_value")
