"""Payroll jobs per employed resident, from both feeds.

Jobs (by place of work) come from an area's payroll total; residents (by
place of residence) from the labour-force records of the matching area. Each
area is compared in the same calendar month of the base year and of its
latest year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiondex.constants import RATIO_BASE_YEAR
from regiondex.functions.columns import as_jobs
from regiondex.operators.series import dedupe_first
from regiondex.plans.common import catalog, observations, tables
from regiondex.sources.catalog import distinct_members
from regiondex.sources.labor import page_records, typed_records


def residents_by_month(records: DataFrame) -> DataFrame:
    """Employment per labour-force area and month, the lowest record id's."""
    rows = records.select("area_name", "date", "record_id", "employment")
    return dedupe_first(rows, ["area_name", "date"], "record_id").select("area_name", "date", "employment")


def area_ratios(obs: DataFrame, cat: DataFrame, residents: DataFrame,
                base_year: int = RATIO_BASE_YEAR) -> DataFrame:
    """Two rows per kept area (base year and latest year, same calendar month).

    The two months are picked from the series' own rows with a window (its
    latest month and the same month of the base year), so observations are
    read once. Columns: series_id, region, labor_area, latest, year, jobs, residents.
    """
    areas = cat.where(F.col("labor_area").isNotNull()).select("series_id", F.col("area").alias("region"),
                                                               "labor_area")
    per_series = Window.partitionBy("series_id")
    rows = (obs.join(areas.hint("shuffle_hash"), "series_id")
            .withColumn("_latest", F.max("date").over(per_series))
            .where((F.col("date") == F.col("_latest"))
                   | (F.col("date") == F.make_date(F.lit(base_year), F.month("_latest"), F.lit(1))))
            .select("series_id", "region", "labor_area", "date", (F.col("date") == F.col("_latest")).alias("latest"),
                    F.when(F.col("date") == F.col("_latest"), F.year("date")).otherwise(F.lit(base_year))
                    .alias("year"), F.col("value").alias("jobs")))
    res = residents.select(F.col("area_name").alias("labor_area"), "date", F.col("employment").alias("residents"))
    # Residents have a row per area and month, too many to send to every task.
    joined = rows.join(res.hint("shuffle_hash"), ["labor_area", "date"], "left")
    ok = F.col("jobs").isNotNull() & F.col("residents").isNotNull() & (F.col("residents") > 0)
    return (joined.withColumn("_ok", F.count_if(ok).over(per_series))
            .where(F.col("_ok") == 2)
            .select("series_id", "region", "labor_area", "latest", "year", "jobs", "residents"))


def jobs_to_residents(kept: DataFrame, counties: DataFrame) -> DataFrame:
    """Area ratios plus pooled region totals (kept only when all four sums are > 0).

    Each kept row counts for its own area and for every region that lists its
    labour-force area. A listed area has one more row without a region, and the join
    gives one to areas that no region lists; that row stands for the area itself. Totals
    are summed by side (base or latest), as areas may end in different years; the
    greatest stands.
    """
    pairs = distinct_members(counties, "area_name").select(F.col("area_name").alias("labor_area"), F.col("region").alias("_in"))
    own = pairs.select("labor_area", F.lit(None).cast("string").alias("_in")).distinct()
    routed = (kept.join(pairs.unionByName(own), "labor_area", "left")
              .select(F.coalesce("_in", "region").alias("region"), F.col("_in").isNotNull().alias("is_total"),
                      "latest", "year", "jobs", "residents"))
    sums = (routed.groupBy("region", "is_total", "latest")
            .agg(F.max("year").alias("year"), as_jobs(F.sum("jobs")).alias("jobs"), F.sum("residents").alias("residents")))
    w = Window.partitionBy("region", "is_total")
    positive = (F.col("jobs") > 0) & (F.col("residents") > 0)
    checked = (sums.withColumn("_n", F.count("*").over(w))
               .withColumn("_pos", F.count_if(positive).over(w))
               .where(~F.col("is_total") | ((F.col("_n") == 2) & (F.col("_pos") == 2))))
    return checked.select("region", "is_total", "year", "jobs", "residents",
                          (F.col("jobs").cast("double") / F.col("residents").cast("double")).alias("ratio"))


def ratio_change(ratios: DataFrame) -> DataFrame:
    """Per region and is_total: base and latest ratio, their difference and percent change."""
    return (ratios.groupBy("region", "is_total")
            .agg(F.min("year").alias("base_year"), F.max("year").alias("latest_year"),
                 F.min_by("ratio", "year").alias("base_ratio"),
                 F.max_by("ratio", "year").alias("latest_ratio"))
            .withColumn("ratio_change", F.col("latest_ratio") - F.col("base_ratio"))
            .withColumn("pct_change", F.col("ratio_change") / F.col("base_ratio") * F.lit(100.0)))


# Table-folder jobs ---------------------------------------------------------

def jobs_to_residents_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Payroll jobs per employed resident, base year against the latest year."""
    t = tables(spark, root)
    # The lowest record_id per area and month also drops landed copies, so one shuffle does both.
    records = typed_records(page_records(t.labor_pages)).where(F.col("date").isNotNull())
    kept = area_ratios(observations(t), catalog(t), residents_by_month(records))
    return jobs_to_residents(kept, t.region_counties).select(
        "region", "is_total", "year", "jobs", "residents", "ratio")


def jobs_ratio_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of the jobs-to-residents ratio between the base and latest year."""
    return ratio_change(jobs_to_residents_ratio(spark, root)).select(
        "region", "is_total", "base_year", "latest_year", "base_ratio", "latest_ratio",
        "ratio_change", "pct_change")
