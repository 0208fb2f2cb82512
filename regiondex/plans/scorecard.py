"""Headline figures of every region side by side, from both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.operators.series import latest_per_key
from regiondex.plans.common import catalog, observations, tables
from regiondex.plans.labor import county_table, employment_change, employment_snapshot, pooled_unemployment, rate_summary
from regiondex.plans.ratios import area_ratios, jobs_to_residents, ratio_change, residents_by_month
from regiondex.plans.regions import regional_index, total_changes
from regiondex.session import checkpoint_dir
from regiondex.sources.labor import page_records, typed_records


def scorecard(regions: DataFrame, index: DataFrame, changes: DataFrame, unemployment: DataFrame,
              residents: DataFrame, ratios: DataFrame) -> DataFrame:
    """One row per region; the parts that lack it are null."""
    jobs = latest_per_key(index, "region", ["value", "pct_change"]).select(
        "region", F.col("latest_date").alias("jobs_date"), F.col("value").alias("jobs"),
        F.col("pct_change").alias("jobs_pct_change"))
    change = latest_per_key(changes, "region", ["monthly_change"]).drop("latest_date")
    rate = unemployment.where("is_total").select("region", F.col("latest_date").alias("unemployment_date"),
                                                 F.col("latest_rate").alias("unemployment_rate"))
    employed = residents.select("region", "n_counties", "counties_above",
                                F.col("total_net_change").alias("residents_net_change"))
    ratio = ratios.where("is_total").select("region", F.col("latest_ratio").alias("jobs_per_resident"),
                                            F.col("pct_change").alias("ratio_pct_change"))
    out = regions.select("region").distinct()
    for part in (jobs, change, rate, employed, ratio):
        out = out.join(part, "region", "left")
    return out


# Table-folder jobs ---------------------------------------------------------

def regional_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Jobs, monthly change, unemployment, employed residents and jobs per resident of every region.

    Each feed is read and unpacked once; its cleaned rows are checkpointed, as
    several parts need them.
    """
    checkpoint_dir(spark)
    t = tables(spark, root)
    obs = observations(t).checkpoint()
    records = typed_records(page_records(t.labor_pages)).where(F.col("date").isNotNull()).checkpoint()
    index = regional_index(obs, t.region_members).checkpoint()
    county = county_table(records, t.region_counties)
    ratios = jobs_to_residents(area_ratios(obs, catalog(t), residents_by_month(records)), t.region_counties)
    return scorecard(
        t.region_members.select("region").unionByName(t.region_counties.select("region")), index,
        total_changes(index, t.change_overrides), rate_summary(pooled_unemployment(county, t.region_counties)),
        employment_snapshot(employment_change(county), t.region_counties), ratio_change(ratios))
