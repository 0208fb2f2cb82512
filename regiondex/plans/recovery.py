"""Lows and recoveries after the baseline month, of regions and of single series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiondex.constants import ANCHOR
from regiondex.operators.series import rebase
from regiondex.plans.common import observations, tables
from regiondex.plans.regions import regional_index


def milestones(index: DataFrame, keys: list[str], anchor: dt.date = ANCHOR) -> DataFrame:
    """Per key: the low from the anchor month on, and the first month after it back at the anchor's value.

    ``index`` holds keys, date, value and pct_change, as ``rebase`` returns them; rows
    without a pct_change don't count. Of equal lows the first stands. A key that
    never falls below its baseline has its low and its recovery in the anchor month.
    """
    per_key = Window.partitionBy(*keys)
    rows = (index.where(F.col("pct_change").isNotNull() & (F.col("date") >= F.lit(anchor)))
            .withColumn("trough", F.min(F.struct("value", "date", "pct_change")).over(per_key))
            .withColumn("baseline_value", F.max(F.when(F.col("date") == F.lit(anchor), F.col("value"))).over(per_key)))
    back = (F.col("date") >= F.col("trough.date")) & (F.col("value") >= F.col("baseline_value"))
    found = rows.groupBy(*keys, "baseline_value", "trough").agg(
        F.min(F.when(back, F.col("date"))).alias("recovered_date"),
        F.max("date").alias("latest_date"), F.max_by("pct_change", "date").alias("latest_pct"))
    return found.select(*keys, "baseline_value", F.col("trough.date").alias("trough_date"),
                        F.col("trough.value").alias("trough_value"), F.col("trough.pct_change").alias("trough_pct"),
                        "recovered_date", F.months_between("recovered_date", F.lit(anchor)).cast("int").alias("months_to_recover"),
                        "latest_date", "latest_pct")


# Table-folder jobs ---------------------------------------------------------

def recovery_milestones(spark: SparkSession, root: str) -> DataFrame:
    """When each region and payroll series hit its low after February 2020, and when jobs were back."""
    t = tables(spark, root)
    obs = observations(t)
    columns = ("name", "date", "value", "pct_change")
    region = regional_index(obs, t.region_members).withColumnRenamed("region", "name").select(F.lit("region").alias("scope"), *columns)
    series = rebase(obs, "series_id").withColumnRenamed("series_id", "name").select(F.lit("series").alias("scope"), *columns)
    return milestones(region.unionByName(series), ["scope", "name"])
