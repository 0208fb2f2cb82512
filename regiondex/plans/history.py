"""Every value ever published: validity intervals over successive snapshots of the payroll feed.

A feed revises its recent months with each fetch. The history keeps one row per
series, month and unbroken run of equal values, so any past state can be
restored from a table hardly larger than the newest one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiondex.functions.columns import as_jobs
from regiondex.plans.common import tables
from regiondex.plans.publish import publish_location
from regiondex.sources.payroll import exact_values, explode_months, read_months, usable_rows
from regiondex.sources.publish import parquet_path, write_parquet


def observation_history(results: DataFrame) -> DataFrame:
    """(series_id, date, version, value, valid_from, valid_to, revision) of landed payroll rows.

    A series' snapshots succeed each other by fetch time; of several fetched at the
    same time the greatest response_id counts. A value holds from the first snapshot
    that gives it until one gives another value or none; null means that it still
    holds. The months of a series are handled apart, so a series that rides
    in every response is spread over many tasks.
    """
    rows = usable_rows(results)
    # Only fetch times are ordered per series; the arrays are not part of this window.
    fetches = (rows.select("series_id", "fetched_at").distinct()
               .withColumn("before", F.lag("fetched_at").over(Window.partitionBy("series_id").orderBy("fetched_at")))
               .withColumn("after", F.lead("fetched_at").over(Window.partitionBy("series_id").orderBy("fetched_at"))))
    snapshots = read_months(rows).groupBy("series_id", "fetched_at").agg(F.max_by("months", "response_id").alias("months"))
    # There are as many fetch times as landed rows, too many to send to every task.
    timed = snapshots.join(fetches.hint("shuffle_hash"), ["series_id", "fetched_at"])
    points = exact_values(explode_months(timed), keep=("fetched_at", "before", "after"))
    month = Window.partitionBy("series_id", "date").orderBy("fetched_at")
    goes_on = (F.lag("fetched_at").over(month) == F.col("before")) & (F.lag("value").over(month) == F.col("value"))
    runs = (points.withColumn("new", F.when(goes_on, 0).otherwise(1))
            .withColumn("version", F.sum("new").over(month).cast("int"))
            .groupBy("series_id", "date", "version")
            .agg(F.first("value").alias("value"), F.min("fetched_at").alias("valid_from"),
                 F.max_by("after", "fetched_at").alias("valid_to")))
    earlier = F.lag("value").over(Window.partitionBy("series_id", "date").orderBy("version"))
    return runs.select("series_id", "date", "version", "value", "valid_from", "valid_to",
                       as_jobs(F.col("value") - earlier).alias("revision"))


def observations_at(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The observations (series_id, date, value) that held at a time."""
    held = (F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at)))
    return history.where(held).select("series_id", "date", "value")


# Table-folder jobs ---------------------------------------------------------

def payroll_observation_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of all payroll observations, stored beside the published tables."""
    path = parquet_path(publish_location(spark, root), "observation_history")
    return spark.read.parquet(write_parquet(observation_history(tables(spark, root).payroll_results), path))
