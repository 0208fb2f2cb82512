"""Sum member series into regions.

A region is a set of series (``region_members``). Totals are one join of the
observations to the membership followed by one grouped sum, never a chain of
pairwise merges, so the plan has the same shape for two members or two
thousand. The grouped sum aggregates partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiondex.functions.columns import as_jobs
from regiondex.sources.catalog import distinct_members


def reporting_members(observations: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (region, series_id) whose series has at least one observation."""
    seen = observations.select("series_id").distinct()
    return distinct_members(members).join(seen, "series_id", "left_semi")


def member_observations(observations: DataFrame, members: DataFrame, value: str = "value") -> DataFrame:
    """Observations repeated under each region that lists their series."""
    return observations.select("series_id", "date", value).join(distinct_members(members), "series_id")


def totals_and_members(values: DataFrame, members: DataFrame, value: str = "value") -> DataFrame:
    """Per region and date: sum and counts of the members' rows, plus n_expected.

    n_expected is the number of members with any row at all. Both levels come
    from one grouping-sets aggregate over the member rows, followed by a
    window per region over that aggregated result (one row per date and per
    member), so the values are read once. Columns: region, date, value,
    n_members (rows that date), n_valued (non-null values that date),
    n_expected.
    """
    grouped = (member_observations(values, members, value)
               .groupingSets([["region", "date"], ["region", "series_id"]], "region", "date", "series_id")
               .agg(F.grouping_id().alias("_set"), F.sum(value).alias("_sum"),
                    F.count("*").alias("_rows"), F.count(value).alias("_valued")))
    # grouping_id over (region, date, series_id): 1 = per date, 2 = per member.
    per_region = Window.partitionBy("region")
    return (grouped.withColumn("n_expected", F.count_if(F.col("_set") == 2).over(per_region).cast("int"))
            .where(F.col("_set") == 1)
            .select("region", "date", as_jobs(F.col("_sum")).alias(value),
                    F.col("_rows").cast("int").alias("n_members"),
                    F.col("_valued").cast("int").alias("n_valued"), "n_expected"))


def sum_series_outer(observations: DataFrame, members: DataFrame, value: str = "value") -> DataFrame:
    """Region total on every date any member reports; a missing member adds 0.

    Columns: region, date, value, n_members (members reporting that date).
    """
    return (member_observations(observations, members, value)
            .groupBy("region", "date")
            .agg(as_jobs(F.sum(value)).alias(value),
                 F.count("*").cast("int").alias("n_members")))


def expected_members(observations: DataFrame, members: DataFrame) -> DataFrame:
    """Per region, the number of members that have any observation."""
    return (reporting_members(observations, members)
            .groupBy("region").agg(F.count("*").cast("int").alias("n_expected")))


def sum_series_complete(observations: DataFrame, members: DataFrame, value: str = "value") -> DataFrame:
    """Region total only on dates that every member with data reports.

    Columns: region, date, value.
    """
    return (totals_and_members(observations, members, value)
            .where(F.col("n_members") == F.col("n_expected"))
            .select("region", "date", value))


def residual_series(total: DataFrame, part: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Total minus part on dates both have (the rest of a region)."""
    p = part.select(*keys, "date", F.col(value).alias("_part"))
    return (total.join(p, [*keys, "date"])
            .withColumn(value, as_jobs(F.col(value) - F.col("_part")))
            .drop("_part"))


def align_latest_common(df: DataFrame, key: str, cutoff_keys: DataFrame | None = None) -> DataFrame:
    """Cut every key at the earliest of the keys' last dates.

    ``cutoff_keys`` (one column ``key``) limits which keys set the cutoff; all by
    default. The cutoff is a scalar subquery, evaluated once.
    """
    last = df.groupBy(key).agg(F.max("date").alias("_last"))
    if cutoff_keys is not None:
        last = last.join(cutoff_keys.select(key).distinct(), key, "left_semi")
    return df.where(F.col("date") <= last.agg(F.min("_last")).scalar())
