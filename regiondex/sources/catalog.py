"""Lookups: the series catalog, region membership and region counties.

Lookups grow with the number of series and regions, not with history, and
joins against them are left to the planner: the adaptive executor turns a
join into a broadcast only after measuring the lookup's real size, and keeps
a sort-merge join beyond its threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ("series_id", "area", "area_type", "state", "industry", "labor_area")


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """One row per real series: rows lacking area or industry are not series.

    Repeated series_id rows are copies and give one row; fields are unchanged.
    """
    rest = [c for c in CATALOG_COLUMNS if c != "series_id"]
    return (catalog.where(F.col("area").isNotNull() & F.col("industry").isNotNull())
            .groupBy("series_id")
            .agg(*[F.first(c).alias(c) for c in rest])
            .select(*CATALOG_COLUMNS))


def distinct_members(members: DataFrame, key: str = "series_id") -> DataFrame:
    """Region membership with a repeated (region, key) pair counted once."""
    return members.select("region", key).dropDuplicates(["region", key])
