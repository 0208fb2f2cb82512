"""Ordering of finished results and the stacked-table helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiondex.session import checkpoint_dir


def rank_by_metric(df: DataFrame, metric: str, ties: Sequence[str], descending: bool = False,
                   out: str = "rank") -> DataFrame:
    """Position 1.. by ``metric`` (ascending unless ``descending``), ties by keys.

    Only for tables of fixed size: the ranking window has no partition, so one
    task sorts all rows. ``rank_in_ranges`` ranks tables that grow.
    """
    w = Window.orderBy(*_ranking_order(metric, ties, descending))
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def _ranking_order(metric: str, ties: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(metric).desc() if descending else F.col(metric).asc(), *[F.col(t).asc() for t in ties]]


def rank_in_ranges(df: DataFrame, metric: str, ties: Sequence[str], descending: bool = False,
                   out: str = "rank") -> DataFrame:
    """As ``rank_by_metric``, with the sort spread over many tasks.

    The rows are sorted in ranges and stored once. A row's rank is its place in its
    range plus the number of rows in earlier ranges; only those numbers, one for each
    range, reach the driver.
    """
    checkpoint_dir(df.sparkSession)
    # The id holds the range in its upper bits and the place within it in the lower 33.
    placed = (df.orderBy(*_ranking_order(metric, ties, descending))
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = sorted(placed.groupBy(part.alias("_part")).count().collect())
    starts = [(size["_part"], sum(s["count"] for s in sizes[:i])) for i, size in enumerate(sizes)]
    earlier = df.sparkSession.createDataFrame(starts, "_part long, _earlier long")
    return (placed.withColumn("_part", part).join(F.broadcast(earlier), "_part")
            .withColumn(out, (F.col("_earlier") + place + 1).cast("int")).drop("_id", "_part", "_earlier"))


def keep_greatest(df: DataFrame, key: str, metric: str) -> DataFrame:
    """One row per key, the one with the greatest metric."""
    return df.groupBy(key).agg(F.max(metric).alias(metric))


def preview(df: DataFrame, order: Sequence[str], n: int = 200) -> DataFrame:
    """The first n rows by ``order`` (a top-n sort, not a full sort)."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)


def stack_tables(*dfs: DataFrame) -> DataFrame:
    """Union by column name; columns missing from a table become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
