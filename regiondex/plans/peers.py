"""Areas with the most similar industry mix, and how jobs have grown in both since.

Each area becomes one row: its jobs by industry in the anchor month and its
total by month. The feed is read once for these rows. Areas are then compared
in pairs of blocks, and each area keeps only its nearest of a block, so no
table holds all pairs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiondex.constants import ANCHOR, NATION, TOTAL_NONFARM
from regiondex.functions.columns import index_to
from regiondex.plans.common import catalog, tables
from regiondex.plans.structure import area_industry_jobs
from regiondex.session import checkpoint_dir

#: Areas in a block; a task compares two blocks.
BLOCK = 4096
#: Areas compared with a block at a time, few enough for their distances to stay in the processor's cache.
ROWS = 32


def area_mixes(jobs: DataFrame, industries: Sequence[str], nation: str = NATION, anchor: dt.date = ANCHOR) -> DataFrame:
    """(area, mix, totals): industry shares at the anchor month, and all jobs by month from then on.

    ``mix`` follows the order of ``industries``, 0 where one has no value. Areas without
    jobs in total, or without a value of any industry, at the anchor give no row.
    """
    at_anchor, is_total = F.col("date") == F.lit(anchor), F.col("industry") == TOTAL_NONFARM
    rows = jobs.where((F.col("area") != nation) & F.col("value").isNotNull()
                      & ((is_total & (F.col("date") >= F.lit(anchor))) | (at_anchor & F.col("industry").isin(list(industries)))))
    areas = (rows.groupBy("area")
             .agg(F.max(F.when(is_total & at_anchor, F.col("value"))).cast("double").alias("base"),
                  F.map_from_entries(F.collect_list(F.when(~is_total, F.struct("industry", "value")))).alias("own"),
                  F.map_from_entries(F.collect_list(F.when(is_total, F.struct("date", "value")))).alias("totals"))
             .where((F.col("base") > 0) & (F.size("own") > 0)))
    shares = [F.coalesce(F.try_element_at("own", F.lit(name)).cast("double"), F.lit(0.0)) / F.col("base") for name in industries]
    return areas.select("area", F.array(*shares).alias("mix"), "totals")


def nearest_rows(mixes: np.ndarray, others: np.ndarray, count: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``mixes``, row of ``others`` and distance of the ``count`` nearest others to each mix; ties go to the first.

    With ``same``, both are the same areas, and none is its own peer.
    """
    count = min(count, len(others) - same)
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    shares = np.ascontiguousarray(others.T)
    for start in range(0, len(mixes) if count > 0 else 0, ROWS):
        part = mixes[start:start + ROWS]
        distance, step = np.zeros((len(part), len(others))), np.empty((len(part), len(others)))
        for own, other in zip(part.T, shares, strict=True):
            np.subtract(own[:, None], other, out=step)
            distance += np.abs(step, out=step)
        distance = np.round(distance / 2, 9)
        if same:
            distance[np.arange(len(part)), start + np.arange(len(part))] = np.inf
        row, col = np.nonzero(distance <= np.partition(distance, count - 1, axis=1)[:, count - 1:count])
        order = np.lexsort((col, distance[row, col], row))
        row, col = row[order], col[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < count
        found.append((start + row[kept], col[kept], distance[row[kept], col[kept]]))
    row, col, distance = (np.concatenate(parts) for parts in zip(*found, strict=True))
    return row, col, distance


def nearest_mixes(mixes: DataFrame, count: int = 10) -> DataFrame:
    """(area, peer, distance, rank): the ``count`` areas whose mix is nearest to each area's.

    The distance is half the sum of absolute differences, rounded to nine decimals; ties
    go to the peer first in order. ``mixes`` has one row per area.
    """
    blocks = 1 + mixes.count() // BLOCK
    own = F.pmod(F.xxhash64("area"), F.lit(blocks))
    dealt = (mixes.select("area", "mix", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
             .select("area", "mix", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("area")
        names, own = table.column("area").combine_chunks(), table.column("own").to_numpy()
        mix = np.array(table.column("mix").to_pylist(), dtype=float).reshape(len(names), -1)
        sides = [np.flatnonzero(own == block) for block in np.unique(own)]
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        # Areas of one block meet in its pair with itself only.
        for of, among in [(sides[0], sides[0])] if i == j else [sides, sides[::-1]] if len(sides) == 2 else []:
            row, col, distance = nearest_rows(mix[of], mix[among], count, same=i == j)
            found.append((of[row], among[col], distance))
        area, peer, distance = (np.concatenate(parts) for parts in zip(*found, strict=True))
        return pa.table({"area": names.take(pa.array(area)), "peer": names.take(pa.array(peer)), "distance": distance})

    found = dealt.groupBy("i", "j").applyInArrow(run, "area string, peer string, distance double")
    nearest = Window.partitionBy("area").orderBy("distance", "peer")
    return found.withColumn("rank", F.row_number().over(nearest).cast("int")).where(F.col("rank") <= count)


def compare_growth(pairs: DataFrame, mixes: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    """Add the last month that both areas of a pair have a total for, and each one's percent change until then."""
    for side in ("area", "peer"):
        pairs = pairs.join(mixes.select(F.col("area").alias(side), F.col("totals").alias(f"_{side}")), side)
    common = F.array_max(F.array_intersect(F.map_keys("_area"), F.map_keys("_peer")))

    def change(totals: str) -> F.Column:
        return index_to(F.element_at(totals, F.col("latest_date")), F.element_at(totals, F.lit(anchor)))

    return pairs.withColumn("latest_date", common).select(
        "area", "rank", "peer", "distance", "latest_date", change("_area").alias("area_pct_change"),
        change("_peer").alias("peer_pct_change"))


def peer_areas(spark: SparkSession, root: str) -> DataFrame:
    """The ten areas with the industry mix most like each area's in February 2020, and job growth of both since."""
    t = tables(spark, root)
    series = catalog(t)
    # The nation's industries are a short list, however many areas there are.
    listed = series.where((F.col("area") == NATION) & (F.col("industry") != TOTAL_NONFARM)).select("industry").distinct()
    industries = sorted(row["industry"] for row in listed.collect())
    checkpoint_dir(spark)
    mixes = area_mixes(area_industry_jobs(t), industries).checkpoint()
    return compare_growth(nearest_mixes(mixes), mixes)
