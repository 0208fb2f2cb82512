"""Population, rent and housing-permit tables.

These inputs are finished statistics of fixed size (one row per year or per
region); the jobs only clean, reshape, compare and rank them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiondex.functions.columns import clean_label, index_to, strip_space
from regiondex.operators.ranking import rank_by_metric
from regiondex.plans.common import tables
from regiondex.sources.files import unpivot_annual


def population_long(wide: DataFrame) -> DataFrame:
    """Long annual population per area column; totals are never summed together."""
    return unpivot_annual(wide, "year", "region", "population")


def population_growth(wide: DataFrame, years_back: int = 5) -> DataFrame:
    """Change per area from the year nearest latest - N (ties earlier) to the latest year.

    Both years are chosen over all rows of the table before any cell is read.
    """
    years = wide.select(strip_space(F.col("year")).try_cast("int").alias("year")).where(F.col("year").isNotNull())
    # Distinct years are bounded by the calendar; one small aggregate resolves both.
    ys = F.array_sort(F.collect_set("year"))
    target = F.array_max(ys) - F.lit(years_back)
    nearest = F.aggregate(ys, F.element_at(ys, 1),
                          lambda acc, y: F.when(F.abs(y - target) < F.abs(acc - target), y).otherwise(acc))
    ends = years.agg(F.array_max(ys).alias("latest_year"), nearest.alias("base_year"))
    long = population_long(wide)
    base = long.join(F.broadcast(ends), long["year"] == ends["base_year"]) \
        .select("region", "base_year", "latest_year", F.col("population").alias("base_population"))
    last = long.join(F.broadcast(ends.select("latest_year")), long["year"] == F.col("latest_year")) \
        .select("region", F.col("population").alias("latest_population"))
    both = base.join(last, "region").where(F.col("base_population") > 0)
    out = both.withColumn("pct_change", index_to(F.col("latest_population"), F.col("base_population")))
    return rank_by_metric(out, "pct_change", ["region"]).select(
        "region", "base_year", "latest_year", "base_population", "latest_population", "pct_change", "rank")


def population_horizons(wide: DataFrame, horizons=(1, 5, 10), since_year: int = 2010) -> DataFrame:
    """Population change per area over several horizons in one table.

    Horizons are years back from the latest year (nearest available year,
    ties earlier) plus a fixed start year. Columns: region, horizon,
    base_year, latest_year, base_population, latest_population, pct_change,
    rank (within the horizon, ascending).
    """
    years = wide.select(strip_space(F.col("year")).try_cast("int").alias("year")).where(F.col("year").isNotNull())
    ys = F.array_sort(F.collect_set("year"))
    latest = F.array_max(ys)

    def nearest(target):
        return F.aggregate(ys, F.element_at(ys, 1),
                           lambda acc, y: F.when(F.abs(y - target) < F.abs(acc - target), y).otherwise(acc))

    specs = [(f"{n} years", nearest(latest - F.lit(n))) for n in horizons] + \
        [(f"since {since_year}", nearest(F.lit(since_year)))]
    ends = years.agg(latest.alias("latest_year"),
                     F.array(*[F.struct(F.lit(name).alias("horizon"), base.alias("base_year"))
                               for name, base in specs]).alias("_h"))
    ends = ends.select("latest_year", F.explode("_h").alias("_h")).select("latest_year", "_h.horizon", "_h.base_year")
    long = population_long(wide)
    base = long.join(F.broadcast(ends), long["year"] == ends["base_year"]) \
        .select("region", "horizon", "base_year", "latest_year", F.col("population").alias("base_population"))
    last = long.join(F.broadcast(ends.select("latest_year").distinct()), long["year"] == F.col("latest_year")) \
        .select("region", F.col("population").alias("latest_population"))
    both = base.join(last, "region").where(F.col("base_population") > 0)
    out = both.withColumn("pct_change", index_to(F.col("latest_population"), F.col("base_population")))
    w = Window.partitionBy("horizon").orderBy(F.col("pct_change").asc(), F.col("region").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "region", "horizon", "base_year", "latest_year", "base_population", "latest_population", "pct_change",
        "rank")


def ranked_measure(df: DataFrame, label_col: str, value_col: str, out_label: str, out_value: str,
                   scale: float = 1.0) -> DataFrame:
    """Clean labels, drop null values, keep the greatest per label, rank descending."""
    value = F.col(value_col) * F.lit(scale) if scale != 1.0 else F.col(value_col)
    rows = (df.select(clean_label(F.col(label_col)).alias(out_label), value.alias(out_value))
            .where(F.col(out_value).isNotNull()))
    best = rows.groupBy(out_label).agg(F.max(out_value).alias(out_value))
    return rank_by_metric(best, out_value, [out_label], descending=True)


# Table-folder jobs ---------------------------------------------------------

def population_trend(spark: SparkSession, root: str) -> DataFrame:
    """Long annual population series for every area of the wide table."""
    return population_long(tables(spark, root).population_wide)


def population_change(spark: SparkSession, root: str) -> DataFrame:
    """Five-year population change per area, ranked ascending."""
    return population_growth(tables(spark, root).population_wide, 5)


def rent_change_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked by last-year change in one-bedroom rent (percent)."""
    return ranked_measure(tables(spark, root).rent_changes, "region", "last_year", "region", "pct", 100.0)


def housing_permit_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Counties ranked by 2018-2024 housing permits per 100,000 residents."""
    return ranked_measure(tables(spark, root).housing_permits, "county", "permits_2018_2024",
                          "county", "permits_per_100k")


def population_change_horizons(spark: SparkSession, root: str) -> DataFrame:
    """Population change per area over 1, 5 and 10 years and since 2010."""
    return population_horizons(tables(spark, root).population_wide)


def rent_change_since_covid_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked by one-bedroom rent change since the 2020 downturn (percent)."""
    return ranked_measure(tables(spark, root).rent_changes, "region", "post_covid", "region", "pct", 100.0)


def recent_housing_permit_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Counties ranked by 2023-2024 housing permits per 100,000 residents."""
    return ranked_measure(tables(spark, root).housing_permits, "county", "permits_2023_2024",
                          "county", "permits_per_100k")


def metro_population_change(spark: SparkSession, root: str) -> DataFrame:
    """Population change of the metro areas alone, ranked within each timeframe."""
    wide = tables(spark, root).population_wide
    metros = [c for c in wide.columns if c.endswith(("_metro", "_metropolitan_area"))]
    names = {"1 years": "Last Year", "5 years": "Last 5 Years", "10 years": "Last 10 Years", "since 2010": "Since 2010"}
    found = population_horizons(wide.select("year", *metros)).replace(names, subset=["horizon"])
    return found.select(F.col("horizon").alias("timeframe"), "region", "base_year", "latest_year", "base_population",
                        "latest_population", "pct_change", "rank")
