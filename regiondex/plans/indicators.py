"""Published population, rent and permit files as one long indicator table.

The files come from different publishers, so delimiters and the writing of
headers vary. A file that lacks a column is left out as a whole and reported;
the others still load.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.functions.columns import clean_label, parse_double
from regiondex.operators.ranking import stack_tables
from regiondex.plans.housing import population_long
from regiondex.sources.files import MissingColumnsError, conform_columns, read_indicator_csv
from regiondex.sources.publish import write_parquet

SCHEMA = "indicator string, area string, period string, value double"

#: Indicators with one row per area: the column of its name, and the period that each value column stands for.
MEASURES = {
    "rent_change": ("region", {"last_year": "last_year", "post_covid": "post_covid"}),
    "permits_per_100k": ("county", {"permits_2018_2024": "2018-2024", "permits_2023_2024": "2023-2024"}),
}
POPULATION = "population"


def required_columns(indicator: str) -> list[str]:
    """The columns that an indicator's file must have."""
    if indicator == POPULATION:
        return ["year"]
    name, periods = MEASURES[indicator]
    return [name, *periods]


def indicator_rows(indicator: str, cells: DataFrame) -> DataFrame:
    """(indicator, area, period, value) of one file's text cells.

    Cells that don't read as a finite number, unreadable years and areas without a name give no row; of
    a repeated area and period the greatest value stays.
    """
    cells = conform_columns(cells, required_columns(indicator), style="required")
    if indicator == POPULATION:
        rows = population_long(cells).select(F.col("region").alias("area"), F.col("year").cast("string").alias("period"),
                                             F.col("population").cast("double").alias("value"))
    else:
        name, periods = MEASURES[indicator]
        named = cells.select(clean_label(F.col(name)).alias("area"),
                             *[parse_double(F.col(column)).alias(period) for column, period in periods.items()])
        rows = named.where("area != ''").unpivot("area", [F.col(f"`{p}`") for p in periods.values()], "period", "value")
    finite = F.abs("value") < F.lit(float("inf"))
    return (rows.where(finite & F.col("period").isNotNull()).groupBy(F.lit(indicator).alias("indicator"), "area", "period")
            .agg(F.max("value").alias("value")))


def load_indicators(spark: SparkSession, files: Mapping[str, str | Sequence[str]], target: str) -> dict[str, list[str]]:
    """Write the indicator table of ``files`` (indicator to path or paths) to ``target``.

    Returns the rejected indicators with the columns that their files lack: all of
    them, if there is no file. Rejected files are logged, too.
    """
    loaded, rejected = [spark.createDataFrame([], SCHEMA)], {}
    for indicator, paths in files.items():
        try:
            loaded.append(indicator_rows(indicator, read_indicator_csv(spark, paths)))
        except MissingColumnsError as error:
            rejected[indicator] = error.missing
        except FileNotFoundError:
            rejected[indicator] = required_columns(indicator)
    for indicator, missing in rejected.items():
        logging.getLogger(__name__).warning("%s was not loaded: its file lacks %s", indicator, ", ".join(missing))
    write_parquet(stack_tables(*loaded), target)
    return rejected
