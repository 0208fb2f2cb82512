"""Labour-force feed: landed pages to typed monthly records.

Pages hold up to a page-size of records each (a bounded array), so exploding
them is a per-row generator with no shuffle. Copies of a record (same ``_id``,
from a page that landed twice) collapse in one grouped aggregate whose partial
step removes copies before the exchange, however many copies one id has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiondex.functions.columns import month_from_numeric, parse_double, parse_int, parse_long
from regiondex.schemas import LABOR_RECORD

# One landed page document of the labour-force feed.
PAGE_DOCUMENT = T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("result", T.StructType([
        T.StructField("total", T.LongType()),
        T.StructField("records", T.ArrayType(LABOR_RECORD)),
    ])),
])

RECORD_COLUMNS = ("record_id", "area_name", "area_type", "year", "month", "date",
                  "seasonally_adjusted", "status", "labor_force", "employment",
                  "unemployment", "unemployment_rate", "benchmark")


def read_page_files(spark: SparkSession, path: str, page_size: int = 10_000) -> DataFrame:
    """Read landed JSON page files (one document per file) as labour-force pages.

    page_id is a hash of the file path, fetched_at the file's modification
    time; request_offset is unknown in a bare document and is left null.
    """
    return (spark.read.schema(PAGE_DOCUMENT).option("multiLine", True).json(path)
            .select(F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
                    F.lit(None).cast("bigint").alias("request_offset"),
                    F.col("_metadata.file_modification_time").alias("fetched_at"),
                    F.coalesce(F.col("success"), F.col("result").isNotNull()).alias("success"),
                    "error", "result"))


def page_records(pages: DataFrame) -> DataFrame:
    """Raw records of all pages that have a result (failed pages add nothing)."""
    return (pages.where(F.col("result").isNotNull())
            .select(F.explode("result.records").alias("r"))
            .where(F.col("r").isNotNull())
            .select("r.*"))


def typed_records(records: DataFrame, keep_date_text: bool = False) -> DataFrame:
    """Cast raw record text to the labour-force schema; date may be null."""
    extra = [F.col("Date_Numeric").alias("date_text")] if keep_date_text else []
    return records.select(
        F.col("_id").alias("record_id"),
        F.col("`Area Name`").alias("area_name"),
        F.col("`Area Type`").alias("area_type"),
        parse_int(F.col("Year")).alias("year"),
        F.col("Month").alias("month"),
        month_from_numeric(F.col("Date_Numeric")).alias("date"),
        F.col("`Seasonally Adjusted(Y/N)`").alias("seasonally_adjusted"),
        F.col("Status").alias("status"),
        parse_long(F.col("`Labor Force`")).alias("labor_force"),
        parse_long(F.col("Employment")).alias("employment"),
        parse_long(F.col("Unemployment")).alias("unemployment"),
        parse_double(F.col("`Unemployment Rate`")).alias("unemployment_rate"),
        F.col("Benchmark").alias("benchmark"),
        *extra,
    )


def one_per_record(typed: DataFrame) -> DataFrame:
    """Collapse copies sharing a record_id into one row."""
    rest = [c for c in typed.columns if c != "record_id"]
    return (typed.groupBy("record_id")
            .agg(*[F.first(c).alias(c) for c in rest])
            .select("record_id", *rest))


def ingest_labor(pages: DataFrame) -> DataFrame:
    """Typed labour-force records, one per record_id, readable month only."""
    typed = one_per_record(typed_records(page_records(pages)))
    return typed.where(F.col("date").isNotNull()).select(*RECORD_COLUMNS)


def quarantined_records(pages: DataFrame) -> DataFrame:
    """Records whose Date_Numeric is null or unreadable, with that raw text."""
    typed = one_per_record(typed_records(page_records(pages), keep_date_text=True))
    return typed.where(F.col("date").isNull()).drop("date")


def page_audit(pages: DataFrame) -> DataFrame:
    """Per page: landings, whether any landing succeeded, records delivered.

    Columns: page_id, request_offset, landings, succeeded, n_records, reported_total.
    """
    return (pages.groupBy("page_id")
            .agg(F.min("request_offset").alias("request_offset"),
                 F.count("*").alias("landings"),
                 F.bool_or(F.col("result").isNotNull()).alias("succeeded"),
                 F.coalesce(F.max(F.when(F.col("result.records").isNotNull(), F.size("result.records"))), F.lit(0)).cast("bigint").alias("n_records"),
                 F.max("result.total").alias("reported_total")))
