"""Feed ingestion, lookups and feed-quality reports.

Pure functions take DataFrames; the functions named after a table-folder job
take ``(spark, root)`` and read the raw tables of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.plans.common import catalog, labor_records, observations, tables
from regiondex.sources.catalog import distinct_members
from regiondex.sources.labor import page_audit, quarantined_records
from regiondex.sources.payroll import response_audit, series_arrivals, unparsed_points_by_series


def coverage_of_catalog(cat: DataFrame, results: DataFrame) -> DataFrame:
    """Catalog series that never arrived, or arrived with no usable observation."""
    return (cat.select("series_id", "area", "industry").join(series_arrivals(results), "series_id", "left")
            .where(~F.coalesce("observed", F.lit(False)))
            .select("series_id", "area", "industry",
                    F.when(F.col("observed").isNotNull(), F.lit("empty")).otherwise(F.lit("never_arrived")).alias("coverage")))


def coverage_of_members(members: DataFrame, cat: DataFrame, results: DataFrame) -> DataFrame:
    """Region members with no observation, flagged by catalog and arrival."""
    in_cat = cat.select("series_id").withColumn("in_catalog", F.lit(True))
    return (distinct_members(members).join(series_arrivals(results), "series_id", "left")
            .where(~F.coalesce("observed", F.lit(False))).join(in_cat, "series_id", "left")
            .select("region", "series_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                    F.col("observed").isNotNull().alias("arrived")))


def duplicate_area_months(records: DataFrame) -> DataFrame:
    """Area-months with two or more records, and the record the county table keeps."""
    kept = F.min_by(F.struct("seasonally_adjusted", "status"), "record_id")
    return (records.groupBy("area_name", "date")
            .agg(F.count("*").alias("n_records"),
                 F.min("record_id").alias("kept_record_id"),
                 kept.alias("_k"),
                 F.count_distinct("seasonally_adjusted").alias("n_adjustments"))
            .where(F.col("n_records") >= 2)
            .select("area_name", "date", "n_records", "kept_record_id",
                    F.col("_k.seasonally_adjusted").alias("kept_adjustment"),
                    F.col("_k.status").alias("kept_status"), "n_adjustments"))


# Table-folder jobs ---------------------------------------------------------

def ingest_payroll_feed(spark: SparkSession, root: str) -> DataFrame:
    """Observations (series_id, date, value) of each series' newest snapshot."""
    return observations(tables(spark, root))


def payroll_response_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed response: status, series, points and unparseable values."""
    return response_audit(tables(spark, root).payroll_results)


def ingest_labor_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed labour-force records with a readable month, one per record id."""
    return labor_records(tables(spark, root))


def labor_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per labour-force page: landings, success and records delivered."""
    return page_audit(tables(spark, root).labor_pages)


def labor_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Area-months carrying more than one labour-force record."""
    return duplicate_area_months(labor_records(tables(spark, root)))


def clean_series_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The series lookup with one row per real series."""
    return catalog(tables(spark, root))


def series_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Catalog series missing from the payroll feed or empty in it."""
    t = tables(spark, root)
    return coverage_of_catalog(catalog(t), t.payroll_results)


def region_member_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Region members contributing no observations."""
    t = tables(spark, root)
    return coverage_of_members(t.region_members, catalog(t), t.payroll_results)


def payroll_unparsed_points(spark: SparkSession, root: str) -> DataFrame:
    """Per series snapshot: months listed and months dropped for an unreadable value."""
    return unparsed_points_by_series(tables(spark, root).payroll_results)


def labor_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Labour-force records set aside because their month does not read."""
    return quarantined_records(tables(spark, root).labor_pages)
