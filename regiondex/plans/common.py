"""Shared inputs of the table-folder jobs.

Every job reads the raw tables of one folder (``<root>/<name>.parquet``) and
derives what it needs with Spark, so its work grows with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiondex.session import Tables
from regiondex.sources.catalog import clean_catalog
from regiondex.sources.labor import ingest_labor
from regiondex.sources.payroll import ingest_payroll


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def observations(t: Tables) -> DataFrame:
    """Exact monthly observations from the landed payroll responses."""
    return ingest_payroll(t.payroll_results)


def catalog(t: Tables) -> DataFrame:
    """The series catalog, one row per real series."""
    return clean_catalog(t.series_catalog)


def labor_records(t: Tables) -> DataFrame:
    """Typed labour-force records, one per record id."""
    return ingest_labor(t.labor_pages)
