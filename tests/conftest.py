"""Shared fixtures: one local Spark session and DuckDB views of the raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("payroll_results", "labor_pages", "series_catalog", "region_members", "region_counties",
              "change_overrides", "population_wide", "rent_changes", "housing_permits")


def data_dir(name: str) -> str:
    """A folder of raw tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = (SparkSession.builder.master("local[4]").appName("regiondex-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.regiondex.publish.dir", str(tmp_path_factory.mktemp("published")))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
