"""Declared schemas of the raw feeds and the canonical tables.

Feed leaves are read as text and cast explicitly, so a quoted number, a dash
or an empty cell never turns a whole column into nulls at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One payroll data point as the feed delivers it.
PAYROLL_POINT = T.StructType([
    T.StructField("year", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("periodName", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One row per series inside a landed payroll response.
PAYROLL_RESULTS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("data", T.ArrayType(PAYROLL_POINT)),
])

# Labour-force record fields, all text except the source-assigned id.
LABOR_RECORD = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("Area Name", T.StringType()),
    T.StructField("Area Type", T.StringType()),
    T.StructField("Year", T.StringType()),
    T.StructField("Month", T.StringType()),
    T.StructField("Date_Numeric", T.StringType()),
    T.StructField("Seasonally Adjusted(Y/N)", T.StringType()),
    T.StructField("Status", T.StringType()),
    T.StructField("Labor Force", T.StringType()),
    T.StructField("Employment", T.StringType()),
    T.StructField("Unemployment", T.StringType()),
    T.StructField("Unemployment Rate", T.StringType()),
    T.StructField("Benchmark", T.StringType()),
])

# One row per landed page of the labour-force feed.
LABOR_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_offset", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("result", T.StructType([
        T.StructField("total", T.LongType()),
        T.StructField("records", T.ArrayType(LABOR_RECORD)),
    ])),
])

# Job counts are exact decimals: the feed gives thousands with one decimal.
JOBS = T.DecimalType(20, 3)

OBSERVATIONS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", JOBS),
])

LABOR_FORCE = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("area_type", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("seasonally_adjusted", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("labor_force", T.LongType()),
    T.StructField("employment", T.LongType()),
    T.StructField("unemployment", T.LongType()),
    T.StructField("unemployment_rate", T.DoubleType()),
    T.StructField("benchmark", T.StringType()),
])
