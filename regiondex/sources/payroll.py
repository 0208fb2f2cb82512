"""Payroll feed: landed responses to exact monthly observations.

Each landed row holds one series of one response with its points as a nested
array. A series may be fetched several times; its newest fetch (greatest
``fetched_at``, then ``response_id``) is its snapshot and alone defines it.

Scale notes. Points are read into dates and numbers, one per month, within the
landed row, which makes it a fraction of its text. The snapshot is then chosen
with ``max_by`` in a grouped aggregate, so every map task keeps at most one
row per series before the shuffle; a series that rides in every response,
however hot, shuffles one row per task. Months are exploded after that choice
and need no further grouping, so ingestion costs one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiondex.constants import ANNUAL_PERIOD, MONTH_NAMES
from regiondex.functions.columns import parse_thousands_text, thousands_to_units
from regiondex.schemas import PAYROLL_POINT

# One landed response document of the payroll feed, leaves as text.
RESPONSE_DOCUMENT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("Results", T.StructType([
        T.StructField("series", T.ArrayType(T.StructType([
            T.StructField("seriesID", T.StringType()),
            T.StructField("data", T.ArrayType(PAYROLL_POINT)),
        ]))),
    ])),
])


def _version():
    return F.struct("fetched_at", "response_id")


def response_rows(documents: DataFrame) -> DataFrame:
    """Landed response documents to one row per series and response.

    ``documents`` holds response_id, fetched_at, landed_at and ``doc`` (a
    RESPONSE_DOCUMENT struct). A response without ``Results.series`` gives one
    row with null series and data (a failed response); an empty series keeps
    its empty list.
    """
    series = F.col("doc.Results.series")
    return (documents
            .select("response_id", "fetched_at", "landed_at", F.col("doc.status").alias("status"),
                    F.col("doc.message").alias("message"),
                    F.explode_outer(series).alias("s"))
            .select("response_id", "fetched_at", "landed_at", "status", "message",
                    F.col("s.seriesID").alias("series_id"), F.col("s.data").alias("data")))


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON response files (one document per file) as payroll rows.

    The response id is a hash of the file path and the fetch time is the
    file's modification time, both from the reader's file metadata.
    """
    docs = (spark.read.schema(RESPONSE_DOCUMENT).option("multiLine", True).json(path)
            .select(F.struct(*[F.col(f.name) for f in RESPONSE_DOCUMENT]).alias("doc"),
                    F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
                    F.col("_metadata.file_modification_time").alias("fetched_at"),
                    F.col("_metadata.file_modification_time").alias("landed_at")))
    return response_rows(docs)


def usable_rows(results: DataFrame) -> DataFrame:
    """Rows that carry a series: non-null data and series_id."""
    return results.where(F.col("data").isNotNull() & F.col("series_id").isNotNull())


def latest_snapshots(results: DataFrame) -> DataFrame:
    """One row per series: its newest fetched data array and that fetch's version.

    Columns: series_id, fetched_at, response_id, data.
    """
    return newest(usable_rows(results), "data")


def newest(rows: DataFrame, content: str) -> DataFrame:
    """(series_id, fetched_at, response_id, content) of each series' newest fetch."""
    snap = rows.groupBy("series_id").agg(F.max_by(content, _version()).alias(content), F.max(_version()).alias("v"))
    return snap.select("series_id", "v.fetched_at", "v.response_id", content)


def point_date(point) -> F.Column:
    """First day of the point's month, null for annual averages or unreadable names."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), point["periodName"])
    year = point["year"].try_cast("int")
    ok = (F.coalesce(point["period"] != ANNUAL_PERIOD, F.lit(True))
          & (month > 0) & year.between(1, 9999))
    return F.when(ok, F.make_date(year, month.cast("int"), F.lit(1)))


def read_months(rows: DataFrame) -> DataFrame:
    """Replace ``data`` by ``months``: the dates of its points and their thousands, as two arrays.

    Of several points of one month the first listed wins. Skips annual averages and
    points whose year or month name does not read; thousands are null where the value
    does not parse.
    """
    # Each text is read once per point; dates are made of the points that stay.
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    points = F.transform("data", lambda p, i: F.struct(
        F.when(F.coalesce(p["period"] != ANNUAL_PERIOD, F.lit(True)), p["year"].try_cast("int")).alias("year"),
        F.array_position(names, p["periodName"]).cast("int").alias("month"),
        i.alias("pos"), parse_thousands_text(p["value"]).alias("thousands")))
    dated = F.filter(points, lambda p: (p["month"] > 0) & p["year"].between(1, 9999))
    listed = rows.withColumn("_listed", F.sort_array(dated)).drop("data")

    def is_first(p, i):
        before = F.get("_listed", i - 1)
        return (i == 0) | (before["month"] != p["month"]) | (before["year"] != p["year"])

    dates = F.transform("_listed", lambda p: F.make_date(p["year"], p["month"], F.lit(1)))
    return (listed.withColumn("_listed", F.filter("_listed", is_first))
            .withColumn("months", F.struct(dates.alias("date"), F.col("_listed.thousands").alias("thousands")))
            .drop("_listed"))


def explode_months(snapshots: DataFrame) -> DataFrame:
    """One row per month of each snapshot: ``months`` gives way to date and thousands."""
    rest = [c for c in snapshots.columns if c != "months"]
    return snapshots.select(*rest, F.inline(F.arrays_zip("months.date", "months.thousands")).alias("date", "thousands"))


def snapshot_points(results: DataFrame) -> DataFrame:
    """(series_id, date, thousands) of each series' newest snapshot; thousands null where unparseable."""
    return explode_months(newest(read_months(usable_rows(results)), "months").select("series_id", "months"))


def exact_values(points: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(series_id, date, value, keep) of the points that parse, in exact units."""
    return (points.where(F.col("thousands").isNotNull())
            .select("series_id", "date", thousands_to_units(F.col("thousands")).alias("value"), *keep))


def ingest_payroll(results: DataFrame) -> DataFrame:
    """Landed payroll rows to observations (series_id, date, value), unique on key.

    value is the point's text without commas and surrounding white space, read
    as thousands and scaled to exact units; points that do not parse (such as
    "-") are dropped.
    """
    return exact_values(snapshot_points(results))


def ingest_by_area(results: DataFrame, series: DataFrame) -> DataFrame:
    """(area, industry, date, value) of the series in ``series``, each area within one partition.

    ``series`` has one row per series_id. Series are brought together by area before
    their months are exploded, so sums and windows per area move no rows again.
    """
    parts = int(results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    snapshots = newest(read_months(usable_rows(results)), "months").select("series_id", "months")
    labelled = snapshots.join(series.select("series_id", "area", "industry").hint("shuffle_hash"), "series_id")
    return (exact_values(explode_months(labelled.repartition(parts, "area")), keep=("area", "industry"))
            .select("area", "industry", "date", "value"))


def labelled_snapshots(results: DataFrame, series: DataFrame) -> DataFrame:
    """(series_id, months, area, area_type, industry) of each series' newest snapshot; nulls where it isn't in ``series``.

    ``series`` has one row per series_id.
    """
    snapshots = newest(read_months(usable_rows(results)), "months").select("series_id", "months")
    return snapshots.join(series.select("series_id", "area", "area_type", "industry"), "series_id", "left")


def observations_by_area(snapshots: DataFrame) -> DataFrame:
    """(area, industry, date, value) of labelled snapshots, each area within one partition."""
    return exact_values(explode_months(snapshots.repartition("area")), keep=("area", "industry")).drop("series_id")


def series_arrivals(results: DataFrame) -> DataFrame:
    """(series_id, observed) of every series that arrived with data, in one pass.

    ``observed`` tells whether its newest snapshot has any usable observation.
    """
    points = latest_snapshots(results).select("series_id", F.posexplode_outer("data").alias("pos", "p"))
    first = (points.groupBy("series_id", point_date(F.col("p")).alias("date"))
             .agg(F.min_by(parse_thousands_text(F.col("p.value")), "pos").alias("thousands")))
    usable = F.col("date").isNotNull() & F.col("thousands").isNotNull()
    return first.groupBy("series_id").agg(F.bool_or(usable).alias("observed"))


def unparsed_points_by_series(results: DataFrame) -> DataFrame:
    """Per snapshot series: months kept and months dropped for an unparseable value.

    Columns: series_id, n_points, n_unparsed.
    """
    points = snapshot_points(results)
    return (points.groupBy("series_id")
            .agg(F.count("*").alias("n_points"),
                 F.count_if(F.col("thousands").isNull()).alias("n_unparsed")))


def response_audit(results: DataFrame) -> DataFrame:
    """Per landed response: status, series and point counts, unparsed values.

    Rows repeated with the same response_id and series_id count once.
    Columns: response_id, fetched_at, status, failed, n_series, n_empty_series,
    n_points, n_unparsed.
    """
    points = F.filter("data", lambda p: F.coalesce(p["period"] != ANNUAL_PERIOD, F.lit(True)))
    unparsed = F.filter(points, lambda p: parse_thousands_text(p["value"]).isNull())
    has_series = F.col("series_id").isNotNull() & F.col("data").isNotNull()
    # The arrays are counted where they lie; only numbers are shuffled. Repeated
    # deliveries of one response and series are copies, so the greatest stands for all.
    counted = results.select(
        "response_id", "series_id", "fetched_at", "status",
        F.col("data").isNotNull().alias("has_data"), has_series.alias("has_series"),
        F.when(has_series, F.size("data") == 0).alias("is_empty"),
        F.when(has_series, F.size(points)).alias("n_points"),
        F.when(has_series, F.size(unparsed)).alias("n_unparsed"))
    per_series = counted.groupBy("response_id", "series_id").agg(
        *[F.max(c).alias(c) for c in counted.columns if c not in ("response_id", "series_id")])
    return (per_series.groupBy("response_id")
            .agg(F.max("fetched_at").alias("fetched_at"),
                 F.max("status").alias("status"),
                 (~F.bool_or("has_data")).alias("failed"),
                 F.count_if("has_series").alias("n_series"),
                 F.count_if("is_empty").alias("n_empty_series"),
                 F.coalesce(F.sum("n_points"), F.lit(0)).cast("bigint").alias("n_points"),
                 F.coalesce(F.sum("n_unparsed"), F.lit(0)).cast("bigint").alias("n_unparsed")))
