"""Published tables: builds of Parquet and CSV files that take effect as a whole.

A build writes its tables to a folder of its own. A release, written last, holds
the manifest of all tables and the build version; releases are numbered, and
readers use the newest complete one. So a build that stops, at whatever point,
changes nothing that readers find. Below the location:

    builds/<build>/parquet/<table>.parquet, builds/<build>/csv/<table>.csv
    releases/<number>/manifest.parquet, manifest.csv, version.json

A folder counts as complete when Spark's file committer has left its
``_SUCCESS`` marker, which it writes last.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Callable, Mapping
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiondex.session import checkpoint_dir
from regiondex.sources.folders import exists, names_in, remove_own

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("parquet", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("columns", T.IntegerType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("generated_utc", T.TimestampType()),
])

LOG = logging.getLogger(__name__)

# Session setting naming the folder that published tables go to.
PUBLISH_DIR_SETTING = "spark.regiondex.publish.dir"


def publish_dir(spark: SparkSession) -> str:
    """Folder for published tables: the session setting, else under the checkpoint folder."""
    configured = spark.conf.get(PUBLISH_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/published"


# Rows of a CSV part file; keeps parts well below the 2 GB that a checksum can read at once.
CSV_FILE_ROWS = 2_000_000


def parquet_path(root: str, name: str) -> str:
    return f"{root}/parquet/{name}.parquet"


def csv_path(root: str, name: str) -> str:
    return f"{root}/csv/{name}.csv"


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path}/_SUCCESS")


def read_published(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   validate: bool = True) -> DataFrame | None:
    """The committed Parquet table at ``path``, or None when absent or unreadable.

    With ``schema``, a table whose columns or types differ counts as unreadable.
    ``validate`` reads every file footer (a metadata-only count) to catch
    damaged files; a writer reading back its own table can skip that.
    """
    if not is_committed(spark, path):
        return None
    try:
        df = spark.read.parquet(path)
        if validate:
            df.count()
    except Exception:
        return None
    if schema is not None and [(f.name, f.dataType) for f in df.schema] != [(f.name, f.dataType) for f in schema]:
        return None
    return df


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)
    return path


# Every value is quoted, quotes are doubled and outer white space stays, so any text survives.
CSV_FORMAT = {"header": True, "escape": '"', "quoteAll": True, "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False, "dateFormat": "yyyy-MM-dd",
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_csv(df: DataFrame, path: str) -> str:
    """Replace the headered CSV at ``path``."""
    df.write.mode("overwrite").options(**CSV_FORMAT).option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that ``write_csv`` wrote, with the given types; empty text reads as null."""
    return (spark.read.schema(schema).options(**CSV_FORMAT).option("multiLine", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").csv(path))


def csv_checksum(spark: SparkSession, path: str) -> str:
    """SHA-256 over the sorted SHA-256s of a CSV output's part files; "" if unreadable.

    Part hashes are computed by the executors from a binary-file scan; only
    the one combined hash returns.
    """
    try:
        parts = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
                 .select(F.sha2("content", 256).alias("h")))
        row = parts.agg(F.sha2(F.concat_ws("", F.array_sort(F.collect_list("h"))), 256).alias("sha")).first()
        return row["sha"] if row and row["sha"] else ""
    except Exception:
        return ""


def load_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame], use_published: bool = True,
                  schema: T.StructType | None = None) -> DataFrame:
    """Read the published table at ``path``, or build it, publish it and read it back.

    The build runs when ``use_published`` is false or the table is absent,
    uncommitted, unreadable or of another schema. The returned rows are always
    a committed table, never a partly written one.
    """
    if use_published:
        existing = read_published(spark, path, schema)
        if existing is not None:
            return existing
    write_parquet(build(), path)
    return spark.read.parquet(path)


def schema_json(df: DataFrame) -> str:
    return json.dumps([{"name": f.name, "type": f.dataType.simpleString()} for f in df.schema])


def current_release(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete release, or None before the first."""
    for number in reversed(names_in(spark, f"{root}/releases")):
        if is_committed(spark, f"{root}/releases/{number}/manifest.parquet"):
            return f"{root}/releases/{number}"
    return None


def read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The manifest that is in effect (one row per table), or None before the first release.

    One that is complete but doesn't read raises an error, so that a build never
    replaces it by one that lacks the earlier tables.
    """
    release = current_release(spark, root)
    if release is None:
        return None
    df = read_published(spark, f"{release}/manifest.parquet", MANIFEST_SCHEMA)
    if df is None:
        raise RuntimeError(f"the manifest of {release} can't be read")
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A published table as the release in effect names it, or None if it has none of that name."""
    manifest = read_manifest(spark, root)
    row = manifest.where(F.col("table") == name).first() if manifest is not None else None
    return spark.read.parquet(row["parquet"]) if row else None


VERSION_SCHEMA = "last_updated_unix long, last_updated_utc string, source string"


def _version_record(spark: SparkSession, root: str) -> dict:
    release = current_release(spark, root)
    if release is None:
        return {}
    try:
        row = spark.read.schema(VERSION_SCHEMA).json(f"{release}/version.json").first()
    except Exception:
        return {}
    return row.asDict() if row else {}


def published_source(spark: SparkSession, root: str) -> str | None:
    """The input folder of the build in effect under ``root``, if recorded."""
    return _version_record(spark, root).get("source")


def read_version(spark: SparkSession, root: str, zone: str = "UTC", label: str | None = None) -> DataFrame:
    """One row: the build time in seconds, and as text in a time zone ("07-04-2026 at 3:05 PM PT").

    ``label`` follows the text; the zone's name is the default. Where no build was
    published, or its version record is missing, damaged or without a time, the
    text is "Unknown" and the seconds are null.
    """
    seconds, text = _version_record(spark, root).get("last_updated_unix"), "Unknown"
    if seconds is not None:
        at = dt.datetime.fromtimestamp(seconds, ZoneInfo(zone))
        text = f"{at:%m-%d-%Y} at {at.hour % 12 or 12}:{at:%M} {'PM' if at.hour >= 12 else 'AM'} {label or zone}"
    return spark.createDataFrame([(seconds, text)], "last_updated_unix long, last_updated string")


class Build:
    """Tables written by one build, in its own folder; no reader finds them before the release."""

    def __init__(self, spark: SparkSession, folder: str, at: dt.datetime):
        self.spark, self.folder, self.at = spark, folder, at.astimezone(dt.timezone.utc)
        self.rows: dict[str, dict] = {}

    def table(self, name: str) -> DataFrame:
        """A table that this build has stored already."""
        if name not in self.rows:
            raise LookupError(f"this build has no table {name}")
        return self.spark.read.parquet(self.rows[name]["parquet"])

    def shared(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """Rows that several tables of this build start from, made once; they go when the build is written."""
        path = f"{self.folder}/shared/{name}.parquet"
        if not is_committed(self.spark, path):
            write_parquet(make(), path)
        return self.spark.read.parquet(path)

    def store(self, name: str, df: DataFrame, description: str | None) -> None:
        """Write a table as Parquet and CSV and note its manifest row."""
        pq, csv = parquet_path(self.folder, name), csv_path(self.folder, name)
        stored = self.spark.read.parquet(write_parquet(df, pq))
        write_csv(stored, csv)
        self.rows[name] = {"table": name, "file": csv, "parquet": pq, "rows": stored.count(),
                           "columns": len(stored.columns), "sha256": csv_checksum(self.spark, csv),
                           "schema_json": schema_json(stored), "description": description, "generated_utc": self.at}


# Builds a table, given the build it belongs to, whose earlier tables it may read.
Builder = Callable[[Build], DataFrame]


class Publisher:
    """Publishes builds to one location, each in one step."""

    def __init__(self, spark: SparkSession, root: str):
        checkpoint_dir(spark)
        self.spark, self.root = spark, root.rstrip("/")
        self.made: list[str] = []

    def write(self, builders: Mapping[str, tuple[Builder, str | None]], at: dt.datetime) -> Build:
        """Build and store the tables, in order, without making them visible.

        A table that can't be built or written is left out and logged. Raises when
        all of them fail.
        """
        folder = f"{self.root}/builds/{at.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.made.append(folder)
        build, failures = Build(self.spark, folder, at), {}
        for name, (make, description) in builders.items():
            try:
                build.store(name, make(build), description)
            except Exception as exc:
                failures[name] = repr(exc)
                LOG.warning("table %s was not published: %r", name, exc)
        remove_own(self.spark, f"{folder}/shared")
        if not build.rows:
            raise RuntimeError(f"no table was published: {failures}")
        return build

    def release(self, build: Build, source: str | None = None) -> DataFrame:
        """Make the build's tables, the manifest and the version visible in one step; returns the manifest.

        Tables that the build lacks keep their earlier manifest rows and files.
        """
        earlier = read_manifest(self.spark, self.root)
        rows = {r["table"]: r.asDict() for r in (earlier.collect() if earlier is not None else [])} | build.rows
        numbers = names_in(self.spark, f"{self.root}/releases")
        path = f"{self.root}/releases/{int(numbers[-1]) + 1 if numbers else 1:010d}"
        version = [(int(build.at.timestamp()), build.at.strftime("%Y-%m-%dT%H:%M:%SZ"), source)]
        self.spark.createDataFrame(version, VERSION_SCHEMA).coalesce(1).write.json(f"{path}/version.json")
        manifest = self.spark.createDataFrame(
            [tuple(rows[name][f.name] for f in MANIFEST_SCHEMA) for name in sorted(rows)], MANIFEST_SCHEMA).coalesce(1)
        write_csv(manifest, f"{path}/manifest.csv")
        manifest.write.parquet(f"{path}/manifest.parquet")  # its marker puts the release in effect
        return self.spark.read.parquet(f"{path}/manifest.parquet")

    def publish(self, builders: Mapping[str, tuple[Builder, str | None]], at: dt.datetime,
                source: str | None = None) -> DataFrame:
        """Write a build and release it; returns the manifest."""
        return self.release(self.write(builders, at), source)

    def unused_builds(self) -> list[str]:
        """Build folders of which the release in effect uses no table: replaced, failed and stopped ones."""
        manifest = read_manifest(self.spark, self.root)
        used = {r["parquet"] for r in manifest.select("parquet").collect()} if manifest is not None else set()
        folders = [f"{self.root}/builds/{name}" for name in names_in(self.spark, f"{self.root}/builds")]
        return [f for f in folders if not any(path.startswith(f"{f}/") for path in used)]

    def remove_unused(self) -> list[str]:
        """Delete the unused builds that this publisher made; returns those of others, which stay.

        Call it when no reader works on a replaced build any more.
        """
        unused = self.unused_builds()
        for folder in set(unused) & set(self.made):
            remove_own(self.spark, folder)
        return [f for f in unused if f not in self.made]


def rows_digest(df: DataFrame) -> tuple:
    """Count and hash sums of the rows: equal for the same rows in any order, repeated rows counted.

    Null and empty text are alike.
    """
    cells = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in df.columns]
    hashes = [F.xxhash64(F.lit(salt), *cells) for salt in (1, 2)]
    # Halves of a hash sum up as plain longs, which hold them for four billion copies of a row.
    halves = [half for h in hashes for half in (F.shiftright(h, 32), F.shiftright(F.shiftleft(h, 32), 32))]
    return tuple(df.agg(F.count("*"), *[F.sum(half) for half in halves]).first())


def _or_none(read: Callable):
    """What ``read`` returns, or None if what it reads is missing or damaged."""
    try:
        return read()
    except Exception as exc:
        LOG.warning("a published file doesn't read: %r", exc)
        return None


CHECK_SCHEMA = ("table string, manifest_rows long, parquet_rows long, csv_rows long, checksum_ok boolean, "
                "schema_ok boolean, content_ok boolean, is_valid boolean")


def verify_tables(spark: SparkSession, root: str) -> DataFrame:
    """Hold every published table against its manifest row; one row per table.

    Counts are null, and flags false, where a file is missing or damaged; the
    other tables are checked all the same. ``content_ok`` means that the CSV output,
    read with the recorded types, has the same rows as the Parquet output in any order.
    Nothing is changed. Empty before the first release.
    """
    manifest = read_manifest(spark, root)
    found = []
    for row in manifest.collect() if manifest is not None else []:
        table = _or_none(lambda: spark.read.parquet(row["parquet"]))
        stored = _or_none(lambda: rows_digest(table)) if table is not None else None
        types = ", ".join(f"`{c['name']}` {c['type']}" for c in json.loads(row["schema_json"]))
        text = _or_none(lambda: rows_digest(read_csv(spark, row["file"], T.StructType.fromDDL(types))))
        flags = (bool(row["sha256"]) and csv_checksum(spark, row["file"]) == row["sha256"],
                 table is not None and schema_json(table) == row["schema_json"],
                 stored is not None and stored == text)
        counts = (row["rows"], stored and stored[0], text and text[0])
        found.append((row["table"], *counts, *flags, all(flags) and len(set(counts)) == 1))
    return spark.createDataFrame(found, CHECK_SCHEMA)


def search_manifest(manifest: DataFrame, pattern: str = "", folder: str | None = None) -> DataFrame:
    """Manifest rows whose file or description matches ``pattern``, ignoring case.

    A null description counts as empty text; an empty pattern matches all.
    With ``folder``, only files directly in that folder are kept.
    """
    rx = f"(?i){pattern}"
    hit = F.col("file").rlike(rx) | F.coalesce(F.col("description"), F.lit("")).rlike(rx)
    out = manifest.where(hit) if pattern else manifest
    if folder is not None:
        directory = F.regexp_extract(F.col("file"), r"^(.*)/[^/]*$", 1)
        out = out.where(directory == F.lit(folder.rstrip("/")))
    return out.select("table", "file", "parquet", "rows", "columns", "description")
