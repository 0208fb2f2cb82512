"""Incremental upserts of the feeds with Structured Streaming.

Landed feed files are read as a file stream; each micro-batch is merged into
a published table from ``foreachBatch``. The stream's checkpoint records which
files each batch held, so after a stop or a crash the unfinished batch is
replayed with the same id and the same files, and finished ones are not.

Payroll observations. A new snapshot of a series replaces all its months, so
the table is bucketed by a hash of series_id and a batch rewrites only the
buckets its winning snapshots fall in (dynamic partition overwrite); the
rest of the table is not touched. Snapshots are kept as one row per series with
its months as numbers; only these short rows are shuffled and merged, and the
observations are written from them. Each batch first writes its snapshots to a
log partition of its own, then marks itself started, merges, and marks itself
committed. A batch found started but not committed was cut off mid-write, so
the table is rebuilt from the log (the merge rule, newest version per series,
does not depend on order, so the log alone defines the table).

Labour-force records. A record id is stored once and never replaced, so each
batch appends only records not stored by earlier batches, into a partition of
its own (``batch_id=N``); a replay overwrites exactly that partition.

Arrival order, batch boundaries, repeats and restarts therefore do not change
the final tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from regiondex.functions.columns import as_jobs
from regiondex.schemas import LABOR_PAGES, PAYROLL_RESULTS
from regiondex.sources.catalog import distinct_members
from regiondex.sources.folders import names_in, remove_own
from regiondex.sources.labor import RECORD_COLUMNS, one_per_record, page_records, typed_records
from regiondex.sources.payroll import exact_values, explode_months, read_months, usable_rows
from regiondex.sources.publish import is_committed

# Buckets of the payroll table: a batch rewrites only the buckets it touches.
# More buckets make each rewrite smaller; size them so a bucket holds a few
# hundred megabytes at the expected table size.
DEFAULT_BUCKETS = 16

_TABLE = "series_id string, date date, value decimal(20,3), fetched_at timestamp, response_id bigint, bucket int"
_SNAPSHOTS = ("series_id string, fetched_at timestamp, response_id bigint, "
              "months struct<date: array<date>, thousands: array<decimal(20,6)>>, bucket int")
# Logs of earlier versions hold the landed points, ``data``, instead of the months.
_LOG = f"{_SNAPSHOTS}, data {PAYROLL_RESULTS['data'].dataType.simpleString()}, batch_id int"
# Labour-force records that one task sorts to find copies.
TASK_RECORDS = 200_000

_TOTALS = "region string, date date, value decimal(20,3), n_members int"


def _version():
    return F.struct("fetched_at", "response_id")


def _write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace only the partitions of ``column`` present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def _read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A partitioned table written by earlier batches, or None before the first.

    Dynamic partition overwrites leave no marker at the table root; batch
    markers, not the files, say whether a batch finished.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _mark(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([(1,)], "done int").coalesce(1).write.mode("overwrite").parquet(path)


def _observations(snapshots: DataFrame) -> DataFrame:
    return exact_values(explode_months(snapshots), keep=("fetched_at", "response_id", "bucket"))


def _has_observations() -> F.Column:
    return F.exists("months.thousands", lambda v: v.isNotNull())


class PayrollUpsert:
    """Keeps an observations table current from landed payroll responses.

    Under ``out``: ``observations`` (series_id, date, value, fetched_at,
    response_id, bucket), ``series_snapshots`` (the applied snapshot of every
    series, including empty ones), ``snapshot_log`` (the snapshots of each batch)
    and batch markers.
    """

    def __init__(self, out: str, buckets: int = DEFAULT_BUCKETS):
        self.out = out
        self.buckets = buckets
        self.table_path = f"{out}/observations"
        self.snapshots_path = f"{out}/series_snapshots"
        self.log_path = f"{out}/snapshot_log"

    def _check_buckets(self, spark: SparkSession) -> None:
        """Keep the bucket count with the table; another one would leave old rows in place."""
        path = f"{self.out}/_buckets"
        if not is_committed(spark, path):
            spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path).first()["buckets"]
        if stored != self.buckets:
            raise ValueError(f"{self.out} has {stored} buckets, not {self.buckets}")

    def _marker(self, kind: str, batch_id: int) -> str:
        return f"{self.out}/_batches/{kind}/batch_id={batch_id}"

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("series_id"), F.lit(self.buckets)).cast("int")

    @staticmethod
    def _newest(snapshots: DataFrame) -> DataFrame:
        """The newest snapshot of each series. Up to 16 tasks share a bucket, so that none has to hold a whole one."""
        dealt = snapshots.withColumn("_share", F.pmod(F.hash("series_id"), F.lit(16))).repartition("bucket", "_share")
        return (dealt.groupBy("bucket", "_share", "series_id")
                .agg(F.max_by("months", _version()).alias("months"), F.max(_version()).alias("_v"))
                .select("series_id", "_v.fetched_at", "_v.response_id", "months", "bucket"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, self._marker("committed", batch_id)):
            return
        self._check_buckets(spark)
        logged = f"{self.log_path}/batch_id={batch_id}"
        snaps = read_months(usable_rows(batch)).select("series_id", "fetched_at", "response_id", "months", self._bucket().alias("bucket"))
        snaps.write.mode("overwrite").parquet(logged)
        interrupted = is_committed(spark, self._marker("started", batch_id))
        stored = _read_table(spark, self.snapshots_path)
        _mark(spark, self._marker("started", batch_id))
        if interrupted or (batch_id > 0 and stored is None):
            self._rebuild(spark, batch_id)
            self.rebuilt(spark, batch_id)
        else:
            self._merge(spark, spark.read.schema(_SNAPSHOTS).parquet(logged), stored, batch_id)
        _mark(spark, self._marker("committed", batch_id))

    def changing(self, spark: SparkSession, batch_id: int, old: DataFrame, new: DataFrame) -> None:
        """Called before the snapshots ``old`` of some buckets give way to ``new``."""

    def rebuilt(self, spark: SparkSession, batch_id: int) -> None:
        """Called after the whole table was written anew from the log."""

    def _merged(self, spark: SparkSession, snapshots: DataFrame, batch_id: int) -> tuple[str, DataFrame]:
        """The newest of ``snapshots``, stored aside, as the tables they come from are about to be replaced."""
        path = f"{self.out}/merging/{batch_id}-{uuid.uuid4().hex[:8]}"
        self._newest(snapshots).write.parquet(path)
        return path, spark.read.schema(_SNAPSHOTS).parquet(path)

    def _rebuild(self, spark: SparkSession, batch_id: int) -> None:
        """Rewrite the table and the snapshots from every logged snapshot."""
        # Batches of failed responses alone log nothing, so the schema is given.
        logged = spark.read.schema(_LOG).parquet(self.log_path).drop("batch_id", "bucket")
        read = logged.where(F.col("months").isNotNull()).drop("data").unionByName(
            read_months(logged.where(F.col("data").isNotNull()).drop("months")))
        path, merged = self._merged(spark, read.withColumn("bucket", self._bucket()), batch_id)
        _observations(merged).write.mode("overwrite").partitionBy("bucket").parquet(self.table_path)
        merged.write.mode("overwrite").partitionBy("bucket").parquet(self.snapshots_path)
        remove_own(spark, path)

    def _merge(self, spark: SparkSession, snaps: DataFrame, stored: DataFrame | None, batch_id: int) -> None:
        stored = stored if stored is not None else spark.createDataFrame([], _SNAPSHOTS)
        # Only the buckets holding a newer snapshot are read and rewritten; the list
        # has at most one entry per bucket.
        applied = stored.select("series_id", _version().alias("_applied"))
        newer = (snaps.drop("months").join(applied, "series_id", "left")
                 .where(F.col("_applied").isNull() | (_version() > F.col("_applied"))))
        touched = [r["bucket"] for r in newer.select("bucket").distinct().collect()]
        if not touched:
            return
        old = stored.where(F.col("bucket").isin(touched)).select(*snaps.columns)
        path, merged = self._merged(spark, old.unionByName(snaps.where(F.col("bucket").isin(touched))), batch_id)
        self.changing(spark, batch_id, old, merged)
        _write_partitions(_observations(merged), self.table_path, "bucket")
        _write_partitions(merged, self.snapshots_path, "bucket")
        # A bucket whose series all became empty has no rows to overwrite it
        # with, so its folder is replaced by an empty one.
        filled = {r["bucket"] for r in merged.where(_has_observations()).select("bucket").distinct().collect()}
        for bucket in sorted(set(touched) - filled):
            (spark.createDataFrame([], _TABLE).drop("bucket")
             .write.mode("overwrite").parquet(f"{self.table_path}/bucket={bucket}"))
        remove_own(spark, path)


class RegionalTotalsUpsert(PayrollUpsert):
    """Keeps every region's monthly total current as payroll responses land.

    A batch changes the totals by the difference between the members' observations in
    the buckets that it rewrites, before and after, so the other buckets aren't read.
    Under ``out``, besides the observations: ``totals/<batch>``, each the whole table
    after a batch; the newest complete one counts. It is written before the
    observations change. So a batch that was cut off either finds both unchanged,
    or its observations are rebuilt from the log and the totals summed from them.
    """

    def __init__(self, out: str, members: DataFrame, buckets: int = DEFAULT_BUCKETS):
        super().__init__(out, buckets)
        self.members = distinct_members(members)
        self.made: list[str] = []

    def _stored(self, spark: SparkSession, before: float = float("inf")) -> DataFrame:
        """(region, date, value, n_members) of the newest table; a null date holds the members with observations."""
        path = f"{self.out}/totals"
        for number in reversed(names_in(spark, path)):
            if int(number) < before and is_committed(spark, f"{path}/{number}"):
                return spark.read.parquet(f"{path}/{number}")
        return spark.createDataFrame([], _TOTALS)

    def _write(self, spark: SparkSession, batch_id: int, changes: DataFrame) -> None:
        """``changes``: region, date, value and n_members, signed where they are differences."""
        totals = (changes.groupBy("region", "date")
                  .agg(as_jobs(F.sum("value")).alias("value"), F.sum("n_members").cast("int").alias("n_members"))
                  .where(F.col("n_members") > 0))
        path = f"{self.out}/totals/{batch_id:010d}"
        totals.write.mode("overwrite").parquet(path)
        for replaced in self.made:
            remove_own(spark, replaced)
        self.made = [path]

    def _signed(self, snapshots: DataFrame, sign: int) -> DataFrame:
        """The members' observations by region, and a row without a date for each member that has any."""
        listed = snapshots.where(_has_observations()).join(self.members, "series_id").select("region", "months")
        rows = exact_values(explode_months(listed.withColumn("series_id", F.lit(None))), keep=("region",))
        members = listed.select("region", F.lit(None).cast("date").alias("date"), as_jobs(F.lit(0)).alias("value"))
        return (rows.select("region", "date", as_jobs(F.col("value") * sign).alias("value")).unionByName(members)
                .withColumn("n_members", F.lit(sign)))

    def changing(self, spark: SparkSession, batch_id: int, old: DataFrame, new: DataFrame) -> None:
        changes = self._signed(old, -1).unionByName(self._signed(new, 1))
        self._write(spark, batch_id, changes.unionByName(self._stored(spark, before=batch_id)))

    def rebuilt(self, spark: SparkSession, batch_id: int) -> None:
        self._write(spark, batch_id, self._signed(spark.read.schema(_SNAPSHOTS).parquet(self.snapshots_path), 1))

    def totals(self, spark: SparkSession) -> DataFrame:
        """(region, date, value, n_members, n_expected) after the last batch."""
        stored = self._stored(spark)
        expected = stored.where(F.col("date").isNull()).select("region", F.col("n_members").alias("n_expected"))
        return (stored.where(F.col("date").isNotNull()).join(expected, "region")
                .select("region", "date", "value", "n_members", "n_expected"))


class LaborUpsert:
    """Keeps the labour-force table current from landed pages, merging on record_id.

    Under ``out``: ``labor_force`` partitioned by the batch that first stored
    each record, and ``labor_quarantine`` (records whose month does not read),
    also per batch.
    """

    def __init__(self, out: str):
        self.table_path = f"{out}/labor_force"
        self.quarantine_path = f"{out}/labor_quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = page_records(batch)
        # Dealt out before copies are sought, so that no task sorts all records of the pages it reads.
        tasks = 1 + records.count() // TASK_RECORDS
        dealt = typed_records(records, keep_date_text=True).repartition(tasks, "record_id")
        typed = one_per_record(dealt).checkpoint(eager=True)
        bad = typed.where(F.col("date").isNull()).drop("date").withColumn("batch_id", F.lit(batch_id))
        good = typed.where(F.col("date").isNotNull()).select(*RECORD_COLUMNS)
        stored = _read_table(spark, self.table_path)
        if stored is not None:
            earlier = stored.where(F.col("batch_id") < batch_id).select("record_id").repartition(tasks, "record_id")
            good = good.join(earlier, "record_id", "left_anti")
        _write_partitions(good.withColumn("batch_id", F.lit(batch_id)), self.table_path, "batch_id")
        _write_partitions(bad, self.quarantine_path, "batch_id")


def run_upsert(spark: SparkSession, source_path: str, schema, sink, checkpoint_location: str,
               max_files_per_trigger: int | None = None, available_now: bool = True) -> None:
    """Process the landed files under ``source_path`` not yet processed, then stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_path).writeStream
              .foreachBatch(sink)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(once=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_payroll(spark: SparkSession, landing_path: str, out: str, checkpoint_location: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge landed payroll responses into ``out/observations``; returns the table."""
    sink = PayrollUpsert(out, buckets)
    run_upsert(spark, landing_path, PAYROLL_RESULTS, sink, checkpoint_location,
               max_files_per_trigger, available_now)
    table = _read_table(spark, sink.table_path)
    return (spark.createDataFrame([], _TABLE) if table is None else table).drop("bucket")


def upsert_totals(spark: SparkSession, landing_path: str, members: DataFrame, out: str, checkpoint_location: str,
                  max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge landed payroll responses into the totals of the regions in ``members``; returns the totals.

    The membership must not change between calls for the same ``out``.
    """
    sink = RegionalTotalsUpsert(out, members, buckets)
    run_upsert(spark, landing_path, PAYROLL_RESULTS, sink, checkpoint_location, max_files_per_trigger)
    return sink.totals(spark)


def upsert_labor(spark: SparkSession, landing_path: str, out: str, checkpoint_location: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Merge landed labour-force pages into ``out/labor_force``; returns the table."""
    sink = LaborUpsert(out)
    run_upsert(spark, landing_path, LABOR_PAGES, sink, checkpoint_location,
               max_files_per_trigger, available_now)
    table = _read_table(spark, sink.table_path)
    if table is None:
        table = one_per_record(typed_records(page_records(spark.createDataFrame([], LABOR_PAGES))))
    return table.select(*RECORD_COLUMNS)
