"""The payroll stream with failed responses, other bucket counts, and regional totals. Rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from regiondex.plans.regions import totals_with_expected
from regiondex.schemas import PAYROLL_RESULTS
from regiondex.sources.payroll import ingest_payroll
from regiondex.streaming.upserts import PayrollUpsert, RegionalTotalsUpsert, _mark, upsert_payroll, upsert_totals
from tests.conftest import data_dir

T0 = dt.datetime(2026, 6, 1)
MEMBERS = [("North", "A"), ("North", "B"), ("North", "A"), ("South", "B"), ("South", "C"), ("Empty", "Z")]


def landed(spark, snapshots):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(days=day), T0, "REQUEST_SUCCEEDED" if s else "REQUEST_NOT_PROCESSED", None, s,
          None if points is None else [("2021", "M01", m, v) for m, v in points.items()])
         for i, day, s, points in snapshots], PAYROLL_RESULTS)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_stream_starts_with_failed_responses(spark, tmp_path):
    folders = [str(tmp_path / name) for name in ("landing", "out", "checkpoint")]
    failed, good = landed(spark, [(1, 0, None, None)]), landed(spark, [(2, 0, "A", {"May": "1"})])
    for batch, expected in ((failed, 0), (failed, 0), (good, 1), (failed, 1)):
        batch.write.mode("append").parquet(folders[0])
        assert upsert_payroll(spark, *folders).count() == expected
    with pytest.raises(Exception, match="16 buckets, not 4"):
        good.write.mode("append").parquet(folders[0])
        upsert_payroll(spark, *folders, buckets=4)


def test_totals_follow_every_batch(spark, tmp_path):
    rng = random.Random(3)
    members = spark.createDataFrame(MEMBERS, "region string, series_id string")
    sink, landed_so_far = RegionalTotalsUpsert(str(tmp_path), members, buckets=3), []
    batches = [[(0, 0, None, None)], [(1, 5, "A", {"May": "1", "June": "2"}), (2, 5, "B", {"June": "4"})],
               [(3, 2, "A", {"April": "7"})], [(4, 6, "A", {"June": "3"})], [(5, 7, "B", {}), (1, 5, "A", {"May": "1", "June": "2"})],
               [(6, 8, "C", {"May": "-"}), (7, 8, "A", {})]]
    batches += [[(10 + 3 * k + j, rng.randrange(20), s, {m: str(rng.randrange(9)) for m in rng.sample(["May", "June", "July"], 2)})
                 for j, s in enumerate("ABC")] for k in range(3)]
    for number, batch in enumerate(batches):
        if number == 7:  # cut off once before: the table is rebuilt from the log
            _mark(spark, sink._marker("started", number))
        landed_so_far += batch
        sink(landed(spark, batch), number)
        sink(landed(spark, batch), number)  # replayed
        assert rows(sink.totals(spark)) == rows(totals_with_expected(ingest_payroll(landed(spark, landed_so_far)), members)), number


def test_totals_of_the_feed_match_one_computation(spark, tmp_path):
    feed = spark.read.parquet(f"{data_dir('odd')}/payroll_results.parquet")
    members = spark.read.parquet(f"{data_dir('odd')}/region_members.parquet")
    folders = [str(tmp_path / name) for name in ("landing", "out", "checkpoint")]
    feed.repartitionByRange(4, "landed_at").write.parquet(folders[0])
    found = upsert_totals(spark, folders[0], members, *folders[1:], max_files_per_trigger=2, buckets=4)
    assert rows(found) == rows(totals_with_expected(ingest_payroll(feed), members))


def test_snapshots_are_kept_as_numbers(spark, tmp_path):
    sink = PayrollUpsert(str(tmp_path), buckets=2)
    sink(landed(spark, [(1, 5, "A", {"May": "1.5", "June": "-"}), (2, 6, "B", {})]), 0)
    assert "data" not in spark.read.parquet(sink.log_path).columns
    kept = spark.read.parquet(sink.snapshots_path).collect()
    assert {r.series_id: r.months.thousands for r in kept} == {"A": [Decimal("1.5"), None], "B": []}
    # A log of landed points, as earlier versions wrote it, counts when the table is rebuilt.
    earlier = landed(spark, [(3, 7, "C", {"May": "4"})]).selectExpr("series_id", "fetched_at", "response_id", "data", "0 bucket")
    earlier.write.parquet(f"{sink.log_path}/batch_id=1")
    _mark(spark, sink._marker("started", 2))
    sink(landed(spark, [(4, 8, "B", {"May": "2"})]), 2)
    found = spark.read.parquet(sink.table_path).select("series_id", "value")
    assert rows(found) == [("A", 1500), ("B", 2000), ("C", 4000)]
