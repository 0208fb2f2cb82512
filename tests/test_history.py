"""Past states of the payroll observations. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regiondex.plans.history import observation_history, observations_at
from regiondex.schemas import PAYROLL_RESULTS
from regiondex.sources.payroll import ingest_payroll
from tests.conftest import data_dir

DAY = [dt.datetime(2026, 6, d) for d in range(1, 9)]
MAY, JUNE = dt.date(2021, 5, 1), dt.date(2021, 6, 1)


def rows(spark, snapshots):
    """Payroll rows of (response_id, fetched_at, series_id, {month name: value})."""
    full = [(i, at, DAY[-1], "REQUEST_SUCCEEDED", None, s,
             None if points is None else [("2021", "M05", name, v) for name, v in points.items()]) for i, at, s, points in snapshots]
    return spark.createDataFrame(full, PAYROLL_RESULTS)


def test_versions_end_with_other_values_and_with_gaps(spark):
    found = observation_history(rows(spark, [
        (1, DAY[0], "S", {"May": "1", "June": "5"}),
        (2, DAY[1], "S", {"May": "1.0"}),
        (2, DAY[1], "S", {"May": "1.0"}),  # landed twice
        (3, DAY[2], "S", {"May": "2", "June": "5"}),
        (4, DAY[3], "S", {"May": "9"}), (5, DAY[3], "S", {"May": "-", "June": "5"}),  # the greater response counts
        (6, DAY[4], "S", {"May": "1", "June": "5"}),
        (7, DAY[5], "S", None), (8, DAY[5], None, {"May": "7"}), (9, DAY[5], "E", {})]))
    n = lambda x: None if x is None else Decimal(x).quantize(Decimal("0.001"))
    assert sorted(map(tuple, found.collect())) == [
        ("S", MAY, 1, n(1000), DAY[0], DAY[2], None), ("S", MAY, 2, n(2000), DAY[2], DAY[3], n(1000)),
        ("S", MAY, 3, n(1000), DAY[4], None, n(-1000)),
        ("S", JUNE, 1, n(5000), DAY[0], DAY[1], None), ("S", JUNE, 2, n(5000), DAY[2], None, n(0))]
    assert observation_history(rows(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_any_past_state_is_restored(spark, folder):
    feed = spark.read.parquet(f"{data_dir(folder)}/payroll_results.parquet")
    history = observation_history(feed).cache()
    times = sorted(r[0] for r in feed.select("fetched_at").distinct().collect())
    for at in [times[0] - dt.timedelta(seconds=1), times[0], *times[len(times) // 5::len(times) // 5], times[-1]]:
        then, now = ingest_payroll(feed.where(F.col("fetched_at") <= F.lit(at))), observations_at(history, at)
        assert then.exceptAll(now).isEmpty() and now.exceptAll(then).isEmpty(), at
    history.unpersist()
