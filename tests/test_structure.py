"""Hand-worked cases of recovery, structure, timeframes, ranking and the scorecard. All rows are made up."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regiondex.operators.ranking import rank_by_metric, rank_in_ranges
from regiondex.operators.series import rebase
from regiondex.plans import regions, scorecard, structure
from regiondex.plans.recovery import milestones
from regiondex.plans.regions import changes_by_timeframe
from tests.conftest import data_dir


def month(number):
    """The number-th month, 0 being February 2020."""
    return dt.date(2020 + (number + 1) // 12, (number + 1) % 12 + 1, 1)


def panel(spark, series, columns="name string"):
    rows = [(*(key if isinstance(key, tuple) else (key,)), month(m), Decimal(v)) for key, values in series.items()
            for m, v in values.items()]
    return spark.createDataFrame(rows, f"{columns}, date date, value decimal(20,3)")


def test_milestones(spark):
    df = panel(spark, {
        "two lows": {-1: 50, 0: 100, 1: 80, 2: 110, 3: 60, 4: 60, 6: 99, 8: 100, 9: 90},
        "no return": {0: 100, 1: 40, 2: 99}, "no fall": {0: 100, 1: 120, 2: 100}, "zero": {0: 0, 1: 5}, "no anchor": {1: 5}})
    found = {r.name: r for r in milestones(rebase(df, "name"), ["name"]).collect()}
    assert found.keys() == {"two lows", "no return", "no fall"}
    r = found["two lows"]
    assert (r.trough_date, r.trough_value, r.recovered_date, r.months_to_recover, r.latest_date) == (month(3), 60, month(8), 8, month(9))
    assert r.trough_pct == pytest.approx(-40) and r.latest_pct == pytest.approx(-10) and r.baseline_value == 100
    r = found["no return"]
    assert (r.trough_date, r.recovered_date, r.months_to_recover) == (month(1), None, None)
    r = found["no fall"]
    assert (r.trough_date, r.recovered_date, r.months_to_recover) == (month(0), month(0), 0)


@pytest.fixture
def jobs(spark):
    nation, total = "United States", "Total Nonfarm"
    return panel(spark, {
        (nation, total): {0: 1000, 5: 1100, 6: 1200}, (nation, "Mining"): {0: 100, 5: 130, 7: 500}, (nation, "Farms"): {0: 0, 5: 10},
        ("Vale", total): {0: 50, 5: 80}, ("Vale", "Mining"): {0: 10, 5: 12, 6: 99, 7: 99}, ("Vale", "Farms"): {0: 5, 5: 6},
        ("Vale", "Arts"): {0: 5, 5: 6}, ("Ash", "Mining"): {5: 3}}, "area string, industry string")


def test_shift_share_effects_add_up(jobs):
    row, = structure.shift_share(jobs).collect()
    assert (row.region, row.industry, row.latest_date, row.net_change) == ("Vale", "Mining", month(5), 2)
    assert (row.national_effect, row.industry_effect, row.local_effect) == pytest.approx((1.0, 2.0, -1.0))


def test_shift_share_adds_up_on_the_feed(spark):
    rows = structure.shift_share_analysis(spark, data_dir("odd"))
    wrong = rows.where(F.abs(F.col("national_effect") + F.col("industry_effect") + F.col("local_effect") - F.col("net_change")) > 1e-3)
    assert rows.count() > 50 and wrong.isEmpty()


def test_specialization(jobs):
    rows = {r.industry: r for r in structure.specialization(jobs).collect()}
    assert rows.keys() == {"Mining", "Farms"}
    mining, farms = rows["Mining"], rows["Farms"]
    assert (mining.latest_date, mining.latest_share) == (month(5), pytest.approx(0.15))
    assert (mining.latest_quotient, mining.base_quotient) == pytest.approx((0.15 / (130 / 1100), 2.0))
    assert farms.base_quotient is None and farms.quotient_change is None
    assert (farms.rank, mining.rank) == (1, 2)


def test_seasonal_factors_match_a_plain_computation(spark):
    pattern = [9, 10, 11, 12, 13, 14, 12, 11, 10, 9, 8, 7]
    series = {"even": {m: 100 * pattern[m % 12] + 3 * m for m in range(48)}, "short": {m: 5 for m in range(20)},
              "gap": {m: 100 * pattern[m % 12] + m for m in range(60) if m != 30}}
    found = {(r.name, r.date): r for r in structure.seasonally_adjusted(panel(spark, series), ["name"]).collect()}
    assert len(found) == sum(map(len, series.values()))
    for name, values in series.items():
        trend = {m: (sum(values[k] for k in range(m - 5, m + 6)) + (values[m - 6] + values[m + 6]) / 2) / 12
                 for m in values if all(k in values for k in range(m - 6, m + 7))}
        raw = [[values[m] / t for m, t in trend.items() if m % 12 == c] for c in range(12)]
        for m, v in values.items():
            r = found[name, month(m)]
            if all(raw):
                factor = statistics.median(raw[m % 12]) / (sum(map(statistics.median, raw)) / 12)
                assert (r.seasonal_factor, r.adjusted_value) == pytest.approx((factor, v / factor))
            else:
                assert r.seasonal_factor is None and r.adjusted_value is None
    assert found["even", month(5)].seasonal_factor and found["short", month(5)].seasonal_factor is None


def test_timeframes_hold_their_own_months(spark):
    df = panel(spark, {"N": {m: m for m in range(-3, 50)}})
    found = changes_by_timeframe(df, ["name"]).groupBy("timeframe").agg(F.min("date"), F.max("date"), F.count("*")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {
        **{f"{n} Months": (month(50 - n), month(49), n) for n in (6, 12, 18, 24, 36)}, "Since COVID-19": (month(0), month(49), 50)}


def test_twelve_month_timeframe_equals_the_yearly_changes(spark):
    root = data_dir("odd")
    rows = regions.job_change_timeframes(spark, root).where("timeframe = '12 Months'")
    for method, job in (("members", regions.monthly_job_change), ("total", regions.adjusted_job_change)):
        own = rows.where(F.col("method") == method).select("region", "date", "monthly_change")
        expected = job(spark, root).select("region", "date", "monthly_change")
        assert own.exceptAll(expected).isEmpty() and expected.exceptAll(own).isEmpty()


@pytest.mark.parametrize("descending", [False, True])
def test_ranges_rank_as_one_sort(spark, descending):
    # Most rows tie, so equal values lie on both sides of range borders.
    df = spark.createDataFrame([(k, 0 if k % 3 else k) for k in range(500)], "k long, v long").repartition(7)
    ranked = rank_in_ranges(df, "v", ["k"], descending)
    assert ranked.columns == ["k", "v", "rank"]
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, rank_by_metric(df, "v", ["k"], descending).collect()))
    assert rank_in_ranges(df.limit(0), "v", ["k"]).count() == 0
