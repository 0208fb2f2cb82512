"""Edge cases of the operators on small rows built by the tests.

All series ids, regions, counties and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from regiondex.functions.columns import compact_label, signed_integer, signed_percent, grouped_integer, month_label
from regiondex.operators.periods import derive_category, expand_timeframes, nearest_period, compare_periods
from regiondex.operators.regions import sum_series_complete, sum_series_outer
from regiondex.operators.series import (apply_overrides, baseline_with_fallback, dedupe_first,
                                        extremes_with_dates, rebase, rebase_with_fallback)
from regiondex.plans.regions import member_change_sums, total_changes
from regiondex.schemas import OBSERVATIONS, PAYROLL_RESULTS
from regiondex.sources.payroll import ingest_payroll, response_audit

D = dt.date
T0 = dt.datetime(2026, 6, 1, 12, 0)


def point(year, month_name, value, period=None):
    return {"year": year, "period": period or "M01", "periodName": month_name, "value": value}


def payroll(spark, rows):
    """rows: (response_id, fetched_at, series_id, data)."""
    full = [(rid, at, at, "REQUEST_SUCCEEDED", None, sid, data) for rid, at, sid, data in rows]
    return spark.createDataFrame(full, PAYROLL_RESULTS)


def obs(spark, rows):
    return spark.createDataFrame([(s, d, Decimal(str(v)) if v is not None else None) for s, d, v in rows],
                                 OBSERVATIONS)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_scales_exactly_and_drops_unparseable(spark):
    data = [point("2020", "Annual", "1,100.0", "M13"), point("2020", "March", "-", "M03"),
            point("2020", "February", "1,200.5", "M02"), point("2020", "January", " 128.2 ", "M01")]
    out = ingest_payroll(payroll(spark, [(1, T0, "A1", data), (1, T0, "A2", [])]))
    assert collect(out, "series_id", "date", "value") == [
        ("A1", D(2020, 1, 1), Decimal("128200.000")), ("A1", D(2020, 2, 1), Decimal("1200500.000"))]


def test_newest_snapshot_alone_defines_a_series(spark):
    old = [point("2020", "January", "10"), point("2020", "February", "11")]
    new = [point("2020", "February", "12")]
    rows = [(1, T0, "S", old), (2, T0 + dt.timedelta(days=1), "S", new),
            (2, T0 + dt.timedelta(days=1), "S", new),  # a retried delivery of the same rows
            (3, T0 + dt.timedelta(days=2), None, None)]
    out = ingest_payroll(payroll(spark, rows))
    assert collect(out, "series_id", "date", "value") == [("S", D(2020, 2, 1), Decimal("12000.000"))]


def test_equal_fetch_time_goes_to_greater_response(spark):
    rows = [(5, T0, "S", [point("2020", "May", "1")]), (9, T0, "S", [point("2020", "May", "2")])]
    assert collect(ingest_payroll(payroll(spark, rows)), "value") == [(Decimal("2000.000"),)]


def test_first_listed_point_of_a_month_counts_even_when_unparseable(spark):
    data = [point("2021", "May", "-"), point("2021", "May", "7"), point("2021", "April", "5"),
            point("2021", "April", "6"), point("x", "April", "9"), point("2021", "Apr", "9")]
    out = ingest_payroll(payroll(spark, [(1, T0, "S", data)]))
    assert collect(out, "date", "value") == [(D(2021, 4, 1), Decimal("5000.000"))]


def test_newer_empty_snapshot_removes_a_series(spark):
    rows = [(1, T0, "S", [point("2020", "May", "1")]), (2, T0 + dt.timedelta(hours=1), "S", [])]
    assert ingest_payroll(payroll(spark, rows)).count() == 0


def test_response_audit_counts(spark):
    rows = [(1, T0, "A", [point("2020", "May", "1"), point("2020", "Annual", "1", "M13"), point("2020", "June", "-")]),
            (1, T0, "A", [point("2020", "May", "1"), point("2020", "Annual", "1", "M13"), point("2020", "June", "-")]),
            (1, T0, "B", []), (2, T0, None, None)]
    out = {r["response_id"]: r.asDict() for r in response_audit(payroll(spark, rows)).collect()}
    assert (out[1]["n_series"], out[1]["n_empty_series"], out[1]["n_points"], out[1]["n_unparsed"]) == (2, 1, 2, 1)
    assert out[1]["failed"] is False and out[2]["failed"] is True and out[2]["n_series"] == 0


def members(spark, rows):
    return spark.createDataFrame(rows, "region string, series_id string")


def test_outer_and_complete_totals(spark):
    o = obs(spark, [("A", D(2021, 1, 1), 10), ("A", D(2021, 2, 1), 11), ("A", D(2021, 3, 1), 12),
                    ("B", D(2021, 1, 1), 5), ("B", D(2021, 3, 1), 7)])
    m = members(spark, [("R", "A"), ("R", "B"), ("R", "B"), ("R", "never_published")])
    assert collect(sum_series_outer(o, m), "date", "value", "n_members") == [
        (D(2021, 1, 1), Decimal("15.000"), 2), (D(2021, 2, 1), Decimal("11.000"), 1),
        (D(2021, 3, 1), Decimal("19.000"), 2)]
    assert collect(sum_series_complete(o, m), "date", "value") == [
        (D(2021, 1, 1), Decimal("15.000")), (D(2021, 3, 1), Decimal("19.000"))]


def test_sum_then_difference_against_difference_then_sum(spark):
    o = obs(spark, [("A", D(2021, 1, 1), 10), ("A", D(2021, 2, 1), 11), ("A", D(2021, 3, 1), 12),
                    ("B", D(2021, 1, 1), 5), ("B", D(2021, 3, 1), 7)])
    m = members(spark, [("R", "A"), ("R", "B")])
    totals = sum_series_outer(o, m)
    summed_first = collect(total_changes(totals), "date", "monthly_change")
    assert summed_first == [(D(2021, 2, 1), Decimal("-4.000")), (D(2021, 3, 1), Decimal("8.000"))]
    differenced_first = collect(member_change_sums(o, m), "date", "monthly_change")
    assert differenced_first == [(D(2021, 3, 1), Decimal("3.000"))]


def test_sum_and_difference_agree_on_complete_data(spark):
    rows = [(s, D(2021, m, 1), v * m + (3 if s == "B" else 0)) for s, v in (("A", 4), ("B", 9)) for m in range(1, 7)]
    o, m = obs(spark, rows), members(spark, [("R", "A"), ("R", "B")])
    assert collect(total_changes(sum_series_outer(o, m)), "date", "monthly_change") == \
        collect(member_change_sums(o, m), "date", "monthly_change")


def test_missing_anchor_exact_and_fallback(spark):
    o = obs(spark, [("S", D(2020, 1, 1), 100), ("S", D(2020, 4, 1), 110)])
    assert rebase(o, "series_id").count() == 0
    assert collect(baseline_with_fallback(o, "series_id"), "baseline_date") == [(D(2020, 4, 1),)]
    early = obs(spark, [("S", D(2019, 11, 1), 100), ("S", D(2019, 12, 1), 110)])
    assert collect(baseline_with_fallback(early, "series_id"), "baseline_date") == [(D(2019, 11, 1),)]


def test_rebase_is_zero_at_anchor_and_null_on_zero_base(spark):
    o = obs(spark, [("S", D(2020, 1, 1), 90), ("S", D(2020, 2, 1), 100), ("S", D(2020, 3, 1), 120),
                    ("Z", D(2020, 2, 1), 0), ("Z", D(2020, 3, 1), 5)])
    out = {(r["series_id"], r["date"]): r["pct_change"] for r in rebase(o, "series_id").collect()}
    assert out[("S", D(2020, 2, 1))] == 0.0 and abs(out[("S", D(2020, 1, 1))] + 10.0) < 1e-12
    assert out[("Z", D(2020, 3, 1))] is None
    assert rebase_with_fallback(o.where("series_id = 'Z'"), "series_id").count() == 0


def _targets(spark, target):
    return spark.createDataFrame([("X", target)], "area string, target_date date")


def test_nearest_period_counts_days_and_breaks_ties_later(spark):
    dates = spark.createDataFrame([("X", D(2021, 2, 1)), ("X", D(2021, 4, 1)), ("X", D(2021, 7, 1)),
                                   ("X", D(2021, 9, 1))], "area string, date date")
    first = nearest_period(dates, _targets(spark, D(2021, 3, 1)), ["area"])
    assert collect(first, "baseline_date") == [(D(2021, 2, 1),)]
    tie = nearest_period(dates, _targets(spark, D(2021, 8, 1)), ["area"])
    assert collect(tie, "baseline_date") == [(D(2021, 9, 1),)]
    earlier = nearest_period(dates, _targets(spark, D(2021, 8, 1)), ["area"], tie="earlier")
    assert collect(earlier, "baseline_date") == [(D(2021, 7, 1),)]
    outside = nearest_period(dates, _targets(spark, D(2030, 1, 1)), ["area"])
    assert collect(outside, "baseline_date") == [(D(2021, 9, 1),)]


def test_timeframes_look_back_n_minus_one_months(spark):
    latest = spark.createDataFrame([("X", D(2026, 5, 1))], "area string, latest_date date")
    out = expand_timeframes(latest, (("12 Months", 11, None), ("6 Months", 5, None), ("Since", None, D(2020, 2, 1)),
                                     ("past_12_months", 12, None)))
    got = {r["timeframe"]: r["target_date"] for r in out.collect()}
    assert got == {"12 Months": D(2025, 6, 1), "6 Months": D(2025, 12, 1), "Since": D(2020, 2, 1),
                   "past_12_months": D(2025, 5, 1)}


def test_zero_base_keeps_net_change_and_nulls_percent(spark):
    sums = spark.createDataFrame([("X", "I", D(2021, 1, 1), Decimal("0")), ("X", "I", D(2021, 5, 1), Decimal("5"))],
                                 "area string, industry string, date date, value decimal(20,3)")
    ends = spark.createDataFrame([("X", D(2021, 1, 1), D(2021, 5, 1))],
                                 "area string, baseline_date date, latest_date date")
    row = compare_periods(sums, ends, ["area"], ["industry"]).first()
    assert row["net_change"] == Decimal("5.000") and row["pct_change"] is None


def test_derived_industry_needs_parent_and_child(spark):
    sums = spark.createDataFrame([
        ("X", "Trade, Transportation, and Utilities", D(2021, 1, 1), Decimal("100")),
        ("X", "Retail Trade", D(2021, 1, 1), Decimal("40")),
        ("X", "Trade, Transportation, and Utilities", D(2021, 2, 1), Decimal("90")),
        ("Y", "Trade, Transportation, and Utilities", D(2021, 1, 1), Decimal("70"))],
        "area string, industry string, date date, value decimal(20,3)")
    out = collect(derive_category(sums, ["area"]), "area", "industry", "date", "value", "is_derived")
    assert out == [("X", "Retail Trade", D(2021, 1, 1), Decimal("40.000"), False),
                   ("X", "Wholesale, Transportation, and Utilities", D(2021, 1, 1), Decimal("60.000"), True)]


def test_overrides_replace_listed_rows_only(spark):
    changes = spark.createDataFrame([("R", D(2021, 1, 1), Decimal("5")), ("R", D(2021, 2, 1), Decimal("-3"))],
                                    "region string, date date, monthly_change decimal(20,3)")
    overrides = spark.createDataFrame([("R", D(2021, 2, 1), 7), ("R", D(2021, 2, 1), 9), ("R", D(2030, 1, 1), 1)],
                                      "region string, date date, monthly_change bigint")
    out = collect(apply_overrides(changes, overrides, ["region", "date"], "monthly_change"),
                  "date", "monthly_change", "is_overridden")
    assert out == [(D(2021, 1, 1), Decimal("5.000"), False), (D(2021, 2, 1), Decimal("9.000"), True)]


def test_lowest_record_id_wins(spark):
    rows = spark.createDataFrame([("C", D(2021, 1, 1), 7, "Y"), ("C", D(2021, 1, 1), 3, "N")],
                                 "area_name string, date date, record_id bigint, seasonally_adjusted string")
    assert collect(dedupe_first(rows, ["area_name", "date"], "record_id"), "record_id", "seasonally_adjusted") == \
        [(3, "N")]


def test_tied_extreme_takes_earliest_date(spark):
    o = obs(spark, [("S", D(2021, 1, 1), 5), ("S", D(2021, 2, 1), 9), ("S", D(2021, 3, 1), 9),
                    ("S", D(2021, 4, 1), 5), ("S", D(2021, 5, 1), None)])
    row = extremes_with_dates(o, "series_id", "value").first()
    assert (row["min_date"], row["max_date"]) == (D(2021, 1, 1), D(2021, 2, 1))


def test_labels_and_report_text(spark):
    values = [2500, -1900, 1250000, 840, -1500, 1300, 0, -0.4, 1150000]
    df = spark.createDataFrame([(Decimal(str(v)),) for v in values], "v decimal(20,3)")
    labels = [r[0] for r in df.select(compact_label(F.col("v"))).collect()]
    assert labels == ["2K", "-2K", "1.2M", "840", "-2K", "1K", "0", "0", "1.2M"]
    pct = spark.createDataFrame([(3.6036,), (-0.4,), (None,), (0.25,), (-0.04,)], "p double")
    assert [r[0] for r in pct.select(signed_percent(F.col("p"))).collect()] == ["+3.6%", "-0.4%", "n/a", "+0.2%",
                                                                               "-0.0%"]
    jobs = spark.createDataFrame([(Decimal("1234500"), Decimal("-19900.5")), (Decimal("2.5"), Decimal("0"))],
                                 "a decimal(20,3), b decimal(20,3)")
    assert [tuple(r) for r in jobs.select(grouped_integer(F.col("a")), signed_integer(F.col("b"))).collect()] == \
        [("1,234,500", "-19,900"), ("2", "+0")]
    month = spark.createDataFrame([(D(2026, 5, 1),)], "d date").select(month_label(F.col("d"))).first()[0]
    assert month == "May 2026"


def test_label_styles(spark):
    from regiondex.functions.columns import change_label
    df = spark.createDataFrame([(Decimal(v),) for v in ("2500", "-1900", "999.6", "1250000", "840")],
                               "v decimal(20,3)")
    got = {style: [r[0] for r in df.select(change_label(F.col("v"), style)).collect()]
           for style in ("compact", "truncate", "rounded", "level")}
    assert got["compact"] == ["2K", "-2K", "1000", "1.2M", "840"]
    assert got["truncate"] == ["2K", "-1K", "1000", "1250K", "840"]
    assert got["rounded"] == ["2K", "-2K", "1K", "1250K", "840"]
    assert got["level"] == ["2k", "-2k", "1k", "1M", "1k"]


def test_coerce_pivot_and_labels(spark):
    from regiondex.operators.reshape import attach_labels, coerce_numeric, pivot_periods
    raw = spark.createDataFrame([("A", "2019", " 1,200 "), ("A", "2024", "1500"), ("B", "2019", "n/a"),
                                 ("B", "2024", "10")], "region string, year string, v string")
    clean = coerce_numeric(raw, ["v"])
    assert clean.count() == 3
    wide = pivot_periods(clean, ["region"], "year", "v", ["2019", "2024"], base="2019", latest="2024")
    rows = {r["region"]: (r["2019"], r["2024"], r["change"], r["pct_change"]) for r in wide.collect()}
    assert rows["A"] == (1200.0, 1500.0, 300.0, 25.0) and rows["B"] == (None, 10.0, None, None)
    labels = spark.createDataFrame([("A", "Area A")], "name string, label string")
    assert sorted(r["label"] for r in attach_labels(wide, labels, "region").collect()) == ["Area A", "B"]
