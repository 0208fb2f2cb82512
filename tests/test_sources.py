"""Files, publishing and incremental upserts, each in a fresh folder of its own.

Area names, headers and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regiondex.functions.columns import month_from_numeric
from regiondex.operators.periods import sum_by_category
from regiondex.schemas import LABOR_PAGES, OBSERVATIONS, PAYROLL_RESULTS
from regiondex.sources.files import conform_columns, read_indicator_csv, unpivot_annual
from regiondex.sources.labor import ingest_labor, read_page_files
from regiondex.sources.payroll import ingest_payroll, labelled_snapshots, observations_by_area, read_response_files
from regiondex.sources.publish import csv_checksum, load_or_build, write_csv
from regiondex.streaming.upserts import upsert_labor, upsert_payroll
from tests.conftest import data_dir

T0 = dt.datetime(2026, 6, 1, 12, 0)


def test_dirty_csv_reads_like_the_clean_one(spark, tmp_path):
    clean = tmp_path / "clean.csv"
    clean.write_text('Region,Last Year\r\nNorth Vale,0.05\r\n"Ash, East",-0.01\r\n', encoding="utf-8")
    dirty = tmp_path / "dirty.csv"
    dirty.write_text('﻿Region;Last Year\r\nNorth Vale;0.05\r\n"Ash, East";-0.01\r\n', encoding="utf-8")
    a = read_indicator_csv(spark, [str(tmp_path / "missing.csv"), str(clean)])
    b = read_indicator_csv(spark, str(dirty))
    assert a.columns == b.columns == ["Region", "Last Year"]
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert conform_columns(b, required=["region", "last_year"]).columns == ["region", "last_year"]
    with pytest.raises(ValueError):
        conform_columns(b, required=["post_covid"])


def test_unpivot_keeps_headers_and_drops_unreadable_cells(spark):
    wide = spark.createDataFrame([("2019", "1,000", None, "12"), ("2020", " 1100 ", "n/a", "12.5")],
                                 "year string, `st. vale_county` string, b_metro string, c_total string")
    out = sorted(map(tuple, unpivot_annual(wide).collect()))
    assert out == [("c_total", 2019, 12), ("st. vale_county", 2019, 1000), ("st. vale_county", 2020, 1100)]


def test_csv_round_trip_and_checksum(spark, tmp_path):
    df = spark.createDataFrame([("a \"quoted\" name", dt.date(2020, 2, 1), 1.5)], "n string, d date, x double")
    path = str(tmp_path / "t.csv")
    write_csv(df, path)
    back = read_indicator_csv(spark, path)
    assert [tuple(r) for r in back.collect()] == [('a "quoted" name', "2020-02-01", "1.5")]
    first = csv_checksum(spark, path)
    write_csv(df, path)
    assert first and csv_checksum(spark, path) == first
    assert csv_checksum(spark, str(tmp_path / "absent.csv")) == ""


def test_load_or_build_reads_committed_tables_only(spark, tmp_path):
    path = str(tmp_path / "obs.parquet")
    calls = []
    built = spark.createDataFrame([("S", dt.date(2020, 2, 1), 5)], "series_id string, date date, value int") \
        .select("series_id", "date", F.col("value").cast("decimal(20,3)").alias("value"))

    def build():
        calls.append(1)
        return built

    assert load_or_build(spark, path, build, schema=OBSERVATIONS).count() == 1
    assert load_or_build(spark, path, build, schema=OBSERVATIONS).count() == 1
    assert len(calls) == 1
    load_or_build(spark, path, build, use_published=False, schema=OBSERVATIONS)
    assert len(calls) == 2
    # An interrupted write leaves no commit marker: the table counts as absent.
    os.remove(os.path.join(path, "_SUCCESS"))
    assert load_or_build(spark, path, build, schema=OBSERVATIONS).count() == 1
    assert len(calls) == 3


def _payroll_rows(spark, rows):
    full = [(rid, at, at + dt.timedelta(minutes=5), "REQUEST_SUCCEEDED", None, sid, data)
            for rid, at, sid, data in rows]
    return spark.createDataFrame(full, PAYROLL_RESULTS)


def _pt(year, name, value):
    return {"year": year, "period": "M01", "periodName": name, "value": value}


def test_payroll_upsert_survives_late_old_snapshots_and_restarts(spark, tmp_path):
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    new = (2, T0 + dt.timedelta(days=2), "S", [_pt("2021", "May", "2")])
    old = (1, T0, "S", [_pt("2021", "April", "1"), _pt("2021", "May", "1")])
    empty_later = (4, T0 + dt.timedelta(days=3), "E", [])
    e_first = (3, T0, "E", [_pt("2021", "May", "9")])
    waves = [[new, e_first], [old, new], [empty_later]]
    everything = []
    for wave in waves:
        everything += wave
        _payroll_rows(spark, wave).write.mode("append").parquet(landing)
        table = upsert_payroll(spark, landing, out, cp, max_files_per_trigger=1)
    expected = ingest_payroll(_payroll_rows(spark, everything))
    got = sorted((r["series_id"], r["date"], r["value"]) for r in table.collect())
    assert got == sorted((r["series_id"], r["date"], r["value"]) for r in expected.collect())
    assert [r["response_id"] for r in table.collect()] == [2]


def test_payroll_upsert_matches_ingest_on_the_feed(spark, tmp_path):
    feed = spark.read.parquet(f"{data_dir('odd')}/payroll_results.parquet")
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    feed.repartitionByRange(5, "landed_at").write.parquet(landing)
    upsert_payroll(spark, landing, out, cp, max_files_per_trigger=2)
    table = upsert_payroll(spark, landing, out, cp)
    assert table.select("series_id", "date", "value").exceptAll(ingest_payroll(feed)).count() == 0
    assert ingest_payroll(feed).exceptAll(table.select("series_id", "date", "value")).count() == 0


def test_labor_upsert_matches_ingest_whatever_the_batches(spark, tmp_path):
    pages = spark.read.schema(LABOR_PAGES).parquet(f"{data_dir('odd')}/labor_pages.parquet")
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    for part in (pages.where("page_id = 1"), pages.where("page_id <> 1"), pages.where("page_id = 1")):
        part.write.mode("append").parquet(landing)
        table = upsert_labor(spark, landing, out, cp, max_files_per_trigger=1)
    expected = ingest_labor(pages)
    assert table.count() == expected.count()
    assert table.exceptAll(expected.select(*table.columns)).count() == 0


def test_landed_response_files_flatten_to_payroll_rows(spark, tmp_path):
    # A made-up response document in the feed's shape, plus a failed one.
    (tmp_path / "r1.json").write_text(
        '{"status": "REQUEST_SUCCEEDED", "message": [], "Results": {"series": ['
        '{"seriesID": "A1", "data": ['
        '{"year": "2020", "period": "M13", "periodName": "Annual", "value": "1,100.0"},'
        '{"year": "2020", "period": "M03", "periodName": "March", "value": "-"},'
        '{"year": "2020", "period": "M02", "periodName": "February", "value": "1,200.5"}]},'
        '{"seriesID": "A2", "data": []}]}}')
    (tmp_path / "r2.json").write_text('{"status": "REQUEST_NOT_PROCESSED", "message": ["limit reached"]}')
    rows = read_response_files(spark, str(tmp_path / "*.json"))
    assert rows.count() == 3 and rows.where("series_id is null and data is null").count() == 1
    obs = ingest_payroll(rows)
    assert [tuple(r) for r in obs.collect()] == [("A1", dt.date(2020, 2, 1), Decimal("1200500.000"))]


def test_landed_page_files_read_as_pages(spark, tmp_path):
    # Made-up labour-force records in the feed's text shape.
    record = ('{"_id": %d, "Area Name": "Vale County", "Area Type": "County", "Year": "2020", "Month": "May",'
              ' "Date_Numeric": "%s", "Labor Force": "100", "Employment": "90", "Unemployment": " 10 ",'
              ' "Unemployment Rate": "N/A"}')
    (tmp_path / "p1.json").write_text('{"success": true, "result": {"total": 2, "records": [%s, %s]}}'
                                      % (record % (1, "5/2020"), record % (2, "bad")))
    (tmp_path / "p2.json").write_text('{"success": false, "error": "timeout"}')
    pages = read_page_files(spark, str(tmp_path / "*.json"))
    assert pages.count() == 2
    rec = ingest_labor(pages).collect()
    assert [(r["record_id"], r["date"], r["unemployment"], r["unemployment_rate"]) for r in rec] == \
        [(1, dt.date(2020, 5, 1), 10, None)]


def test_payroll_sink_recovers_from_a_batch_cut_off_mid_write(spark, tmp_path):
    from regiondex.streaming.upserts import PayrollUpsert, _mark
    out = str(tmp_path / "out")
    sink = PayrollUpsert(out, buckets=4)
    first = _payroll_rows(spark, [(1, T0, "S", [_pt("2021", "May", "1")]), (2, T0, "E", [_pt("2021", "May", "9")])])
    second = _payroll_rows(spark, [(3, T0 + dt.timedelta(days=1), "S", [_pt("2021", "June", "2")]),
                                   (4, T0 + dt.timedelta(days=1), "E", [])])
    sink(first, 0)
    sink(first, 0)  # a replay of a committed batch changes nothing
    _mark(spark, sink._marker("started", 1))  # the first attempt of batch 1 stopped after starting
    sink(second, 1)
    table = spark.read.parquet(sink.table_path).drop("bucket")
    expected = ingest_payroll(first.unionByName(second))
    assert sorted(tuple(r) for r in table.select("series_id", "date", "value").collect()) == \
        sorted(tuple(r) for r in expected.collect())


def test_labor_sink_replay_rewrites_only_its_own_batch(spark, tmp_path):
    from regiondex.streaming.upserts import LaborUpsert
    pages = spark.read.schema(LABOR_PAGES).parquet(f"{data_dir('odd')}/labor_pages.parquet")
    sink = LaborUpsert(str(tmp_path / "out"))
    one, rest = pages.where("page_id = 1"), pages.where("page_id <> 1")
    sink(one, 0)
    sink(rest, 1)
    sink(rest, 1)  # replayed after a restart
    sink(one, 2)  # the same page landing again
    table = spark.read.parquet(sink.table_path).drop("batch_id")
    expected = ingest_labor(pages)
    assert table.count() == expected.count()
    assert table.select(*expected.columns).exceptAll(expected).count() == 0


def test_labor_sink_deals_records_over_tasks(spark, tmp_path, monkeypatch):
    from regiondex.streaming import upserts
    monkeypatch.setattr(upserts, "TASK_RECORDS", 100)
    pages = spark.read.schema(LABOR_PAGES).parquet(f"{data_dir('odd')}/labor_pages.parquet").coalesce(1)
    sink = upserts.LaborUpsert(str(tmp_path / "out"))
    sink(pages, 0)
    assert len(list((tmp_path / "out" / "labor_force" / "batch_id=0").glob("*.parquet"))) > 1
    sink(pages, 1)
    table, expected = spark.read.parquet(sink.table_path).select(*ingest_labor(pages).columns), ingest_labor(pages)
    assert table.exceptAll(expected).count() == expected.exceptAll(table).count() == 0


def test_snapshots_are_grouped_by_area_before_their_months(spark):
    # Made-up series; "X" isn't in the catalog.
    feed = _payroll_rows(spark, [(1, T0, s, [_pt("2021", "May", "1"), _pt("2021", "June", "2")]) for s in "ABX"])
    series = spark.createDataFrame([("A", "Ash", "Metro", "Arts"), ("B", "Ash", "Metro", "Arts")],
                                   "series_id string, area string, area_type string, industry string")
    snapshots = labelled_snapshots(feed, series)
    assert sorted((r.series_id, r.area) for r in snapshots.collect()) == [("A", "Ash"), ("B", "Ash"), ("X", None)]
    stored = snapshots.where("area is not null").localCheckpoint()
    sums = sum_by_category(observations_by_area(stored), ["area", "industry"])
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r.value for r in sums.collect()) == [2000, 4000]


def test_month_texts_are_matched_once(spark):
    texts = {"2/2020": "2020-02-01", "02/2020": "2020-02-01", " \t12/1999\n": "1999-12-01", "13/2020": None, "0/2020": None,
             "2/0000": None, "2/20201": None, "2020-02-01": None, "1/1/2020": None, "2/2020\n3/2020": None, "": None, "today": None}
    dated = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").withColumn("date", month_from_numeric(F.col("text")))
    assert {r["text"]: r["date"] and str(r["date"]) for r in dated.collect()} == {**texts, None: None}
    recent = dated.where(F.col("date") >= "2020-01-01").select("text")
    plan = recent._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_") == 1
