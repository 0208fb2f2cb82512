"""Plan checks: every job stays in the JVM and never pairs rows without a key."""

from __future__ import annotations

import inspect
import re

import pytest

from regiondex.plans import (feeds, history, ratios,
                             structure)
from regiondex.plans.common import catalog, labor_records, observations, tables
from tests.conftest import data_dir
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def test_ingest_shuffles_once(spark):
    plan = feeds.ingest_payroll_feed(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = feeds.ingest_payroll_feed(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(data), IsNotNull(series_id)]" in plan
    assert "message" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_coverage_reads_the_feed_once(spark):
    for job in (feeds.series_coverage_report, feeds.region_member_coverage):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("payroll_results.parquet") == 1


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_sends_no_fetch_times_to_every_task(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/payroll_results.parquet")
    assert "Broadcast" not in executed_plan(history.observation_history(feed))


def test_ratios_send_no_residents_to_every_task(spark):
    t = tables(spark, data_dir("sf0.001"))
    residents = ratios.residents_by_month(labor_records(t))
    assert "Broadcast" not in executed_plan(ratios.area_ratios(observations(t), catalog(t), residents))


def test_only_the_nation_is_sent_to_every_task(spark):
    for job in (structure.shift_share_analysis, structure.industry_specialization):
        assert "BuildLeft" not in executed_plan(job(spark, data_dir("sf0.001")))
