"""Analyses of every payroll series on its own.

All windows and aggregates are keyed by series_id; a series holds at most
one observation per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.constants import ANCHOR, TOTAL_NONFARM
from regiondex.functions.columns import as_jobs, pct_of
from regiondex.operators.series import (change_summary, extremes_with_dates, latest_per_key, period_change,
                                        rebase, rebase_with_fallback, trailing_window)
from regiondex.plans.common import catalog, observations, tables


def series_changes(obs: DataFrame) -> DataFrame:
    """Change of each series from its previous observed month (first month dropped)."""
    return period_change(obs, "series_id").select("series_id", "date", "prev_date", "change")


def anchor_vs_latest(obs: DataFrame, keys: list[str], anchor: dt.date = ANCHOR) -> DataFrame:
    """Per key: value at the exact anchor against the key's own latest month.

    Keys without an anchor row are left out. Columns: keys, baseline_date,
    latest_date, baseline_value, latest_value, net_change, pct_change.
    """
    at_anchor = F.col("date") == F.lit(anchor)
    agg = (obs.groupBy(*keys)
           .agg(F.max(at_anchor.cast("int")).alias("_has"),
                F.max(F.when(at_anchor, F.col("value"))).alias("baseline_value"),
                F.max("date").alias("latest_date"),
                F.max_by("value", "date").alias("latest_value"))
           .where(F.col("_has") == 1))
    value_type = obs.schema["value"].dataType
    net = (F.col("latest_value") - F.col("baseline_value")).cast(value_type)
    return agg.select(*keys, F.lit(anchor).alias("baseline_date"), "latest_date",
                      "baseline_value", "latest_value", net.alias("net_change"),
                      pct_of(net, F.col("baseline_value")).alias("pct_change"))


def is_state_total() -> F.Column:
    return (F.col("area_type") == "State") & (F.col("industry") == TOTAL_NONFARM)


def index_states(obs: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    """Index the state totals ``obs``, labelled with their state, to the anchor month."""
    return rebase(obs, "series_id", anchor).select("state", "series_id", "date", "value", "pct_change")


def state_index(obs: DataFrame, cat: DataFrame, anchor: dt.date = ANCHOR) -> DataFrame:
    """Every state's all-industry total indexed to the anchor month."""
    states = cat.where(is_state_total()).select("series_id", F.col("area").alias("state"))
    return index_states(obs.join(states, "series_id"), anchor)


# Table-folder jobs ---------------------------------------------------------

def rebase_all_series(spark: SparkSession, root: str) -> DataFrame:
    """Every series indexed to its own February 2020 value."""
    return rebase(observations(tables(spark, root)), "series_id").select(
        "series_id", "date", "value", "pct_change")


def rebase_all_series_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Every series indexed to February 2020, the first later month, or its first month."""
    return rebase_with_fallback(observations(tables(spark, root)), "series_id").select(
        "series_id", "date", "value", "baseline_date", "pct_change")


def period_change_all_series(spark: SparkSession, root: str) -> DataFrame:
    """Change of every series from its previous observed month."""
    return series_changes(observations(tables(spark, root)))


def trailing_window_observations(spark: SparkSession, root: str) -> DataFrame:
    """The last twelve calendar months of every series."""
    return trailing_window(observations(tables(spark, root)), "series_id", 12).select(
        "series_id", "date", "value")


def latest_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Each series' latest observation with catalog attributes (null if uncatalogued)."""
    t = tables(spark, root)
    latest = latest_per_key(observations(t), "series_id", ["value"])
    attrs = catalog(t).select("series_id", "area", "area_type", "industry")
    return latest.join(attrs, "series_id", "left").select(
        "series_id", "latest_date", "value", "area", "area_type", "industry")


def series_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest value of every series since February 2020."""
    obs = observations(tables(spark, root)).where(F.col("date") >= F.lit(ANCHOR))
    ext = extremes_with_dates(obs, "series_id", "value", extra=[F.count("*").alias("n_obs")])
    return ext.select(
        "series_id", "min_value", "min_date", "max_value", "max_date", "n_obs")


def series_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per series: largest gain and loss, recent mean change, sign counts."""
    changes = series_changes(observations(tables(spark, root)))
    return change_summary(changes, "series_id", "change").select(
        "series_id", as_jobs(F.col("max_gain")).alias("max_gain"), "max_gain_date",
        as_jobs(F.col("max_loss")).alias("max_loss"), "max_loss_date", "avg_last_6",
        "gain_months", "loss_months", "total_months")


def series_recovery_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogued series: February 2020 against its own latest month."""
    t = tables(spark, root)
    cmp = anchor_vs_latest(observations(t), ["series_id"])
    attrs = catalog(t).select("series_id", "area", "industry")
    return cmp.join(attrs, "series_id").select(
        "series_id", "area", "industry", "baseline_date", "latest_date", "baseline_value",
        "latest_value", "net_change", "pct_change")


def state_job_index(spark: SparkSession, root: str) -> DataFrame:
    """Every state's total payroll series indexed to February 2020."""
    t = tables(spark, root)
    return state_index(observations(t), catalog(t))
