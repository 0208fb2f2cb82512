"""Properties of the operators, checked against brute force on generated rows.

Dates, values and keys are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from regiondex.functions.columns import compact_label
from regiondex.operators.periods import nearest_in_window, nearest_period
from regiondex.operators.regions import residual_series, align_latest_common
from regiondex.plans.series import series_changes
from regiondex.sources.payroll import ingest_payroll
from tests.conftest import data_dir


def months(n, start=dt.date(2019, 1, 1)):
    out, d = [], start
    for _ in range(n):
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def test_ingest_does_not_depend_on_input_order_or_partitioning(spark):
    feed = spark.read.parquet(f"{data_dir('odd')}/payroll_results.parquet")
    shuffled = feed.repartition(13, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3))
    a, b = ingest_payroll(feed), ingest_payroll(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changes_telescope_to_last_minus_first(spark):
    obs = ingest_payroll(spark.read.parquet(f"{data_dir('odd')}/payroll_results.parquet"))
    total = series_changes(obs).groupBy("series_id").agg(F.sum("change").alias("s"))
    ends = obs.groupBy("series_id").agg((F.max_by("value", "date") - F.min_by("value", "date")).alias("d"))
    bad = total.join(ends, "series_id").where(F.col("s") != F.col("d"))
    assert bad.count() == 0


def test_rest_plus_part_is_the_total(spark):
    rnd = random.Random(5)
    ds = months(30)
    total = spark.createDataFrame([("R", d, Decimal(rnd.randint(500, 900))) for d in ds],
                                  "region string, date date, value decimal(20,3)")
    part = spark.createDataFrame([("R", d, Decimal(rnd.randint(0, 400))) for d in ds if rnd.random() < 0.8],
                                 "region string, date date, value decimal(20,3)")
    rest = residual_series(total, part, ["region"])
    back = (rest.join(part.withColumnRenamed("value", "p"), ["region", "date"])
            .join(total.withColumnRenamed("value", "t"), ["region", "date"])
            .where(F.col("value") + F.col("p") != F.col("t")))
    assert back.count() == 0 and rest.count() == part.count()


def test_common_cut_stops_every_key_at_the_earliest_last_date(spark):
    rows = [("A", d, 1) for d in months(10)] + [("B", d, 1) for d in months(7)]
    df = spark.createDataFrame(rows, "k string, date date, v int")
    cut = align_latest_common(df, "k")
    assert cut.agg(F.max("date")).first()[0] == months(7)[-1]
    only_a = align_latest_common(df, "k", spark.createDataFrame([("A",)], "k string"))
    assert only_a.count() == df.count()


def _brute_nearest(candidates, target, later=True):
    best = None
    for c in sorted(candidates):
        d = abs((c - target).days)
        if best is None or d < best[0] or (later and d == best[0]):
            best = (d, c)
    return best[1] if best else None


def test_nearest_lookups_match_brute_force(spark):
    rnd = random.Random(11)
    all_months = months(60)
    cands, targets = [], []
    for s in range(25):
        chosen = sorted(rnd.sample(all_months, rnd.randint(1, 12)))
        cands += [(f"s{s}", d) for d in chosen]
        for t in range(3):
            target = dt.date(2019, 1, 1) + dt.timedelta(days=rnd.randint(-60, 1900))
            targets.append((f"s{s}", t, target))
    dates = spark.createDataFrame(cands, "area string, date date")
    tgt = spark.createDataFrame(targets, "area string, t int, target_date date")
    by_key = {}
    for a, d in cands:
        by_key.setdefault(a, []).append(d)
    for tie in ("later", "earlier"):
        got = {(r["area"], r["t"]): r["baseline_date"] for r in nearest_period(dates, tgt, ["area"], tie).collect()}
        want = {(a, t): _brute_nearest(by_key[a], target, tie == "later") for a, t, target in targets}
        assert got == want
    w = Window.partitionBy("area", "t")
    in_window = (dates.join(tgt, "area")
                 .withColumn("b", nearest_in_window("date", F.col("target_date"), w))
                 .select("area", "t", "b").distinct().collect())
    assert {(r["area"], r["t"]): r["b"] for r in in_window} == \
        {(a, t): _brute_nearest(by_key[a], target) for a, t, target in targets}


def _python_label(v: Decimal) -> str:
    mag = abs(v)
    if mag >= 1_000_000:
        text = f"{(v / 1_000_000).quantize(Decimal('0.1'), ROUND_HALF_EVEN)}M"
    elif mag >= 1_000:
        text = f"{(v / 1_000).quantize(Decimal('1'), ROUND_HALF_EVEN)}K"
    else:
        text = f"{v.quantize(Decimal('1'), ROUND_HALF_EVEN)}"
    # A small negative change that rounds to zero reads "0", not "-0".
    return "0" if text == "-0" else text


def test_compact_labels_match_exact_decimal_rounding(spark):
    rnd = random.Random(3)
    values = [Decimal(rnd.randint(-3_000_000_000, 3_000_000_000)) / 1000 for _ in range(400)]
    values += [Decimal(x) for x in ("999", "1000", "1500", "2500", "-2500", "999999", "1000000", "1050000",
                                    "1150000", "-1250000", "0", "-0.4", "0.5", "-999.5")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(20,3)")
    got = [r[0] for r in df.select(compact_label(F.col("v"))).collect()]
    assert got == [_python_label(v) for v in values]


def test_five_year_horizon_equals_the_five_year_change(spark):
    from regiondex.plans import housing
    root = data_dir("odd")
    five = (housing.population_change_horizons(spark, root).where(F.col("horizon") == "5 years")
            .drop("horizon"))
    single = housing.population_change(spark, root)
    assert five.count() == single.count() > 0
    assert five.select(*single.columns).exceptAll(single).count() == 0
