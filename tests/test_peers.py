"""Peer areas against a plain comparison of all areas. The rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from regiondex.plans import peers
from tests.conftest import data_dir
from tests.test_structure import month, panel

TOTAL = "Total Nonfarm"


def test_mixes_leave_out_areas_without_jobs(spark):
    jobs = panel(spark, {
        ("United States", TOTAL): {0: 100}, ("United States", "Arts"): {0: 40},
        ("Ash", TOTAL): {-1: 9, 0: 10, 3: 12}, ("Ash", "Arts"): {0: 4, 1: 9}, ("Ash", "Fishing"): {0: 3},
        ("Birch", TOTAL): {0: 0}, ("Birch", "Arts"): {0: 4}, ("Cove", TOTAL): {0: 5}, ("Cove", "Arts"): {1: 4},
        ("Dell", TOTAL): {1: 5}, ("Dell", "Arts"): {0: 4}}, "area string, industry string")
    row, = peers.area_mixes(jobs, ["Arts", "Farms"]).collect()
    assert (row.area, row.mix) == ("Ash", [0.4, 0.0])
    assert row.totals == {month(0): 10, month(3): 12}


@pytest.mark.parametrize("block", [1024, 7])
def test_nearest_areas_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK", block)
    rng = random.Random(5)
    mixes = {f"area {k}": [rng.randrange(4) / 8 for _ in range(3)] for k in range(40)}  # many ties
    df = spark.createDataFrame(list(mixes.items()), "area string, mix array<double>")
    found = {(r.area, r["rank"]): (r.distance, r.peer) for r in peers.nearest_mixes(df, 4).collect()}
    expected = {}
    for area, mix in mixes.items():
        order = sorted((sum(abs(x - y) for x, y in zip(mix, other, strict=True)) / 2, peer) for peer, other in mixes.items() if peer != area)
        expected.update({(area, rank): pair for rank, pair in enumerate(order[:4], start=1)})
    assert found == expected
    assert peers.nearest_mixes(df.limit(1)).count() == 0 and peers.nearest_mixes(df.limit(0)).count() == 0
    assert peers.nearest_mixes(df.limit(3)).count() == 6


def test_growth_ends_in_the_last_common_month(spark):
    mixes = spark.createDataFrame([("Ash", {month(0): 10.0, month(2): 12.0, month(3): 20.0}), ("Bay", {month(0): 4.0, month(2): 3.0, month(4): 9.0}),
                                   ("Cove", {month(0): 4.0})], "area string, totals map<date,double>")
    pairs = spark.createDataFrame([("Ash", "Bay", 0.1, 1), ("Ash", "Cove", 0.2, 2)], "area string, peer string, distance double, rank int")
    near, far = peers.compare_growth(pairs, mixes).orderBy("rank").collect()
    assert (near.latest_date, near.area_pct_change, near.peer_pct_change) == (month(2), pytest.approx(20), pytest.approx(-25))
    assert (far.latest_date, far.area_pct_change, far.peer_pct_change) == (month(0), 0, 0)


def test_distances_are_the_same_both_ways(spark):
    rows = peers.peer_areas(spark, data_dir("sf0.001")).collect()
    distance = {(r.area, r.peer): r.distance for r in rows}
    both = [pair for pair in distance if pair[::-1] in distance]
    assert both and all(distance[a, b] == distance[b, a] for a, b in both)
    assert all(0 <= d < 2 for d in distance.values()) and all(a != b for a, b in distance)


@pytest.mark.parametrize("same", [True, False])
def test_nearest_rows_match_a_full_sort(same):
    rng = np.random.default_rng(2)
    mixes = rng.integers(0, 3, (90, 2)) / 4  # many ties
    others = mixes if same else rng.integers(0, 3, (50, 2)) / 4
    distance = np.abs(mixes[:, None] - others).sum(axis=2) / 2
    if same:
        np.fill_diagonal(distance, np.inf)
    best = np.argsort(distance, axis=1, kind="stable")[:, :4]
    row, col, found = peers.nearest_rows(mixes, others, 4, same)
    assert row.tolist() == np.repeat(np.arange(90), 4).tolist() and col.tolist() == best.ravel().tolist()
    assert found.tolist() == distance[row, col].tolist()
