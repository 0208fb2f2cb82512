"""Builds, releases, the manifest and its checks. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from regiondex.sources.publish import (Publisher, published_source, read_manifest, read_table, read_version,
                                       search_manifest, verify_tables)

AT = dt.datetime(2026, 7, 4, 22, 5, 59, 900000, tzinfo=dt.timezone.utc)


@pytest.fixture
def good(spark):
    return spark.createDataFrame([(1, "x")], "k int, v string")


def broken(build):
    raise RuntimeError("feed unavailable")


def same_rows(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_failed_tables_keep_their_earlier_rows(spark, tmp_path, good):
    publisher = Publisher(spark, str(tmp_path))
    first = publisher.publish({"a": (lambda b: good, "table a"), "b": (lambda b: good, None)}, AT)
    assert [r["table"] for r in first.collect()] == ["a", "b"]
    later = AT + dt.timedelta(days=1)
    double = {"a": (lambda b: good.union(good), "Table A of jobs"), "b": (broken, None)}
    second = {r["table"]: r for r in publisher.publish(double, later).collect()}
    assert second["a"]["rows"] == 2 and second["b"]["rows"] == 1
    assert second["b"]["generated_utc"] == AT.replace(tzinfo=None)
    with pytest.raises(RuntimeError):
        publisher.publish({"b": (broken, None)}, later)
    assert publisher.unused_builds() == publisher.remove_unused() == []  # the first build still serves table b
    assert read_table(spark, str(tmp_path), "b").count() == 1 and read_table(spark, str(tmp_path), "c") is None


def test_manifest_search(spark, tmp_path, good):
    publisher = Publisher(spark, str(tmp_path))
    manifest = publisher.publish({"a": (lambda b: good, "Jobs of all"), "b": (lambda b: good, None)}, AT)
    assert [r["table"] for r in search_manifest(manifest, "jobs OF").collect()] == ["a"]
    assert search_manifest(manifest, "").count() == 2
    assert search_manifest(manifest, "", folder=f"{publisher.made[0]}/csv").count() == 2
    assert search_manifest(manifest, "", folder=str(tmp_path)).count() == 0


@pytest.mark.parametrize("stop", ["before the release", "in the manifest"])
def test_a_stopped_build_changes_nothing(spark, tmp_path, good, stop):
    root = str(tmp_path)
    publisher = Publisher(spark, root)
    publisher.publish({"a": (lambda b: good, None), "b": (lambda b: good, None)}, AT, source="one")
    before = read_manifest(spark, root).collect()
    build = publisher.write({"a": (lambda b: good.union(good), None)}, AT + dt.timedelta(days=1))
    if stop == "in the manifest":
        publisher.release(build, source="two")
        assert read_table(spark, root, "a").count() == 2
        os.remove(f"{root}/releases/0000000002/manifest.parquet/_SUCCESS")
    assert read_manifest(spark, root).collect() == before
    assert read_table(spark, root, "a").count() == 1 and published_source(spark, root) == "one"
    assert read_version(spark, root).first()["last_updated_unix"] == int(AT.timestamp())
    publisher.publish({"a": (lambda b: good.limit(0), None)}, AT)
    assert {r["table"]: r["rows"] for r in read_manifest(spark, root).collect()} == {"a": 0, "b": 1}
    # A publisher of another run leaves the stopped build in place and names it.
    assert Publisher(spark, root).remove_unused() == [build.folder]
    assert publisher.remove_unused() == [] and not os.path.exists(build.folder)


def test_version_text(spark, tmp_path, good):
    root = str(tmp_path)
    assert tuple(read_version(spark, root, "America/Los_Angeles", "PT").first()) == (None, "Unknown")
    Publisher(spark, root).publish({"a": (lambda b: good, None)}, AT)
    assert tuple(read_version(spark, root, "America/Los_Angeles", "PT").first()) == (
        int(AT.timestamp()), "07-04-2026 at 3:05 PM PT")
    Publisher(spark, root).publish({"a": (lambda b: good, None)}, dt.datetime(2026, 1, 2, 8, 7, tzinfo=dt.timezone.utc))
    assert read_version(spark, root, "America/Los_Angeles", "PT").first()["last_updated"] == "01-02-2026 at 12:07 AM PT"
    for name in os.listdir(f"{root}/releases/0000000002/version.json"):
        if name.startswith("part"):
            with open(f"{root}/releases/0000000002/version.json/{name}", "w") as file:
                file.write("{damaged")
    assert tuple(read_version(spark, root).first()) == (None, "Unknown")


def test_checks_pass_for_any_text_and_find_damage(spark, tmp_path):
    texts = ["  outer \t", 'a "quoted", b', "line\nbreak", "cr\r\nlf", "\r", "back\\slash", "", None, "é '", "\\", '"', "#x"]
    rows = [(t, dt.date(2020, 2, 1), 0.1, None) for t in texts] + [("same", None, 1e-9, 3)] * 2
    df = spark.createDataFrame(rows, "`a b` string, d date, x double, n long").repartition(3)
    root = str(tmp_path)
    Publisher(spark, root).publish({n: (lambda b: df, None) for n in ("csv", "parquet", "repeat", "whole", "gone")}, AT)
    assert [tuple(r)[1:] for r in verify_tables(spark, root).collect()] == [(14, 14, 14, True, True, True, True)] * 5
    of = {r["table"]: r for r in read_manifest(spark, root).collect()}
    part = next(n for n in os.listdir(of["csv"]["file"]) if n.startswith("part"))
    with open(os.path.join(of["csv"]["file"], part), "a") as file:
        file.write('"more","","1.0",""\n')
    os.remove(os.path.join(of["csv"]["file"], f".{part}.crc"))
    for name in os.listdir(of["parquet"]["parquet"]):
        if name.startswith("part"):
            with open(os.path.join(of["parquet"]["parquet"], name), "wb") as file:
                file.write(b"damaged")
    # One of two equal rows gives way to a copy of another: the counts stay.
    changed = spark.createDataFrame([*rows[:-1], rows[0]], df.schema)
    changed.write.mode("overwrite").parquet(of["repeat"]["parquet"])
    os.rename(of["gone"]["file"], str(tmp_path / "elsewhere"))
    found = {r["table"]: tuple(r)[1:] for r in verify_tables(spark, root).collect()}
    assert found == {"csv": (14, 14, 15, False, True, False, False), "parquet": (14, None, 14, True, False, False, False),
                     "repeat": (14, 14, 14, True, True, False, False), "whole": (14, 14, 14, True, True, True, True),
                     "gone": (14, 14, None, False, True, False, False)}
    assert verify_tables(spark, str(tmp_path / "none")).count() == 0
