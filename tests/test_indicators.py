"""Indicator files of several delimiters. The files are made up."""

from __future__ import annotations

from regiondex.plans.indicators import load_indicators


def load(spark, tmp_path, **texts):
    files = {name: str(tmp_path / f"{name}.txt") for name in ("population", "rent_change", "permits_per_100k")}
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_text(text, encoding="utf-8-sig")
    rejected = load_indicators(spark, files, str(tmp_path / "table"))
    return rejected, {tuple(r)[:3]: r.value for r in spark.read.parquet(str(tmp_path / "table")).collect()}


def test_files_load_whatever_their_delimiter(spark, tmp_path):
    rejected, found = load(
        spark, tmp_path,
        population='Year ,"Salem, Marion County",Bend.City\n2020,"1,000",n/a\n2020,1200,\n 2021 ,5,7\nlater,1,1\n',
        rent_change="REGION;Last Year;Post-Covid;note\n North Bay ;0.5;NaN;x\nNorth Bay;0.25;-1.5E-2;\n;1;1;\n  ;1;1;\nnorth bay;Infinity;;\n",
        permits_per_100k="Permits 2023-2024\tCounty\tPermits (2018/2024)\n7\tLane\t\n")
    assert rejected == {}
    assert found == {
        ("population", "Salem, Marion County", "2020"): 1200, ("population", "Salem, Marion County", "2021"): 5,
        ("population", "Bend.City", "2021"): 7, ("rent_change", "North Bay", "last_year"): 0.5,
        ("rent_change", "North Bay", "post_covid"): -0.015, ("permits_per_100k", "Lane", "2023-2024"): 7}


def test_files_without_a_column_are_left_out_and_reported(spark, tmp_path):
    rejected, found = load(spark, tmp_path, population="month,Bend\n1,2\n", rent_change="region;last_year;post_covid\nBay;1;2\n")
    assert rejected == {"population": ["year"], "permits_per_100k": ["county", "permits_2018_2024", "permits_2023_2024"]}
    assert found == {("rent_change", "Bay", "last_year"): 1, ("rent_change", "Bay", "post_covid"): 2}


def test_no_file_gives_an_empty_table(spark, tmp_path):
    rejected, found = load(spark, tmp_path)
    assert len(rejected) == 3 and found == {}
