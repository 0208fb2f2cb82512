"""Every stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_replaced string, kept string, row string"
WORDS = [f"word{chr(97 + k)}{chr(97 + j)}" for k in range(20) for j in range(20)]


def prose(seed, length=160):
    """Made-up words with the share of function words that ordinary texts have."""
    rng = random.Random(seed)
    return " ".join(rng.choice(("the", "of", "and", "to")) if k % 3 == 0 else rng.choice(WORDS) for k in range(length))


ITEM = " ".join(f"item{k}" for k in range(30))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (None, "x"), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    texts = [(k, prose(k)) for k in range(12)]
    texts += [(20, prose(0).rsplit(" ", 1)[0] + " other"), (21, f"{prose(21)} {ITEM}"), (22, f"{prose(22)} write to jane.roe@mail.example.org"),
              (23, "too short"), (24, None), (25, ""), (3, prose(3)), (None, prose(30)), (None, None), (26, "a b " * 200)]
    rows = [(i, t, "en", "web", len(t or ""), "own", "own", "own") for i, t in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize(("name", "stage"), pipeline.STAGES)
def test_stage_takes_odd_and_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    if name != "encoding":
        assert found.columns == docs.columns
        assert {r[0] for r in found.select("n_replaced").distinct().collect()} == {"own"}
    ids = [r.doc_id for r in found.collect()]
    gone = {"quality rules": {23, 24, 25, 26}, "near duplicates": {20}, "decontamination": {21}}.get(name, set())
    assert {r.doc_id for r in docs.collect()} - set(ids) == gone
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline_applies_every_decision(spark, folder):
    found = pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == [*range(12), 22]
    assert all(r.n_tokens * 4 == len(r.ids) for r in found)


def test_surrogates_keep_length_and_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id = 22")
    row, = pipeline.replace_personal_data(spark, docs, folder).collect()
    assert "jane.roe" not in row.text and row.text.startswith(prose(22)) and row.n_chars == len(row.text) and row.source == "web"
