"""Periodic runs against a scan of all periods."""

from __future__ import annotations

import random
import re

import pytest

from regiondex.llm.periodic_runs import periodic_runs, run_report

SCHEMA = "doc_id long, text string, runs string, n_words string"


def scan(words, least, times):
    """All runs by comparing each word with the one a period later."""
    found = {}
    for p in range(1, len(words) // times + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i + p == len(words) or words[i] != words[i + p]:
                if i + p - start >= max(least, times * p):
                    found.setdefault((start, i + p), p)
                start = i + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts():
    """Invented texts: repeated phrases with other words around, nested and touching repetitions, plain words."""
    rng = random.Random(11)
    out = [None, "", " \n\t", "a", "a " * 23, "a " * 24, "a b é\n" * 40, "x" * 3000]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 5)):
            phrase = rng.choices("abcde" if rng.random() < 0.5 else "ab", k=rng.randrange(1, 30))
            if rng.random() < 0.3:
                phrase = phrase[:3] * rng.randrange(3, 12) + phrase[3:5]
            words += phrase * rng.randrange(1, 7) + phrase[:rng.randrange(len(phrase))]
            words += [f"w{rng.randrange(40)}" for _ in range(rng.choice((0, 0, 1, 30, 200)))]
        out.append("".join(w + rng.choice((" ", "  ", "\n")) for w in words))
    return [*out, out[20], out[20], ("b " * 400 + "a ") * 9]


@pytest.mark.parametrize(("least", "times"), [(24, 3), (4, 2)])
def test_runs_match_a_scan(spark, least, times):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], SCHEMA).coalesce(2)
    found = {r.doc_id: r for r in periodic_runs(docs, least, times).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = scan(words, least, times)
        assert found[i].n_words == len(words)
        assert [tuple(r) for r in found[i].runs] == runs, i
        assert found[i].text == collapsed(words, runs)


def test_report_names_the_run_with_most_repeats(spark):
    text = "a b " * 14 + "x y z " + "c " * 30 + "y " + "d " * 30
    docs = spark.createDataFrame([(1, text), (None, None), (1, text)], "doc_id long, text string")
    rows = run_report(periodic_runs(docs)).orderBy("doc_id").collect()
    assert len(rows) == 3 and rows[1] == rows[2]
    assert tuple(rows[0][:6]) == (None, 0, None, None, None, None) and None not in rows[0][6:]
    assert tuple(rows[1][:6]) == (1, 3, 31, 30, 1, 30000)
    assert run_report(periodic_runs(docs.limit(0))).count() == 0
