"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from regiondex.llm import simhash

SCHEMA = "doc_id long, text string, print string, doc string, shard string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows, radius):
    """The smallest id that links of at most ``radius`` differing bits reach, for each of (id, fingerprint)."""
    group = [i for i, _ in rows]
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows[:a]):
            if (x ^ y).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_documents_match_all_pairs(spark):
    rng = random.Random(2)
    # Invented texts: random words, long ones with a changed word, copies in other case and spacing, odd ones.
    texts = [" ".join(f"Word{rng.randrange(500)}é" for _ in range(rng.choice((1, 3, 4, 5, 40, 400)))) for _ in range(60)]
    texts += [re.sub(r"\d+", str(k), t, count=1) for k, t in enumerate(texts)] + [t.upper().replace("É", "é") for t in texts[:9]]
    texts += [None, "", " \n", texts[3], "x" * 9000, "a b " * 900, "  \u0085", texts[5] + "\n"]
    docs = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in simhash.similar_fingerprints(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == groups(list(enumerate(prints)), 4)


@pytest.mark.parametrize(("tree", "shard"), [(4096, 256), (16, 256), (16, 0.01)])
def test_dense_fingerprints_match_all_pairs(spark, monkeypatch, tree, shard):
    # Small trees make several of each shard; small shards make longer keys.
    monkeypatch.setattr(simhash, "TREE", tree)
    monkeypatch.setattr(simhash, "SHARD", shard)
    monkeypatch.setattr(simhash, "CHUNK", 50)
    rng, prints = random.Random(tree), set()
    for _ in range(5):
        middle = rng.getrandbits(64)
        for _ in range(70):
            prints.add(middle ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))))
    rows = [(1000 - i, p) for i, p in enumerate(sorted(prints))]
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)), i) for i, p in rows], "print long, doc long")
    links = simhash.linked_prints(table, 3).collect()
    label = {i: i for i, _ in rows}
    for a, b in [(r.a, r.b) for r in links] * 30:
        label[a] = label[b] = min(label[a], label[b])
    assert [label[i] for i, _ in rows] == groups(rows, 3)
    assert len({a for r in links for a in r}) <= len(rows)


def test_odd_rows(spark):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (7, None), (7, None), (9, "A b c d  e"), (9, "z y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.similar_fingerprints(docs)
    assert sorted(((r.doc_id, r.component_id) for r in found.collect()), key=str) == sorted(
        [(None, None), (7, 7), (7, 7), (7, 7), (9, 7), (9, 9)], key=str)
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0
