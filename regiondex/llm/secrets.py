"""Secrets in texts: patterns of known formats, and a character network for the rest.

Every run of key-like characters is a candidate. A small convolutional network
reads it piece by piece, each with the characters around it, and gives the
probability of a secret. It's trained on labelled pieces, and on keys and key-like
names of many forms made up for practice, and calibrated on held-out ones. It accepts what is more likely a secret than not, and less likely
pieces too where the wanted share of the held-out secrets needs it.
"""

from __future__ import annotations

import heapq
import random
import re
import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known formats: kind, pattern, group whose length counts, least length.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KINDS = (("assign", ASSIGN, 2, 12), ("access", re.compile("AKIA[A-Z0-9]{14,}"), 0, 18),
         ("hex", re.compile("[0-9a-f]{16,}"), 0, 16))
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Characters read before a piece of a candidate and in all, and the sizes of the network.
BEFORE, WIDTH, EMBED, SPAN, FILTERS = 16, 56, 6, 5, 16
#: Characters of a piece; as many are read after it as before.
PIECE = WIDTH - 2 * BEFORE


class Network(NamedTuple):
    """Weights, the calibration (slope, shift) of the score, and the least probability to accept."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    calibration: tuple[float, float]
    threshold: float

    def probability(self, contexts: np.ndarray) -> np.ndarray:
        slope, shift = self.calibration
        scores = np.concatenate([_forward(self, contexts[k:k + 512])[0] for k in range(0, len(contexts), 512)])
        return 1 / (1 + np.exp(-np.clip(slope * scores + shift, -50, 50)))


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the known formats, by start and then in the order of KINDS."""
    out = []
    for order, (kind, pattern, group, least) in enumerate(KINDS):
        if kind == "assign" and "=" not in text and ":" not in text:
            continue
        out += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(out)]


def pieces(start: int, end: int) -> list[int]:
    """Where the pieces of a candidate start; together they cover all of it."""
    return [*range(start, end - PIECE, PIECE), max(start, end - PIECE)]


def looks_random(piece: str) -> bool:
    """Whether small letters, capitals and digits alternate as in no ordinary word, or vowels are rare."""
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" for c in piece if c.isalnum()]
    letters = [c for c in piece.lower() if c.isalpha()]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return 4 * changes >= len(kinds) > 0 or len(letters) >= 12 and 4 * sum(c in "aeiouy" for c in letters) < len(letters)


def context(text: str, start: int) -> bytes:
    """The characters around the start of a piece, one byte each; others than ASCII are all the same."""
    before = text[max(0, start - BEFORE):start].rjust(BEFORE)
    return (before + text[start:start + WIDTH - BEFORE].ljust(WIDTH - BEFORE)).encode("ascii", "replace")


def _forward(net: Network, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    windows = np.lib.stride_tricks.sliding_window_view(net.embed[contexts], SPAN, axis=1)
    windows = windows.reshape(len(contexts), WIDTH - SPAN + 1, EMBED * SPAN)
    active = np.maximum(windows @ net.filters + net.bias, 0)
    return active.mean(axis=1) @ net.out[:-1] + net.out[-1], active, windows


def _matrix(contexts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(contexts), dtype=np.uint8).reshape(-1, WIDTH) & 127


def train(labelled: list[tuple[bytes, int]], recall: float = 0.98, epochs: int = 20) -> Network:
    """Fit on (context, 1 for a secret or 0); every fourth pair is held out for calibration and threshold.

    Without both classes among the pairs, the network accepts nothing.
    """
    rng = np.random.default_rng(11)
    net = Network(rng.normal(0, 0.5, (128, EMBED)).astype("f4"), rng.normal(0, 0.3, (EMBED * SPAN, FILTERS)).astype("f4"),
                  np.zeros(FILTERS, "f4"), rng.normal(0, 0.3, FILTERS + 1).astype("f4"), (1.0, 0.0), 2.0)
    truth = np.array([y for _, y in labelled], dtype="f4")
    if len(set(truth[::4])) < 2 or len(set(np.delete(truth, slice(None, None, 4)))) < 2:
        return net
    inputs = _matrix([x for x, _ in labelled])
    held = np.arange(len(truth)) % 4 == 0
    ours = np.flatnonzero(~held)
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in net[:4]]
    step = 0
    for _ in range(epochs):
        rng.shuffle(ours)
        for k in range(0, len(ours), 64):
            rows, step = ours[k:k + 64], step + 1
            scores, active, windows = _forward(net, inputs[rows])
            error = (1 / (1 + np.exp(-np.clip(scores, -50, 50))) - truth[rows]) / len(rows)
            back = (error[:, None] * net.out[:-1])[:, None, :] * (active > 0) / active.shape[1]
            by_window = (back @ net.filters.T).reshape(len(rows), -1, EMBED, SPAN)
            by_embed = np.zeros_like(net.embed)
            for j in range(SPAN):
                np.add.at(by_embed, inputs[rows, j:j + active.shape[1]], by_window[..., j])
            slopes = (by_embed, np.einsum("nwi,nwf->if", windows, back), back.sum(axis=(0, 1)),
                      np.append(error @ active.mean(axis=1), error.sum()))
            for value, slope, (mean, spread) in zip(net[:4], slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                spread += 0.001 * (slope**2 - spread)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    scores, y = _forward(net, inputs[held])[0], truth[held]
    slope, shift = 1.0, 0.0
    for _ in range(300):
        error = 1 / (1 + np.exp(-np.clip(slope * scores + shift, -50, 50))) - y
        slope, shift = slope - 0.05 * float((error * scores).mean()), shift - 0.05 * float(error.mean())
    net = net._replace(calibration=(slope, shift))
    found = np.sort(net.probability(inputs[held][y == 1]))
    # Rounding differs with the number of contexts read at once, so a little less is enough.
    return net._replace(threshold=min(0.5, float(found[int((1 - recall) * len(found))]) - 1e-5))


#: Alphabets of the keys made up for practice, and what some keys start with.
ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_uppercase + string.digits,
             string.ascii_lowercase + string.digits, "0123456789ABCDEF", string.ascii_letters, string.ascii_letters + string.digits + "-_")
PREFIXES = ("", "", "", "", "sk_", "pk-", "key.", "id_", "xo-", "v1.")


def _key(rng: random.Random) -> str:
    return rng.choice(PREFIXES) + "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randrange(14, 56)))


def _name(rng: random.Random, words: list[str]) -> str:
    """A long name as people write it: a path, an address, an identifier, a date or number, a ruler."""
    parts, number = rng.choices(words, k=rng.randrange(2, 7)), str(rng.randrange(10 ** rng.randrange(1, 9)))
    form = rng.randrange(8)
    if form == 0:
        return rng.choice("-=._") * rng.randrange(12, 60)
    if form == 1:
        return "".join(x.capitalize() for x in parts) + rng.choice(("", number))
    if form == 2:
        return f"{parts[0]}-20{rng.randrange(10, 30)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}.{parts[1]}"
    if form == 3:
        return "www." + rng.choice(("", "-")).join(parts[:2]) + ".com/" + "/".join(parts[2:])
    if form == 4:
        return rng.choice("-.").join(str(rng.randrange(10 ** rng.randrange(2, 5))) for _ in range(rng.randrange(3, 6)))
    if form == 5:
        long = "".join(parts) + rng.choice(("", "", "."))
        return long.upper() if rng.random() < 0.7 else long
    parts.insert(rng.randrange(len(parts) + 1), rng.choice(("", number)))
    return rng.choice("/_.-").join(filter(None, parts))


def practice(labelled: list[tuple[bytes, int]], each: int = 4000) -> list[tuple[bytes, int]]:
    """``labelled`` with made-up keys and key-like names between the texts around its ordinary pieces.

    The known formats are few; these teach what a key of any other format looks like.
    Without ordinary pieces nothing is added.
    """
    rng = random.Random(17)
    around = [x.decode("ascii", "replace") for x, y in labelled if not y]
    words = sorted({w for x in around for w in re.findall("[A-Za-z]{3,14}", x)})
    out = list(labelled)
    for label in (0, 1) if words else ():
        for _ in range(each):
            middle = _key(rng) if label else _name(rng, words)
            before = rng.choice(around)[:BEFORE] + rng.choice(("", "", rng.choice(words) + rng.choice("/=.-_")))
            text = f"{before}{middle} {rng.choice(around)[:BEFORE]}"
            out.append((context(text, rng.choice(pieces(len(before), len(before) + len(middle)))), label))
    rng.shuffle(out)
    return out


def labelled_candidates(docs: DataFrame, most: int = 2000) -> list[tuple[bytes, int]]:
    """At most ``most`` pieces of candidates that match a known format, and as many of ordinary text.

    Random-looking pieces without a known format may be secrets or not, so they
    are neither. All texts are searched; those with the least hash of their context are taken.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = ({}, {})
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                spans = known_spans(text)
                for m in CANDIDATE.finditer(text):
                    near = [(a, b) for a, b, _ in spans if a < m.end() and m.start() < b]
                    for at in pieces(m.start(), m.end()):
                        end = min(at + PIECE, m.end())
                        known = any(a < end and at < b for a, b in near)
                        if known or not near and not looks_random(text[at:end]):
                            found = context(text, at)
                            least[known][found] = zlib.crc32(found)
                for label in (0, 1):
                    if len(least[label]) > 4 * most:
                        keep = heapq.nsmallest(most, ((h, x) for x, h in least[label].items()))
                        least[label].clear()
                        least[label].update((x, h) for h, x in keep)
        rows = [(x, h, label) for label in (0, 1) for h, x in
                heapq.nsmallest(most, ((h, x) for x, h in least[label].items()))]
        contexts, hashes, labels = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(contexts, pa.binary()), pa.array(hashes, pa.int64()),
                                          pa.array(labels, pa.int64())], names=["context", "hash", "label"])

    rows = docs.select("text").mapInArrow(run, "context binary, hash long, label long").distinct()
    rows = rows.persist()
    chosen = [r for label in (0, 1) for r in
              rows.where(F.col("label") == label).orderBy("hash", "context").limit(most).collect()]
    rows.unpersist()
    return [(bytes(r.context), r.label) for r in sorted(chosen, key=lambda r: (r.hash, r.context))]


def find_secrets(docs: DataFrame, net: Network) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text); spans as kind, start and end in characters.

    Spans of known formats are always there. ``model`` spans are candidates
    that touch none of them and of which the network accepts a piece. Null and empty texts
    have no spans. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                spans, places, contexts = [], [], []
                for r, text in enumerate(part.column(1)):
                    text = text.as_py() or ""
                    spans.append(known_spans(text))
                    for m in CANDIDATE.finditer(text):
                        if not any(a < m.end() and m.start() < b for a, b, _ in spans[r]):
                            for at in pieces(m.start(), m.end()):
                                places.append((r, m.start(), m.end()))
                                contexts.append(context(text, at))
                if contexts and net.threshold <= 1:
                    accepted = np.flatnonzero(net.probability(_matrix(contexts)) >= net.threshold)
                    for r, start, end in {places[k] for k in accepted}:
                        spans[r].append((start, end, "model"))
                order = {kind: k for k, (kind, *_) in enumerate(KINDS)}
                rows = [[{"kind": kind, "start": a, "end": b} for a, b, kind in
                         sorted(x, key=lambda s: (s[0], order.get(s[2], len(order))))] for x in spans]
                kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.list_(kind))],
                                                 names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_secrets(docs, train(practice(labelled_candidates(docs))))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")
              for kind, *_ in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
