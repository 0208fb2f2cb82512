"""BPE encoding and decoding of whole texts, in parallel also within a long text.

White space always ends a token, so words are encoded once each and put
together. A long text is halved again and again wherever the middle falls,
also inside a word; Spark encodes the pieces in parallel. Where two pieces
meet, a window around the join is encoded anew and grown until its first and
last tokens are those that both pieces have at the same places: from there on,
the pieces' own tokens are those of the whole text.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regiondex.llm.words import text_slices

#: Texts of more characters are halved into pieces of at most this many.
PIECE = 32768
#: Words whose tokens a worker remembers at a time.
REMEMBERED = 500_000
#: Tokens that a window and a piece must share at either end.
SAME = 3


class Tokens(NamedTuple):
    """Token ids with the characters, from and to, that each covers."""

    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray


@cache
def load(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding, and without threads beside those of Spark."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_piece(tokenizer: Tokenizer, text: str, offset: int = 0) -> Tokens:
    found = tokenizer.encode(text, add_special_tokens=False)
    places = np.array(found.offsets, dtype=np.int64).reshape(-1, 2) + offset
    return Tokens(np.array(found.ids, dtype=np.uint32), places[:, 0], places[:, 1])


def join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, start: int, cut: int, end: int) -> Tokens:
    """The tokens of text[start:end] from those of text[start:cut] and text[cut:end]."""
    reach = 32
    while True:
        i = int(np.searchsorted(left.start, cut - reach))
        # Several tokens may share one character; a window can't begin between them.
        while 0 < i < len(left.ids) and left.end[i - 1] > left.start[i]:
            i -= 1
        j = int(np.searchsorted(right.end, cut + reach, side="right"))
        while 0 < j < len(right.ids) and right.end[j - 1] > right.start[j]:
            j += 1
        whole_left, whole_right = cut - reach <= start or i == 0, cut + reach >= end or j == len(right.ids)
        a = start if whole_left else int(left.start[min(i, len(left.ids) - 1)])
        b = end if whole_right else int(right.end[max(j - 1, 0)])
        i, j = 0 if whole_left else i, len(right.ids) if whole_right else j
        middle = encode_piece(tokenizer, text[a:b], a)
        first = whole_left or len(left.ids) - i > SAME and all(
            np.array_equal(x[i:i + SAME], y[:SAME]) for x, y in zip(left, middle, strict=True))
        last = whole_right or j > SAME and all(
            np.array_equal(x[j - SAME:j], y[-SAME:]) for x, y in zip(right, middle, strict=True))
        if first and last:
            return Tokens(*(np.concatenate([x[:i], y, z[j:]]) for x, y, z in zip(left, middle, right, strict=True)))
        reach *= 2


def cuts(length: int, piece: int) -> list[int]:
    """Where a text of ``length`` characters is halved until no part is longer than ``piece``."""
    parts = 1
    while length > piece * parts:
        parts *= 2
    return [length * k // parts for k in range(parts + 1)]


def join_all(tokenizer: Tokenizer, text: str, pieces: list[Tokens], bounds: list[int]) -> Tokens:
    """Join neighbours, then the joined ones, up to the whole text."""
    while len(pieces) > 1:
        pieces = [join(tokenizer, text, pieces[k], pieces[k + 1], bounds[k], bounds[k + 1], bounds[k + 2])
                  for k in range(0, len(pieces), 2)]
        bounds = bounds[::2]
    return pieces[0]


class WordEncoder:
    """Ids of texts, little-endian in 4 bytes each, and their decoded texts; remembers the words it has seen."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.ids, self.decoded = tokenizer, {}, {}

    def encode(self, texts: list[bytes]) -> tuple[list[bytes], list[str]]:
        split = [text.split() for text in texts]
        words = set().union(*split)
        new = list(words - self.ids.keys())
        if len(self.ids) + len(new) > REMEMBERED:
            self.ids, self.decoded, new = {}, {}, list(words)
        found = [x.ids for x in self.tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)]
        self.ids.update((word, struct.pack(f"<{len(x)}I", *x)) for word, x in zip(new, found, strict=True))
        ids = [b"".join(map(self.ids.__getitem__, words)) for words in split]
        if self.tokenizer.decoder is not None:
            return ids, _decoded(self.tokenizer, ids)
        # Without a decoder, a decoded text is its tokens with a space between them, so words can be put together.
        self.decoded.update(zip(new, self.tokenizer.decode_batch(found, skip_special_tokens=False), strict=True))
        return ids, [" ".join(filter(None, map(self.decoded.__getitem__, words))) for words in split]


def _decoded(tokenizer: Tokenizer, ids: list[bytes]) -> list[str]:
    return tokenizer.decode_batch([np.frombuffer(x, dtype="<u4").tolist() for x in ids], skip_special_tokens=False)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, piece: int = PIECE) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text).

    ids are those of the tokenizer file for the whole text, as little-endian
    unsigned 32-bit integers; decoded is the text that they stand for. The
    tokenizer must end every token at white space. Null and empty texts have no
    ids. Equal long texts are encoded once. Other columns are ignored.
    """
    schema = "doc_id long, ids binary, decoded string"

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(load(tokenizer_file))
        for batch in batches:
            for row, end, data, at in text_slices(batch.column(1)):
                raw = data.tobytes()
                ids, decoded = encoder.encode([raw[a:b] for a, b in zip(at[:-1], at[1:], strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(ids, pa.binary()),
                     pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    def halved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                bounds = cuts(len(text), piece)
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    yield pa.RecordBatch.from_pydict({"key": [key], "k": [k], "start": [a], "part": [text[a:b]]})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_file)
        for batch in batches:
            for n in range(batch.num_rows):
                found = encode_piece(tokenizer, batch.column("part")[n].as_py(), batch.column("start")[n].as_py())
                row = batch.slice(n, 1)
                for name, values in zip(("ids", "starts", "ends"), found, strict=True):
                    row = row.append_column(name, pa.array([values.astype("<u4").tobytes()], pa.binary()))
                yield row

    def joined(table: pa.Table) -> pa.Table:
        tokenizer = load(tokenizer_file)
        rows = table.sort_by("k").to_pylist()
        text = "".join(x["part"] for x in rows)
        pieces = [Tokens(np.frombuffer(x["ids"], "<u4"), *(np.frombuffer(x[n], "<u4").astype(np.int64)
                                                          for n in ("starts", "ends"))) for x in rows]
        whole = join_all(tokenizer, text, pieces, [x["start"] for x in rows] + [len(text)])
        ids = whole.ids.astype("<u4").tobytes()
        return pa.table({"key": [rows[0]["key"]], "ids": pa.array([ids], pa.binary()),
                         "decoded": _decoded(tokenizer, [ids])})

    rows = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > piece, F.lit(False))
    long_rows = rows.where(is_long).withColumn("key", F.sha2("text", 256))
    parts = (long_rows.groupBy("key").agg(F.min("text").alias("text"))
             .mapInArrow(halved, "key string, k long, start long, part string"))
    texts = (parts.repartition("key", "k")
             .mapInArrow(encoded, "key string, k long, start long, part string, ids binary, starts binary, ends binary")
             .groupBy("key").applyInArrow(joined, "key string, ids binary, decoded string"))
    return rows.where(~is_long).mapInArrow(short, schema).unionByName(
        long_rows.select("doc_id", "key").join(texts, "key").select("doc_id", "ids", "decoded"))


def encode_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    tokenizer_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
