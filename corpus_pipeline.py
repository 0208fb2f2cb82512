"""From raw documents to token ids: filter, deduplicate, decontaminate, pseudonymize, encode.

Each stage takes (spark, docs, folder) and works on what the one before it
kept; its result is written as Parquet and read again. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.llm.bpe import encode_and_decode
from regiondex.llm.decontamination import decontaminate
from regiondex.llm.near_duplicates import near_duplicates
from regiondex.llm.pseudonyms import pseudonymize, secret_key
from regiondex.llm.quality_rules import apply_quality_rules
from regiondex.llm.storage import new_folder, temporary_tables, written
from regiondex.sources.folders import remove_own


def _only(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents of which ``verdicts`` (doc_id, kept) keeps every row.

    Rows that share a doc_id go or stay together. Those without one can't be told
    apart and stay.
    """
    rejected = verdicts.where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _only(docs, apply_quality_rules(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest doc_id."""
    return _only(docs, near_duplicates(docs)).dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and n_chars to match."""
    clean = pseudonymize(docs.select(F.struct("*").alias("row"), "text"), secret_key(spark))
    own = ("text", "n_chars")
    return clean.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in own), "text",
                        F.length("text").cast("long").alias("n_chars")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of all documents; ids as little-endian unsigned 32-bit integers."""
    found = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("personal data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Only the last stage's table stays; each other one goes once the next is written.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    earlier = None
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            docs = written(stage(spark, docs, folder), path)
        if earlier:
            remove_own(spark, earlier)
        earlier = path
    return docs
