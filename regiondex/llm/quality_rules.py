"""Quality rules: counts of each text, and its distance from typical text of its language.

Two histograms describe a document: its characters by class, and its common
function words. A language's reference is the mean histogram of its long
documents, or of its short ones if it has no others. A document whose histograms lie far from their reference, by Jensen-Shannon
distance, isn't running text. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"
#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = ["the", "of", "and", "to", "in", "a", "is", "der", "die", "und", "den", "von",
                "de", "la", "et", "les", "des", "le", "que", "el", "en", "y", "los"]
#: Character classes; other characters, mostly small letters, are a class of their own.
CLASSES = {"upper": r"\p{Lu}", "digit": r"[0-9]", "symbol": r"[#*$%&|<>]", "mark": r"[.,;:!?'\"()-]",
           "beyond": r"[^\x00-\x7F]"}
#: Documents with fewer words fail.
LEAST_WORDS = 50
#: Languages up to this number have their references broadcast.
FEW_LANGUAGES = 1000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _tail(values: Column, start: int) -> Column:
    return F.slice(values, start, F.greatest(F.size(values), F.lit(1)))


def repeated_words(words: Column, length: int = 3) -> Column:
    """How many words lie in windows of ``length`` words that the same text has twice or more."""
    def windows(all_words: Column) -> Column:
        starts = F.slice(all_words, 1, F.greatest(F.size(all_words) - (length - 1), F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(all_words, i + k) for k in range(1, length))))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Equal windows are neighbours now; a window counts if either neighbour equals it.
        def again(rows: Column) -> Column:
            after = F.zip_with(rows, _tail(rows, 2), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
            def places(same: Column) -> Column:
                either = F.zip_with(same, F.concat(F.array(F.lit(False)), same), lambda a, b: a | b)
                chosen = F.filter(F.zip_with(rows, either, lambda r, e: F.when(e, r["i"])), lambda i: i.isNotNull())
                return F.array_sort(chosen)
            return let(after, places)
        def total(starts: Column) -> Column:
            steps = F.zip_with(starts, _tail(starts, 2), lambda a, b: F.least(F.coalesce(b - a, F.lit(length)), F.lit(length)))
            return F.aggregate(steps, F.lit(0), lambda sum_, step: sum_ + step)
        return let(let(placed, again), total)

    return let(let(words, windows), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _share(counts: Column) -> Column:
    """Counts as shares of their sum; all 0 without any."""
    def divided(c: Column) -> Column:
        return let(F.aggregate(c, F.lit(0).cast("long"), lambda s, x: s + x),
                   lambda total: F.transform(c, lambda x: F.when(total > 0, x / total).otherwise(F.lit(0.0))))
    return let(counts, divided)


def distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance of two lists of shares: 0 when equal, 1 when they have nothing in common."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))
    parts = F.zip_with(left, right, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the base counts and both histograms of every row of ``docs``."""
    text = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    rows = text.select("doc_id", "lang", "text",
                       F.filter(F.split("text", SPACES), lambda w: w != "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    common = F.filter(F.transform("words", F.lower), lambda w: w.isin(COMMON_WORDS))

    def times(word: str) -> Column:
        return F.size(F.filter("common", lambda x: x == word)).cast("long")

    rows = rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        *(F.regexp_count("text", F.lit(pattern)).cast("long").alias(name) for name, pattern in CLASSES.items()),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"), common.alias("common"))
    rest = F.col("word_chars") - sum(F.col(name) for name in CLASSES)
    return rows.select("doc_id", "lang", "n_words", "word_chars", F.col("symbol").alias("n_symbols"), "n_dup_lines",
                       "n_repeat_words", _share(F.array(*CLASSES, rest)).alias("classes"),
                       _share(F.concat(F.array(*map(times, COMMON_WORDS)), F.array(F.col("n_words") - F.size("common")))).alias("common"))


def language_references(measured: DataFrame, long_words: int) -> DataFrame:
    """(lang, ref_classes, ref_common): mean histograms of documents with ``long_words`` words or more.

    A language without any has the mean of those with ``LEAST_WORDS`` or more.
    """
    long_enough = measured.where(F.col("n_words") >= LEAST_WORDS).withColumn("long", F.col("n_words") >= long_words)
    means = []
    for name, n in (("classes", len(CLASSES) + 1), ("common", len(COMMON_WORDS) + 1)):
        means.append(F.array(*(F.avg(F.col(name)[i]) for i in range(n))).alias(f"ref_{name}"))
    return long_enough.groupBy("lang", "long").agg(*means).groupBy("lang").agg(
        *(F.max_by(name, "long").alias(name) for name in ("ref_classes", "ref_common")))


def apply_quality_rules(docs: DataFrame, long_words: int = 150, most_distant: float = 0.18,
                        most_distant_short: float = 0.20) -> DataFrame:
    """Counts, distance and the verdict for every row of ``docs`` (doc_id, text, lang).

    base_failed: fewer than ``LEAST_WORDS`` words, or over half of the words in repeated
    three-word windows. A document also fails if the mean distance of its two
    histograms from its language's reference exceeds ``most_distant``, or
    ``most_distant_short`` if it has fewer than ``long_words`` words: histograms
    of few words lie further from the mean by chance. Null texts count as
    empty; rows without a language form a language of their own. Other columns
    are ignored.
    """
    measured = stored(measures(docs), "measures")
    references = stored(language_references(measured, long_words), "languages")
    if references.count() <= FEW_LANGUAGES:
        references = F.broadcast(references)
    judged = measured.join(references, "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.coalesce((distance(F.col("classes"), F.col("ref_classes"))
                    + distance(F.col("common"), F.col("ref_common"))) / 2, F.lit(0.0)).alias("distance"))
    limit = F.when(F.col("n_words") < long_words, most_distant_short).otherwise(most_distant)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return apply_quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
