"""Quality rules: word statistics, then a likelihood ratio against trusted text.

Two multinomials over hashed n-grams describe the raw corpus and a trusted part
of it. A document's score is the mean log ratio of its n-grams' probabilities,
trusted over raw, so long and short texts compare alike. Text that looks like the
trusted part scores near or above zero; symbol noise, shouting and tables made of
separators score far below. One fixed threshold decides every document.

Everything runs as column expressions. The two models are one array of ``buckets``
weights, whatever the size of the corpus.

Defined cases: a NULL or empty text has no words and fails the base rules; repeated
rows are judged one by one and counted as often as they occur; with no trusted
document the ratio is 0 everywhere and only the base rules decide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.common import WORD_GAP, let, words
from menuscope.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BUCKETS = 1 << 15
MIN_RATIO = -0.35
SMOOTHING = 5.0

_FACTS = "_quality_facts"
_TOKEN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+"
_POSITION_BITS = 30  # no text that fits in a row has more words


def _repeated_words(grams: Column) -> Column:
    """How many words stand in a three-word window found twice or more.

    Each window becomes one number, part of its hash above its position, because
    plain numbers sort fast; neighbours are then compared by their whole hashes. Where
    different windows share that part, which long texts have, whole hashes are sorted.
    """

    def covered(order: Column) -> Column:
        def same(one: Column, other: Column) -> Column:
            return F.coalesce(F.get(grams, one) == F.get(grams, other), F.lit(False))

        twins = F.filter(order, lambda p, i: same(p, F.get(order, i - 1)) | same(p, F.get(order, i + 1)))
        spread = F.transform(twins, lambda p: F.array(*[p + k for k in range(3)]))
        return F.size(F.array_distinct(F.flatten(spread)))

    def part(h: Column) -> Column:
        return F.shiftleft(h, _POSITION_BITS)

    low = (1 << _POSITION_BITS) - 1
    by_part = F.sort_array(F.transform(grams, lambda h, i: part(h).bitwiseOR(i.cast("long"))))
    by_hash = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    windows, parts = F.size(F.array_distinct(grams)), F.size(F.array_distinct(F.transform(grams, part)))
    return (
        F.when(windows == F.size(grams), 0)
        .when(windows == parts, let(F.transform(by_part, lambda e: e.bitwiseAND(low).cast("int")), covered))
        .otherwise(let(F.transform(by_hash, lambda e: e["at"]), covered))
    )


def _word_facts(text: Column) -> Column:
    """The word statistics of one text as a struct."""

    def with_words(w: Column) -> Column:
        grams = F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
        )
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            let(grams, _repeated_words).cast("long").alias("n_repeat_words"),
        )

    return let(words(text), with_words)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Hashed tokens and pairs of neighbouring tokens of a text, the last token
    paired with nothing. Letters and punctuation are separate tokens, so noise glued to unseen
    words is still recognised."""

    def pairs(t: Column) -> Column:
        return F.concat(
            F.transform(t, lambda x: F.pmod(F.hash(x), F.lit(buckets))),
            F.transform(t, lambda x, i: F.pmod(F.hash(x, F.get(t, i + 1)), F.lit(buckets))),
        )

    return let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), F.lit(0)), pairs)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled good and not toxic in all their labels."""
    return (
        labels.where("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("q"), F.max(F.coalesce("toxic", F.lit(0))).alias("t"))
        .where("q = 1 and t = 0")
        .select(F.col("doc_id").alias("_trusted_id"))
    )


def fit_ratio(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of trusted to raw probability for each bucket.

    A bucket's trusted count is compared with the count it would have by its share of
    the raw corpus, both smoothed, so n-grams too rare to tell weigh next to nothing.
    The raw counts cover every document, the trusted counts every trusted one. Both sides
    are shuffled by id once, at every size.
    """
    counts = (
        docs.select("doc_id", "text")
        .join(trusted_ids(labels).hint("merge"), F.col("doc_id") == F.col("_trusted_id"), "left")
        .select(F.col("_trusted_id").isNotNull().alias("good"), F.explode(ngram_buckets(F.col("text"), buckets)).alias("bucket"))
        .groupBy("good", "bucket")
        .count()
        .collect()
    )
    raw, good = [0] * buckets, [0] * buckets
    for row in counts:
        raw[row.bucket] += row["count"]
        if row.good:
            good[row.bucket] += row["count"]
    share = sum(good) / max(1, sum(raw))
    return [math.log((g + SMOOTHING) / (r * share + SMOOTHING)) for g, r in zip(good, raw, strict=True)]


def likelihood_ratio(text: Column, weights: list[float]) -> Column:
    """Mean log ratio over the n-grams of a text; 0 for a text without any."""
    table = F.split(F.lit(" ".join(f"{w:.5g}" for w in weights)), " ").cast("array<double>")
    return let(
        ngram_buckets(text, len(weights)),
        lambda g: F.aggregate(g, F.lit(0.0), lambda total, b: total + F.get(table, b)) / F.greatest(F.size(g), F.lit(1)),
    )


def judge(docs: DataFrame, weights: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with a struct column of statistics and the verdict ``kept``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.withColumn(_FACTS, _word_facts(text))
    n_words, repeated = F.col(f"{_FACTS}.n_words"), F.col(f"{_FACTS}.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    ratio = F.when(~failed, likelihood_ratio(text, weights))
    return facts.withColumn(
        _FACTS,
        F.struct(
            n_words.alias("n_words"),
            F.col(f"{_FACTS}.word_chars").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _repeated_lines(text).alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            failed.alias("base_failed"),
            ratio.alias("ratio"),
        ),
    ).withColumn(_FACTS, F.col(_FACTS).withField("kept", F.coalesce(F.col(f"{_FACTS}.ratio") >= min_ratio, F.lit(False))))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged = judge(docs, fit_ratio(docs, labels))
    return judged.where(F.col(f"{_FACTS}.kept")).select(*[f"`{c}`" for c in docs.columns])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = fit_ratio(docs, read_table(spark, tables_dir, "labels"))
    facts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"]
    return judge(docs, weights).select("doc_id", *[f"{_FACTS}.{c}" for c in facts])
