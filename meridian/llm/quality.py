"""Document quality rules: repetition counts and a hashed n-gram likelihood ratio against trusted text.

The ratio compares two multinomials over hashed word n-grams: one counted on trusted
documents, one on the whole raw corpus. A document's score is the mean log ratio of its
n-grams, so its length does not matter, and one fixed threshold judges every document.
Each half of the documents is judged by the counts of the other half: a document's own words do
not speak for it, and the verdicts do not depend on how large the corpus is.
Everything runs as DataFrame expressions: one pass counts the hash buckets, a second
scores every document. Texts are shuffled only in the first, and only when the trusted ids
are too many to send to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import let, pin, spaced_words
from meridian.operators.joins import small_side

# Hash buckets of the n-gram counts of each half: the only table that every task receives (10 MB).
BUCKETS = 1 << 18
# Up to this many trusted ids travel to the texts.
TRUSTED_IDS = 1_000_000
# A document whose mean log ratio is lower reads unlike the trusted text.
MIN_SCORE = -0.25


def grams(docs: DataFrame) -> DataFrame:
    """One row per word of the array column ``_words``: the word and its one- and two-word hash buckets."""
    at = docs.select("*", F.posexplode("_words").alias("_at", "_word"))
    pair = F.get("_words", F.col("_at") + 1)
    return at.withColumn(
        "_buckets",
        F.array(F.pmod(F.xxhash64("_word"), F.lit(BUCKETS)), F.pmod(F.xxhash64("_word", pair), F.lit(BUCKETS))),
    ).drop("_words")


def half_of(text: Column) -> Column:
    """0 or 1: the half that a text belongs to. Equal texts are in the same half."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def _place(half: Column, bucket: Column) -> Column:
    """One number for half and bucket: a join on it needs a fraction of the memory of one on both."""
    return 2 * bucket + half


def gram_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The log ratio trusted / raw of hash buckets, for each half by the counts of the other: (place, weight).

    ``docs`` has (doc_id, text), ``trusted`` the ids of documents known to be good. The
    counts cover all documents. Without trusted documents every ratio is 0. There are at most
    2 x ``BUCKETS`` rows, at the ``place`` of half and bucket; one that the other half lacks is neutral.
    """
    known = pin(trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct())
    known, _ = small_side(known.withColumn("_good", F.lit(1)), max_rows=TRUSTED_IDS)
    counts = pin(
        grams(docs.join(known, "doc_id", "left").select("_good", half_of(F.col("text")).alias("_half"), spaced_words(F.col("text")).alias("_words")))
        .select("_good", "_half", F.explode("_buckets").alias("bucket"))
        .groupBy("_half", "bucket")
        .agg(F.count(F.lit(1)).alias("raw"), F.count("_good").alias("good"))
    )
    totals = counts.groupBy("_half").agg((F.sum("good") / F.sum("raw")).alias("share"))
    # Compared with the count expected if trusted text were like the rest; one added to both keeps rare grams neutral.
    ratio = F.log((F.col("good") + 1) / (F.col("raw") * F.col("share") + 1))
    return counts.join(F.broadcast(totals), "_half").select(_place(1 - F.col("_half"), F.col("bucket")).alias("place"), ratio.alias("weight"))


def repeated_words(words: Column) -> Column:
    """Words lying in five-word windows that occur at least twice in the document, first occurrence included."""

    def join_hashes(a: Column, b: Column, ahead: int) -> Column:
        """Hashes of neighbouring pieces: ``a`` at each place with ``b`` at ``ahead`` places further."""
        return F.zip_with(a, F.slice(b, ahead + 1, F.greatest(F.size(b) - ahead, F.lit(0))), lambda x, y: F.xxhash64(x, y))

    def windows(single: Column) -> Column:
        four = let(join_hashes(single, single, 1), lambda two: join_hashes(two, two, 2))
        return F.slice(join_hashes(four, single, 4), 1, F.size(single) - 4)

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, k: F.least(F.lit(5), F.coalesce(F.get(starts, k + 1) - p, F.lit(5))))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    def repeats(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        marked = let(
            placed,
            lambda s: F.transform(
                s,
                lambda x, k: F.when((x["h"] == F.get(s, k + 1)["h"]) | (x["h"] == F.get(s, k - 1)["h"]), x["i"]),
            ),
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), let(F.array_sort(F.array_compact(marked)), covered)
        ).otherwise(F.lit(0))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > 5, let(let(hashed, windows), repeats)).otherwise(F.lit(0)).cast("long")


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the likelihood-ratio ``score``.

    ``base_failed`` marks documents of under ten words or with over 20 % of their words in
    repeated five-word windows; every other document is kept when its mean log ratio
    reaches ``MIN_SCORE``. Null and empty texts have no words and fail. Repeated rows are
    judged alike, each with a row of its own.
    """
    docs = docs.select("doc_id", "text")
    weights = gram_weights(docs, trusted)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("_row"),
        half_of(F.col("text")).alias("half"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        spaced_words(F.col("text")).alias("_words"),
    ).withColumn("n_repeat_words", repeated_words(F.col("_words")))
    # An empty text keeps its row with one null word. The partial sums of a document meet in
    # the task that reads it, so one small row per document is shuffled.
    one = F.when(F.size("_words") == 0, F.array(F.lit(None).cast("string"))).otherwise(F.col("_words"))
    per_gram = grams(counted.withColumn("_words", one)).select("*", F.posexplode("_buckets").alias("_order", "bucket"))
    first = (F.col("_order") == 0) & F.col("_word").isNotNull()
    judged = (
        per_gram.withColumn("place", _place(F.col("half"), F.col("bucket")))
        .join(F.broadcast(weights), "place", "left")  # at most 2 x BUCKETS rows
        .groupBy("doc_id", "_row", "n_symbols", "n_dup_lines", "n_repeat_words")
        .agg(
            F.count_if(first).alias("n_words"),
            F.coalesce(F.sum(F.when(first, F.char_length("_word"))), F.lit(0)).cast("long").alias("word_chars"),
            F.avg(F.coalesce("weight", F.lit(0.0))).alias("score"),
        )
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.coalesce("score", F.lit(0.0)) >= MIN_SCORE)).alias("kept"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled as good text."""
    return labels.where(F.col("quality") == 1).select("doc_id")
