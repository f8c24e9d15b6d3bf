"""Benchmark decontamination with a positional inverted index over the training text.

A benchmark phrase is looked up from its rarest word. The index keeps, for those words
only, one posting per occurrence in the training text: the document, the place and the words
around it. The other words of an item are then intersected at their own offsets, so an exact phrase is a run of agreeing places, and a
near match is a set of phrase words standing close together in any order.

Word frequencies come from all documents. Texts stay where they are read unless the postings
outgrow a broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import let, pin
from meridian.operators.joins import small_side

# Words: runs of ASCII digits and letters and of all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Consecutive item words that make a phrase.
PHRASE = 13
# Index terms sent to every task at once; a larger benchmark is searched in several blocks.
TERMS_PER_BLOCK = 50_000
# Postings of up to this many documents travel to the texts; beyond it the texts are shuffled to them.
POSTING_DOCUMENTS = 500_000


def plain_words(text: Column) -> Column:
    """The words of ``text`` with A-Z lower-cased; none for null. Other letters keep their case."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_phrases(benchmark: DataFrame, phrase: int = PHRASE) -> DataFrame:
    """Every item (``item_id``, ``item_words``) with the places of its phrases: (``phrase_at``, ``width``).

    An item of fewer words than a phrase is one phrase; an item without words has none.
    """
    items = benchmark.select(F.col("item_id"), plain_words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
    items = items.distinct().withColumn("width", F.least(F.size("item_words"), F.lit(phrase)))
    return items.withColumn("phrase_at", F.explode(F.sequence(F.lit(0), F.size("item_words") - F.col("width"))))


def index_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The rarest word of every phrase: (term, item_id, item_at, item_words, width, phrases).

    ``phrases`` lists the starts of the item's phrases that the word stands for.
    Rarity is the number of occurrences in all of ``docs``. Phrases with a word that the
    documents never use cannot occur and get no term.
    """
    words = phrases.select(
        "item_id", "item_words", "width", "phrase_at", F.explode(F.sequence(F.col("phrase_at"), F.col("phrase_at") + F.col("width") - 1)).alias("item_at")
    ).withColumn("term", F.get("item_words", "item_at"))
    vocabulary = pin(words.select("term").distinct())
    counts = [
        docs.select(F.explode(plain_words(F.col("text"))).alias("term")).join(F.broadcast(block), "term").groupBy("term").count()
        for block in blocks_of(vocabulary, F.col("term"))
    ]
    seen = words.join(reduce(DataFrame.unionByName, counts), "term", "left")
    rarest = seen.groupBy("item_id", "item_words", "width", "phrase_at").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "item_at", "term")).alias("rarest")
    )
    return (
        rarest.where(F.col("rarest.count") > 0)
        .groupBy("rarest.term", "item_id", "rarest.item_at", "item_words", "width")
        .agg(F.collect_set("phrase_at").alias("phrases"))
    )


def blocks_of(rows: DataFrame, key: Column) -> list[DataFrame]:
    """``rows`` cut by ``key`` into blocks of about ``TERMS_PER_BLOCK``, each small enough to send to every task."""
    n = -(-rows.count() // TERMS_PER_BLOCK) or 1
    return [rows.where(F.pmod(F.xxhash64(key), F.lit(n)) == i) for i in range(n)]


def postings(docs: DataFrame, terms: DataFrame, phrase: int = PHRASE, near: int = 0) -> DataFrame:
    """Occurrences of index terms, aligned with their items and intersected with the items' other words.

    One row per occurrence that lies in a whole phrase of the item: ``hits`` lists the
    document places where such phrases start, ``width`` their length. With ``near`` above 0,
    occurrences count too that have all words of a phrase around them, in any order: none
    further away than the phrase is long, plus ``near`` words. These have empty ``hits``.
    """

    def phrases_at(doc_words: Column, item_words: Column, first: Column, width: Column) -> Column:
        """Starts, counted from ``first``, of runs of at least ``width`` agreeing places."""
        same = F.array_join(F.zip_with(doc_words, item_words, lambda a, b: F.when(a == b, "1").otherwise("0")), "")
        return let(
            same,
            lambda s: F.transform(
                F.filter(
                    F.sequence(F.lit(0), F.greatest(F.char_length(s) - width, F.lit(0))),
                    lambda k: F.substring(s, k + 1, width) == F.repeat(F.lit("1"), width),
                ),
                lambda k: k + first,
            ),
        )

    found = [
        docs.select("doc_id", F.posexplode(plain_words(F.col("text"))).alias("at", "term"))
        .join(F.broadcast(block), "term")
        .select("doc_id", "at", "term")
        for block in blocks_of(terms.select("term").distinct(), F.col("term"))
    ]
    listed = pin(reduce(DataFrame.unionByName, found)).groupBy("doc_id").agg(F.collect_set(F.struct("term", "at")).alias("found"))
    listed, _ = small_side(listed, max_rows=POSTING_DOCUMENTS)
    few, _ = small_side(terms)
    # Only the neighbourhood that a phrase around the index term can cover leaves the document's row.
    reach = phrase - 1 + near
    around = let(
        plain_words(F.col("text")),
        lambda words: F.transform(
            "found",
            lambda f: F.struct(
                f["term"].alias("term"),
                f["at"].alias("at"),
                F.slice(words, F.greatest(f["at"] - reach, F.lit(0)) + 1, F.least(f["at"], F.lit(reach)) + reach + 1).alias("around"),
            ),
        ),
    )
    placed = docs.join(listed, "doc_id").select("doc_id", F.inline(around)).join(few, "term")
    back = F.least("at", "item_at", F.lit(phrase - 1))
    skip = F.least("at", F.lit(reach)) - back
    far = F.col("width") - 1 + near
    before = F.least("at", far)
    close = let(
        F.slice("around", F.least("at", F.lit(reach)) - before + 1, before + far + 1),
        lambda words: F.exists(
            "phrases", lambda p: F.size(F.array_except(F.slice("item_words", p + 1, F.col("width")), words)) == 0
        ),
    )
    return placed.select(
        "doc_id",
        "item_id",
        "width",
        phrases_at(
            F.slice("around", skip + 1, back + phrase),
            F.slice("item_words", F.col("item_at") - back + 1, back + phrase),
            F.col("at") - back,
            F.col("width"),
        ).alias("hits"),
        (close if near else F.lit(False)).alias("close"),
    ).where((F.size("hits") > 0) | F.col("close"))


def contamination(docs: DataFrame, benchmark: DataFrame, phrase: int = PHRASE, near: int = 0) -> DataFrame:
    """Per document: words, words inside benchmark phrases, the items found and whether it is contaminated.

    ``contaminated`` means that at least a twentieth of the words lie in phrases of the
    benchmark. ``items`` lists the items' ids as sorted text; ``near_items`` those with a
    near match only (see :func:`postings`). Null or empty texts have no words and are clean.
    Rows that repeat a ``doc_id`` share the places found in any of them; items without an
    id mark words but are not listed.
    """
    docs = docs.select("doc_id", "text")
    terms = pin(index_terms(docs, benchmark_phrases(benchmark, phrase)))
    matches = pin(postings(docs, terms, phrase, near))
    spans = F.array_sort(F.flatten(F.collect_set(F.transform("hits", lambda h: F.struct(h.alias("at"), F.col("width").alias("width"))))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["at"] + s["width"] - F.greatest(s["at"], a["upto"]), F.lit(0))).alias("n"),
            F.greatest(a["upto"], s["at"] + s["width"]).alias("upto"),
        ),
        lambda a: a["n"],
    )
    exact = F.size("hits") > 0
    per_doc = matches.groupBy("doc_id").agg(
        covered.cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(exact, F.col("item_id").cast("string")))).alias("items"),
        F.array_sort(F.collect_set(F.when(~exact, F.col("item_id").cast("string")))).alias("near"),
    )
    counted = docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    none = F.array().cast("array<string>")
    return counted.join(per_doc, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("near", "items"), none).alias("near_items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
