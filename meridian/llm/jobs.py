"""Corpus jobs: each takes the session and the folder of tables and returns its full result."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import (
    decontaminate,
    jaccard,
    language,
    licenses,
    merkle,
    mixing,
    passages,
    quality,
    secrets,
    toxicity,
    urls,
    warc,
    whitening,
)
from meridian.llm.common import read_table
from meridian.session import work_dir

# Words that an edited benchmark phrase may have gained.
NEAR_WORDS = 5


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdict of every document, judged against the documents labelled good."""
    return quality.judge_quality(
        read_table(spark, base, "documents"), quality.trusted_documents(read_table(spark, base, "labels"))
    )


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies of every document: three-word shingle sets at least 90 % alike."""
    return jaccard.near_copies(read_table(spark, base, "documents"), jaccard.Similarity(words=3, percent=90))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is benchmark text, with a digest of the items found.

    ``near_items`` names the items of which only an edited phrase occurs: all its words, in any
    order, each at most the phrase's length and ``NEAR_WORDS`` words away from its rarest word.
    """
    found = decontaminate.contamination(
        read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), near=NEAR_WORDS
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.array_join("near_items", ",").alias("near_items"),
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    labels = read_table(spark, base, "labels")
    mixed = mixing.mix_sources(read_table(spark, base, "documents"), mixing.label_quality(labels))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "times")


def secret_findings(spark: SparkSession, base: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, base, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, base, "documents")
    held = _fold(F.col("doc_id"), 4) == 2
    found = language.identify_languages(docs, docs.where(~held))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document with its offending spans; a third of the documents is held out of training."""
    held = _fold(F.col("doc_id"), 3) == 1
    found = toxicity.score_toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels").where(~held))
    return found.select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans"
    )


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return urls.judge_urls(read_table(spark, base, "pages"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License notices found in the documents."""
    return licenses.find_licenses(read_table(spark, base, "documents"))


def shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents that share long passages with others, and which document keeps each passage."""
    return passages.repeated_passages(read_table(spark, base, "documents"))


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every page as its record in a web archive gives it back: payload length and digest, and which page holds the payload."""
    pages = read_table(spark, base, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    folder = work_dir(spark, f"archive-{uuid.uuid4().hex}")
    warc.write_archives(pages, folder)
    return warc.archived_pages(warc.read_archives(spark, folder, payloads=False))


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """A Merkle proof for every document, tried on a copy of which half the texts have lost their line breaks.

    ``verified`` is false for exactly the documents that the copy changes.
    """
    docs = read_table(spark, base, "documents")
    joined = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))

    def digest(text: Column) -> Column:
        return merkle.row_digest([*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text])

    leaves = docs.select(
        "doc_id", "source", digest(F.col("text")).alias("leaf"), digest(F.coalesce(joined, F.col("text"))).alias("found")
    )
    return merkle.merkle_proofs(leaves).drop("proof")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding in the coordinates of the 32 strongest principal components, whitened."""
    found = whitening.whiten(read_table(spark, base, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
