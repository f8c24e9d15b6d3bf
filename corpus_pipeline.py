"""Corpus preparation pipeline: quality rules, near copies, benchmark text, secrets, source mix.

Each stage takes the documents that its predecessor kept and works on all of them. Its
output is written as Parquet under the shared checkpoint folder and read again, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.llm import decontaminate, jaccard, mixing, quality, secrets
from meridian.llm.common import pin, read_table
from meridian.operators.joins import small_side
from meridian.session import work_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, text, source, row): whole rows in one column, so no name of theirs can clash.

    A row without an id gets one made from its text, which tells it from other such rows.
    """
    made_up = F.xxhash64(F.lit("row without id"), "text")
    return docs.select(F.coalesce("doc_id", made_up).alias("doc_id"), "text", "source", F.struct("*").alias("row"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs``, keyed, whose ids are not ``rejected``. These are sent to the texts while they are few."""
    few, _ = small_side(pin(rejected.select("doc_id").distinct()), max_rows=1_000_000)
    return docs.join(few, "doc_id", "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject.

    Null and empty texts are rejected. Of rows that repeat an id, all go if one is rejected.
    """
    docs = _keyed(docs)
    trusted = quality.trusted_documents(read_table(spark, sf_dir, "labels"))
    return _without(docs, quality.judge_quality(docs, trusted).where(~F.col("kept"))).select("row.*")


def _has_map(kind: T.DataType) -> bool:
    return "map<" in kind.simpleString() or "variant" in kind.simpleString()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that repeat an id one stays, of rows without an id one for each different text.
    Documents without words are copies of nothing and stay.
    """
    ordered = [f"row.`{field.name}`" for field in docs.schema if not _has_map(field.dataType)]
    docs = _keyed(docs)
    groups = jaccard.near_copies(docs, jaccard.Similarity(words=5, percent=80))
    kept = _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))
    often = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    often, _ = small_side(pin(often), max_rows=1_000_000)
    repeated = kept.join(often, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by("row", F.struct(*ordered)).alias("row"))
    return kept.join(often, "doc_id", "left_anti").select("row").unionByName(repeated.select("row")).select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more is benchmark text.

    Documents without words stay. Of rows that repeat an id, all go if one is contaminated.
    """
    docs = _keyed(docs)
    found = decontaminate.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated")).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays, null texts stay null."""
    clean = docs.withColumn("text", secrets.redacted(F.col("text"), secrets.train_network(docs)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's budget takes it, numbered by ``epoch``.

    Rows that repeat an id within a source are taken equally often. A column ``epoch`` that the
    documents already have is replaced.
    """
    others = [f"row.`{name}`" for name in docs.columns if name != "epoch"]
    docs = _keyed(docs)
    taken = mixing.mix_sources(docs, mixing.label_quality(read_table(spark, sf_dir, "labels")))
    times = taken.groupBy("doc_id", F.col("source").alias("from")).agg(F.max("times").alias("times")).where("times > 0")
    mixed = docs.join(times, "doc_id").where(F.col("source").eqNullSafe(F.col("from")))
    return mixed.select(*others, F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("epoch"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; returns the mix."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
