"""Pipeline stages on repeated rows and rows without an id. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, source string"


def test_near_copies_keep_one_of_repeated_rows(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (1, one), (2, one + " more"), (None, two), (None, two), (None, three), (4, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (None, two), (None, three), (4, None)], key=str)


def test_mix_takes_rows_without_id_and_repeated_rows_within_the_budget(spark, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    ids = [*range(40), 5, None, None, None]
    docs = spark.createDataFrame([(i, "w " * 10, None if i == 7 else "s") for i in ids], DOCS)
    mixed = corpus_pipeline.mix_to_targets(spark, docs, str(tmp_path)).collect()
    assert sum(r.doc_id is None for r in mixed) in (3, 6)
    assert sum(r.doc_id == 5 for r in mixed) in (2, 4)
    assert abs(len(mixed) - 1.5 * len(ids)) <= 3


CLASHING = DOCS + ", epoch int, times int, _id string, row long, count long, tags map<string,int>, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents of every kind with clashing extra columns, and the other tables that the stages read."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(3)
    known = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(150)]

    def prose(n):
        return " ".join(rng.choices(known, k=n))

    item = prose(20)
    texts = {i: prose(60) for i in range(40)}
    texts |= {50: "too short", 51: "again and again " * 20, 52: None, 53: "", 60: f"{prose(50)} {item} {prose(50)}"}
    texts |= {61: texts[1] + " more", 62: texts[2], 70: f"{prose(40)} password: hunter2hunter2"}  # a made-up password
    rows = [*texts.items(), (None, "short"), (None, prose(60)), (None, f"{prose(50)} {item} {prose(50)}"), (5, texts[5])]
    docs = spark.createDataFrame([(i, t, "ab"[(i or 0) % 2], 7, 7, "x", 7, 7, {"k": 1}, len(t or "")) for i, t in rows], CLASHING)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_drop_what_they_reject_and_keep_all_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = corpus_pipeline.keep_good_text(spark, docs, tables)
    assert {r.doc_id for r in good.collect()} == {*range(40), 60, 61, 62, 70, None}
    assert "short" not in {r.text for r in good.collect()}  # rejected although it has no id
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, tables)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in docs.collect()} - {60}
    assert clean.where("doc_id IS NULL").count() == 2
    once = corpus_pipeline.drop_near_copies(spark, docs, tables)
    assert {r.doc_id for r in once.collect()} == {r.doc_id for r in docs.collect()} - {61, 62}
    assert once.where("doc_id = 5").count() == 1
    safe = corpus_pipeline.redact_secrets(spark, docs, tables)
    assert safe.count() == docs.count() and safe.where("text LIKE '%hunter2%'").count() == 0
    for kept in (good, clean, once, safe):
        assert kept.dtypes == docs.dtypes


def test_whole_pipeline(spark, tables):
    mix = corpus_pipeline.run(spark, tables)
    assert mix.columns == ["doc_id", "text", "source", "times", "_id", "row", "count", "tags", "n_chars", "epoch"]
    found = {r.doc_id for r in mix.collect()}
    assert found <= {*range(40), 70, None} and len(found) > 30
    assert mix.agg({"epoch": "min"}).first()[0] == 1
