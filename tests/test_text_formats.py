"""Text formats at their edges: long and escaped literals, wide CSV files, blanks around values."""

from __future__ import annotations

import ast

from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.literals import literal_get
from meridian.sources.csv import read_csv, read_csv_by_header, write_csv


def test_dict_literals_agree_with_python(spark):
    texts = [
        r"""{"k": "it's\xa0x"}""",
        r"""{"k": "ends with a backslash \\"}""",
        r"""{'k': 'quote \' and " and \\x41'}""",
        r"""{'k': 'tab\tand \"quoted\"'}""",
        "{'k': '" + "a" * 200_000 + "'}",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = rows.select("i", literal_get(F.col("text"), "$.k", "string").alias("k")).collect()
    assert {r.i: r.k for r in found} == {i: ast.literal_eval(t)["k"] for i, t in enumerate(texts)}


def test_needed_column_may_stand_far_right(spark, tmp_path):
    names = [f"c{i}" for i in range(39)]
    (tmp_path / "part.csv").write_text(",".join([*names, "url"]) + "\n" + ",".join(["1"] * 39 + ["a.example"]) + "\n")
    found = read_csv_by_header(spark, str(tmp_path), ["url", "c3"]).collect()
    assert [(r.url, r.c3) for r in found] == [("a.example", "1")]


def test_csv_keeps_blanks_around_values(spark, tmp_path):
    rows = [(" before", "after "), ("\ttab", None)]
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "out"), schema).collect()) == sorted(rows)
