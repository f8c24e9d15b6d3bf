"""Reshaping helpers on rows built here."""

from pyspark.sql import functions as F

from meridian.operators import reshape


def test_pivot_aggregate_distinct_counts(spark):
    df = spark.createDataFrame([("2024-01", 0, "a"), ("2024-01", 0, "a"), ("2024-01", 2, "b"), ("2024-02", 1, "c")],
                               "cohort string, lifetime int, customer string")
    got = {r.cohort: tuple(r)[1:] for r in reshape.pivot_aggregate(df, "cohort", "lifetime", "customer", "nunique", 0).collect()}
    assert got == {"2024-01": (1, 0, 1), "2024-02": (0, 1, 0)}


def test_group_bounds_and_concat(spark):
    df = spark.createDataFrame([("u", 3, None, "x"), ("u", 1, "y", None), ("v", 5, None, None)],
                               "k string, t int, a string, b string")
    rows = {(r.k, r.t): (r.first, r.last) for r in reshape.group_bounds(df, "k", "t").collect()}
    assert rows == {("u", 3): (1, 3), ("u", 1): (1, 3), ("v", 5): (5, 5)}
    joined = [r[0] for r in df.orderBy("t").select(reshape.concat_non_null(["a", "b"])).collect()]
    assert joined == ["y", "x", ""]


def test_rules_by_category(spark):
    rules = spark.createDataFrame([("news", "b.com"), ("news", "a.com"), (None, "c.com"), ("news", "a.com")],
                                  "category string, rule_domain string")
    got = rules.transform(reshape.rules_by_category).orderBy("category", "position").collect()
    assert [tuple(r) for r in got] == [("news", "a.com", 1, 2, 3), ("news", "b.com", 2, 1, 3)]
