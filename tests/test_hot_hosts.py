"""Host categories joined to rows of which most have one host."""

from pyspark.sql import functions as F

from meridian.operators import hosts


def test_a_hot_host_is_spread_when_categories_are_many(spark, monkeypatch):
    rules = spark.createDataFrame([("hot.example", True, "news"), ("b.example", False, "games")], "rule_domain string, exact boolean, category string")
    rows = spark.range(5_000).select(
        F.when(F.col("id") % 10 < 8, "hot.example").when(F.col("id") % 10 == 8, F.concat("id", F.lit(".b.example"))).alias("host"),
        F.col("id").alias("n"),
    )
    expected = sorted(map(tuple, hosts.with_categories(rows, rules).select("host", "n", "category").collect()), key=str)
    monkeypatch.setattr(hosts, "CATEGORY_ROWS", 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = hosts.with_categories(rows, rules)
        placed = found.select("host", "n", "category", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((tuple(r)[:3] for r in placed), key=str) == expected
    tasks = [r.task for r in placed if r.host == "hot.example"]
    assert max(tasks.count(t) for t in set(tasks)) < 0.6 * len(tasks)
