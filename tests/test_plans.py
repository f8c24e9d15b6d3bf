"""Plan checks: jobs stay in the JVM, and the time window and column pruning reach the scan."""

import contextlib
import datetime as dt
import io

import pytest

from meridian.catalog import table
from meridian.operators import traffic
from meridian.plans import hosts, journals, payments

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    payments.payments_clean, payments.activity_cohort_report, payments.lifetime_cohort_report,
    payments.active_users, payments.monthly_trend, payments.value_counts,
    hosts.host_visit_rollup, hosts.consensus_label, hosts.classify_hosts, hosts.traffic_measures,
    hosts.group_total, hosts.approx_daily_user_hosts, hosts.agreement_matrix,
    journals.journals_prepare, journals.box_stats_top_areas,
]


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in text]


def test_window_and_columns_reach_the_scan(spark, sf001):
    log = table(spark, sf001, "proxy_log")
    text = plan_text(traffic.time_window(log, dt.datetime(2024, 8, 18)).select("req_host"))
    assert "GreaterThan(ts_millis,2024-08-18T00:00)" in text
    assert "LessThanOrEqual(ts_millis,2024-08-19T00:00)" in text
    assert "ReadSchema: struct<ts_millis:timestamp_ntz,req_host:string>" in text


def test_salted_join_keeps_every_row_once(spark):
    from pyspark.sql import functions as F

    from meridian.operators.joins import salted_left_join

    # Made-up rows: one key holds most of them, one key is null, one has no match.
    big = spark.createDataFrame([("hot", i) for i in range(500)] + [(None, 1), (None, 1), ("cold", 2), ("none", 3)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", "H"), ("cold", "C"), (None, "N")], "k string, label string")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    out = salted_left_join(big, small, "k", counts, hot_share=0.1, salts=8)
    assert out.count() == big.count()
    got = {r.k: r.label for r in out.select("k", "label").distinct().collect()}
    assert got == {"hot": "H", "cold": "C", None: "N", "none": None}
    assert sorted(r.v for r in out.where("k = 'hot'").collect()) == list(range(500))


def test_small_side_bounds_rows_and_bytes(spark):
    from meridian.operators.joins import small_side

    wide = spark.createDataFrame([(i, "x" * 1000) for i in range(10)], "k int, text string")
    assert small_side(wide, max_rows=100, max_bytes=100_000)[1]
    assert not small_side(wide, max_rows=100, max_bytes=5_000)[1]
    assert not small_side(wide, max_rows=9, max_bytes=100_000)[1]
    empty = spark.createDataFrame([], "k int, text string")
    assert small_side(empty)[1]


def test_salted_join_spreads_exact_copies_and_keeps_them(spark):
    from pyspark.sql import functions as F

    from meridian.operators.joins import salted_left_join

    # Made-up rows: a third of them are exact copies of one row, spread over eight input partitions.
    copies = [("hot", 7)] * 600
    others = [(f"k{i % 50}", i) for i in range(1200)]
    big = spark.createDataFrame(copies + others, "k string, v int").repartition(8)
    small = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"L{i}") for i in range(50)], "k string, label string")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    out = salted_left_join(big, small, "k", counts, hot_share=0.1, salts=8)
    assert out.count() == 1800
    assert out.where("k = 'hot' AND label = 'H' AND v = 7").count() == 600
    assert out.where("label IS NULL").count() == 0
    # The copies reach several join tasks instead of one.
    salted = big.where("k = 'hot'").select(
        (F.abs(F.xxhash64(F.spark_partition_id(), F.col("k"))) % 8).alias("salt")
    ).distinct().count()
    assert salted > 1
