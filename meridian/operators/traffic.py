"""Proxy-log measures over classified requests, per-user totals and heavy hitters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.hosts import normalize_host
from meridian.operators.hosts import with_categories
from meridian.operators.joins import salted_left_join
from meridian.operators.reshape import pivot_aggregate
from meridian.session import ensure_checkpoint_dir


def time_window(log: DataFrame, start: dt.datetime, hours: int = 24, ts: str = "ts_millis") -> DataFrame:
    """Rows in (start, start + hours]; the range predicate reaches the Parquet scan."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(start + dt.timedelta(hours=hours)).cast("timestamp_ntz")
    return log.where((F.col(ts) > lo) & (F.col(ts) <= hi))


def _per_host(log: DataFrame, *keys: str | Column, **measures: Column) -> DataFrame:
    """Requests (``n``) and other measures per normalised host and ``keys``."""
    return log.withColumn("host", normalize_host("req_host")).groupBy(*keys, "host").agg(
        F.count(F.lit(1)).alias("n"), *[c.alias(name) for name, c in measures.items()]
    )


def category_counts(log: DataFrame, rules: DataFrame) -> DataFrame:
    """Requests per category, ranked by requests desc then category.

    The ranking window sees one row per category (a bounded label vocabulary).
    """
    counts = with_categories(_per_host(log), rules).groupBy("category").agg(F.sum("n").alias("requests"))
    order = Window.orderBy(F.desc("requests"), F.asc("category"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def daily_category_traffic(log: DataFrame, rules: DataFrame) -> DataFrame:
    """Requests and distinct users per day and category."""
    rows = with_categories(_per_host(log, F.to_date("ts_millis").alias("day"), "cn"), rules)
    return rows.groupBy("day", "category").agg(F.sum("n").alias("requests"), F.count_distinct("cn").alias("users"))


def category_coverage(log: DataFrame, rules: DataFrame) -> DataFrame:
    """Requests, share of all requests and distinct hosts per category.

    The total is summed over the per-category rows (a bounded label vocabulary).
    """
    per = with_categories(_per_host(log), rules).groupBy("category").agg(
        F.sum("n").alias("requests"), F.count("host").alias("hosts")
    )
    total = F.sum("requests").over(Window.partitionBy())
    return per.select("category", "requests", (F.col("requests") / total).alias("share"), "hosts")


def traffic_measures(log: DataFrame, rules: DataFrame) -> DataFrame:
    """Requests, errors, bytes and distinct hosts per proxy service and category."""
    failed = F.col("error").isNotNull() & (F.regexp_replace("error", r"^\s+|\s+$", "") != "")
    rows = _per_host(log, "proxy_service", errors=F.count_if(failed), tx=F.sum("tx_bytes"), rx=F.sum("rx_bytes"))
    return with_categories(rows, rules).groupBy("proxy_service", "category").agg(
        F.sum("n").alias("requests"),
        F.sum("errors").alias("errors"),
        F.coalesce(F.sum("tx"), F.lit(0)).cast("long").alias("tx_bytes"),
        F.coalesce(F.sum("rx"), F.lit(0)).cast("long").alias("rx_bytes"),
        F.count_distinct("host").alias("hosts"),
    )


def hourly_users(log: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct users per category (rows) and hour of the day (columns h00 to h23), over all dates."""
    hour = F.date_format("ts_millis", "'h'HH").alias("hour")
    users = with_categories(_per_host(log, hour, "cn"), rules).select("category", "hour", "cn").distinct()
    return pivot_aggregate(users, "category", "hour", "cn", "count", fill=0, keys=[f"h{h:02d}" for h in range(24)])


def group_total(log: DataFrame, key: str = "cn", value: str = "rx_bytes") -> DataFrame:
    """Each row with its group's total ``value`` and row count; null keys form one group.

    Totals are a partial aggregate joined back on the key (null-safe), not a window: a
    window would put every row of a hot user into one task. The join back salts the hot
    users' rows over several tasks.
    """
    ensure_checkpoint_dir(log.sparkSession)
    # Pinned once: the totals are both the joined side and the hot-key counts.
    totals = log.groupBy(key).agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(f"user_{value}"),
        F.count(F.lit(1)).alias("user_requests"),
    ).checkpoint(eager=True)
    counts = totals.select(key, F.col("user_requests").alias("n"))
    return salted_left_join(log, totals, key, counts)


def top_rows(log: DataFrame, value: str = "rx_bytes", n: int = 10) -> DataFrame:
    """The ``n`` rows with the largest ``value`` (per-partition top-n, then a merge of n rows)."""
    top = log.where(F.col(value).isNotNull()).orderBy(F.desc(value)).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(value))).cast("int"))


def daily_user_hosts(log: DataFrame) -> DataFrame:
    """Distinct hosts and requests per user and day.

    The allowed error (5 %) would need HyperLogLog registers of several KB per
    (user, day) group, far more than the handful of hosts most users visit in a day.
    Counting distinct (user, day, host) triples in two partial-aggregate stages is
    exact, shuffles only those triples, and is faster at every tested size.
    """
    per_host = (
        log.where(F.col("cn").isNotNull())
        .groupBy("cn", F.to_date("ts_millis").alias("day"), normalize_host("req_host").alias("host"))
        .agg(F.count(F.lit(1)).alias("_r"))
    )
    return per_host.groupBy("cn", "day").agg(
        F.count("host").alias("hosts"), F.sum("_r").cast("long").alias("requests")
    )


def heavy_hosts(log: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Hosts with at least ``threshold`` of all rows, with their counts and share.

    Counting is a partial aggregate per host, so even a host holding a large share of
    the log is combined map-side before the shuffle.
    """
    ensure_checkpoint_dir(log.sparkSession)
    # Per-host counts (null host included, as it counts towards the total) pinned once;
    # the total is their sum, so the log is read a single time.
    per = log.select(normalize_host("req_host").alias("host")).groupBy("host").agg(
        F.count(F.lit(1)).alias("requests")
    ).checkpoint(eager=True)
    total = per.agg(F.sum("requests")).scalar()
    return per.where(F.col("host").isNotNull()).where(F.col("requests") >= total * F.lit(threshold)).select(
        "host", "requests", (F.col("requests") / total).alias("share")
    )
