"""Web-host jobs: visit roll-up and lookup work list, label learning, rule-based log classification."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.catalog import table
from meridian.operators import backtest, hosts, labels, source_trust, traffic
from meridian.operators.reshape import concat_non_null, rules_by_category
from meridian.session import output_dir
from meridian.sources.tables import TableSet

DEFAULT_WINDOW_START = dt.datetime(2024, 8, 18, 0, 0, 0)


# --- visits and lookups -----------------------------------------------------

def visits(spark: SparkSession, base: str) -> DataFrame:
    """Total requests and distinct source files per normalised host; a file read twice counts once."""
    return hosts.visit_rollup(table(spark, base, "visit_counts"))


def host_visit_rollup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Roll-up job: publish the host visit table and return it."""
    run = TableSet(spark, out or output_dir(spark, "host_visits"))
    stored = run.write("host_visits", visits(spark, base))
    run.commit()
    return stored


def head_hosts(spark: SparkSession, base: str, share: float = 0.9) -> DataFrame:
    """The fewest most-visited hosts that together reach ``share`` of all visits, with rank and running share."""
    return hosts.head_hosts(visits(spark, base), share)


def lookup_requests(spark: SparkSession, base: str) -> DataFrame:
    """The lookup work list: one request per head host and kind (category, threat, report) with URL, id and position."""
    return hosts.lookup_requests(head_hosts(spark, base))


def slice_rows(spark: SparkSession, base: str, start: int = 0, stop: int = 100) -> DataFrame:
    """The category requests at zero-based positions [start, stop) of the work list, for batching lookups."""
    return hosts.slice_requests(lookup_requests(spark, base), start, stop)


def keyword_labels(spark: SparkSession, base: str) -> DataFrame:
    """Preliminary category per visited host from the keyword table (lowest priority wins), else 'Others'."""
    return hosts.keyword_labels(visits(spark, base), table(spark, base, "keyword_rules"))


# --- labels -------------------------------------------------------------------

def category_codes_parse(spark: SparkSession, base: str) -> DataFrame:
    """Each category lookup response with its host and its list of category codes ([] when unusable)."""
    return labels.parse_responses(table(spark, base, "url_responses")).select("url", "host", "fetched_at", "codes")


def decode_category_codes(spark: SparkSession, base: str) -> DataFrame:
    """Names of the first two category codes of each host's latest response."""
    parsed = labels.parse_responses(table(spark, base, "url_responses"))
    latest = labels.latest_per_host(parsed, ["codes"])
    return labels.decode_codes(latest, table(spark, base, "category_codes"))


def vendor_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """One label per host and vendor from each host's latest vendor report."""
    return labels.vendor_verdicts(table(spark, base, "vendor_reports"))


def merged_labels(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(merged label rows per consistent host, quarantined rows of inconsistently labelled hosts)."""
    return labels.merge_label_sources(
        table(spark, base, "model_labels"),
        decode_category_codes(spark, base),
        vendor_verdicts(spark, base),
    )


def merged(spark: SparkSession, base: str) -> DataFrame:
    """One label row per host: model labels, decoded category names and a vendor -> label map."""
    return merged_labels(spark, base)[0]


def merge_label_sources(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge job: publish the merged label rows and the quarantined conflicting rows; return the merged rows."""
    run = TableSet(spark, out or output_dir(spark, "label_merge"))
    rows, quarantine = merged_labels(spark, base)
    run.write("label_quarantine", quarantine)
    stored = run.write("merged_labels", rows)
    run.commit()
    return stored


def consensus_label(spark: SparkSession, base: str) -> DataFrame:
    """Each host's category by majority vote of the voting vendors, falling back to the model label."""
    return labels.consensus(merged(spark, base))


def host_rules(spark: SparkSession, base: str) -> DataFrame:
    """One classification rule per labelled host: exact for IPv4-shaped or dotless hosts, else its domain."""
    return hosts.host_rules(consensus_label(spark, base))


def learn_host_rules(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Whole rule job: merge label sources once, vote, publish rules, merged labels and quarantine."""
    out = out or output_dir(spark, "host_rules")
    run = TableSet(spark, out)
    merged, quarantine = merged_labels(spark, base)
    merged = run.write("merged_labels", merged)
    run.write("label_quarantine", quarantine)
    rules = run.write("host_rules", hosts.host_rules(labels.consensus(merged)))
    run.commit()
    return rules


def host_rules_backtest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """How well the learned rules give back the categories of labelled hosts, and of hosts they have never seen."""
    return backtest.rules_backtest(learn_host_rules(spark, base, out), table(spark, base, "proxy_log"))


def agreement_matrix(spark: SparkSession, base: str) -> DataFrame:
    """For each ordered pair of label sources, the hosts on which both give the same label."""
    rows = merged(spark, base)
    return labels.agreement_matrix(rows.select("*", labels.consensus_columns()[0]))


def source_reliability(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Weigh the label sources by their agreement; publish each host's label with the greatest total weight."""
    run = TableSet(spark, out or output_dir(spark, "source_reliability"))
    labelled = run.write("source_labels", source_trust.source_labels(merged(spark, base)))
    found = run.write("source_reliability", source_trust.source_reliability(labelled))
    weights = {r.source: r.weight for r in found.collect()}  # one row per source
    run.write("host_labels", source_trust.trusted_labels(labelled, weights))
    run.commit()
    return found


def category_site_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hosts per consensus category and how many of them were decided by vote."""
    return labels.category_site_counts(consensus_label(spark, base))


def spread_array(spark: SparkSession, base: str) -> DataFrame:
    """Latest category codes per host widened to code_1..code_N."""
    parsed = labels.parse_responses(table(spark, base, "url_responses"))
    latest = labels.latest_per_host(parsed, ["codes"]).select("host", "codes")
    return labels.spread_array(latest, "codes", "code_")


# --- classification -------------------------------------------------------------

def classified(spark: SparkSession, base: str) -> DataFrame:
    """Every proxy-log row with its normalised host and rule category ('other' when no rule matches)."""
    return hosts.classify_requests(table(spark, base, "proxy_log"), host_rules(spark, base))


def classify_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Every proxy-log request labelled with a category from the learned host rules, else 'other'."""
    return classified(spark, base).select("ts_millis", "cn", "proxy_service", "req_host", "host", "category")


def classify_traffic(
    spark: SparkSession, base: str, start: dt.datetime = DEFAULT_WINDOW_START, out: str | None = None
) -> DataFrame:
    """Whole classification job: requests per category in (start, start + 24 h], published."""
    window = traffic.time_window(table(spark, base, "proxy_log"), start)
    counts = traffic.category_counts(window, host_rules(spark, base))
    out = out or output_dir(spark, "category_traffic")
    run = TableSet(spark, out)
    stored = run.write("window_counts", counts.withColumn("window_start", F.lit(start).cast("timestamp_ntz")))
    run.commit()
    return stored.select("category", "requests", "rank")


def category_traffic_daily(spark: SparkSession, base: str) -> DataFrame:
    """Requests and distinct users per day and category over the whole proxy log."""
    return traffic.daily_category_traffic(table(spark, base, "proxy_log"), host_rules(spark, base))


def category_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Each category's requests, share of all requests and distinct hosts, showing what stays 'other'."""
    return traffic.category_coverage(table(spark, base, "proxy_log"), host_rules(spark, base))


def traffic_measures(spark: SparkSession, base: str) -> DataFrame:
    """Per proxy service and category: requests, errors, bytes sent and received, distinct hosts."""
    return traffic.traffic_measures(table(spark, base, "proxy_log"), host_rules(spark, base))


def group_total(spark: SparkSession, base: str) -> DataFrame:
    """Each proxy-log row with its user's total received bytes and request count."""
    log = table(spark, base, "proxy_log").select("ts_millis", "cn", "req_host", "rx_bytes")
    return traffic.group_total(log)


def top_values(spark: SparkSession, base: str) -> DataFrame:
    """The ten proxy requests that received the most bytes."""
    log = table(spark, base, "proxy_log").select("ts_millis", "cn", "req_host", "rx_bytes")
    return traffic.top_rows(log).select("rank", "rx_bytes", "ts_millis", "cn", "req_host")


def approx_daily_user_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct hosts and requests per user and day."""
    return traffic.daily_user_hosts(table(spark, base, "proxy_log"))


def approx_heavy_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Hosts taking at least 1 % of all proxy requests, with counts and shares."""
    return traffic.heavy_hosts(table(spark, base, "proxy_log"))


def label_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Model-label rows of hosts labelled inconsistently, held out of the label merge."""
    return merged_labels(spark, base)[1]


def keyword_others_share(spark: SparkSession, base: str) -> DataFrame:
    """How much of the visited traffic the keyword table leaves as 'Others', by hosts and by visits."""
    labelled = hosts.keyword_labels(visits(spark, base), table(spark, base, "keyword_rules"), keep=["visits"])
    others = F.col("category") == "Others"
    return labelled.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.count_if(others).alias("other_hosts"),
        F.coalesce(F.sum("visits"), F.lit(0)).cast("long").alias("visits"),
        F.coalesce(F.sum(F.when(others, F.col("visits"))), F.lit(0)).cast("long").alias("other_visits"),
    ).select(
        "hosts", "other_hosts", "visits", "other_visits",
        F.try_divide(F.col("other_visits").cast("double"), F.col("visits").cast("double")).alias("other_share"),
    )


def host_rules_by_category(spark: SparkSession, base: str) -> DataFrame:
    """The learned rule domains of each category, one row each numbered in sorted order, for review."""
    return rules_by_category(host_rules(spark, base))


def joined_labels(spark: SparkSession, base: str) -> DataFrame:
    """All labels known for a host as one text, for review."""
    labels_of = concat_non_null(["cats_base", "cats_gpt", "alpha_1", "alpha_2"])
    return merged(spark, base).select("host", labels_of.alias("labels"))
