"""Visited hosts: roll-up, head hosts, lookup work lists, keyword labels, host rules and
classification of request logs by those rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.hosts import (
    is_exact_host,
    last_two_labels,
    normalize_host,
    subdomain_prefix_ok,
    urlsafe_b64,
    with_scheme,
)
from meridian.operators.joins import BROADCAST_ROWS, salted_left_join, small_side
from meridian.operators.positions import running_totals
from meridian.session import ensure_checkpoint_dir

LOOKUP_KINDS = ("category", "threat", "report")
# Categories of up to this many hosts are broadcast, if they are small in bytes too.
CATEGORY_ROWS = 1_000_000


def visit_rollup(visits: DataFrame) -> DataFrame:
    """Total requests and distinct source files per normalised host.

    Identical export rows (a file read twice) count once. The per-(host, file) step keeps
    the final per-host shuffle small even for hosts that dominate the export.
    """
    once = visits.select("src_file", "req_host", "request_count").distinct()
    per_file = (
        once.withColumn("host", normalize_host("req_host"))
        .where(F.col("host").isNotNull())
        .groupBy("host", "src_file")
        .agg(F.sum("request_count").alias("_v"))
    )
    return per_file.groupBy("host").agg(
        F.coalesce(F.sum("_v"), F.lit(0)).cast("long").alias("visits"),
        F.count("src_file").alias("files"),
    )


def head_hosts(rollup: DataFrame, share: float = 0.9) -> DataFrame:
    """The fewest top hosts (visits desc, host asc) whose visits reach ``share`` of all visits."""
    ranked = running_totals(rollup, [F.desc("visits"), F.asc("host")], "visits")
    # The last running total is the sum of all visits; it reads the pinned ranking, not the input again.
    total = ranked.agg(F.max("_cum")).scalar()
    before = (F.col("_cum") - F.col("visits")) / total
    return ranked.where((total > 0) & (before < F.lit(share))).select(
        "host",
        F.col("_pos").cast("int").alias("rank"),
        "visits",
        (F.col("_cum") / total).alias("cumulative_share"),
    )


def lookup_requests(head: DataFrame, kinds: Sequence[str] = LOOKUP_KINDS) -> DataFrame:
    """One request per head host and lookup kind, with URL, stable id and batch position."""
    url = with_scheme(F.col("host"))
    return head.select(
        "host",
        F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"),
        url.alias("url"),
        urlsafe_b64(url).alias("request_id"),
        F.col("rank").cast("int").alias("position"),
    )


def slice_requests(requests: DataFrame, start: int = 0, stop: int = 100, kind: str = "category") -> DataFrame:
    """Half-open batch [start, stop) of the work list by zero-based position."""
    pos0 = F.col("position") - 1
    return requests.where((F.col("kind") == kind) & (pos0 >= start) & (pos0 < stop))


def keyword_labels(
    hosts: DataFrame,
    rules: DataFrame,
    fallback: str = "Others",
    broadcast_rows: int = BROADCAST_ROWS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Category of the lowest-priority keyword contained in each distinct host, else ``fallback``.

    Columns: host, category, keyword and the ``keep`` columns of ``hosts`` (one value
    per host, such as its visits). Hosts meet keywords through an equi-join on the
    keyword's first characters, then the whole keyword is verified; a small keyword table
    is broadcast. An empty keyword is contained in every host.
    """
    keep = list(keep)
    kw = rules.select("priority", "category", "keyword", F.lower("keyword").alias("_kw"))
    start = min(int(kw.where("_kw != ''").agg(F.min(F.length("_kw"))).first()[0] or 1), 3)
    anywhere = kw.where("_kw = ''").agg(F.min(F.struct("priority", "category", "keyword"))).scalar()
    small, _ = small_side(kw.where("_kw != ''").withColumn("_g", F.substring("_kw", 1, start)), broadcast_rows)
    grams = F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("host") - start + 1, F.lit(1))),
        lambda i: F.substring(F.col("host"), i, start),
    ))
    labelled = (
        hosts.select("host", *keep, F.explode_outer(grams).alias("_g"))
        .join(small, "_g", "left")
        .groupBy("host", *keep)
        .agg(F.min(F.when(F.instr("host", F.col("_kw")) > 0, F.struct("priority", "category", "keyword"))).alias("_b"))
        .withColumn("_b", F.when(F.col("host").isNotNull(), F.least("_b", anywhere)))
    )
    return labelled.select(
        "host",
        F.coalesce(F.col("_b.category"), F.lit(fallback)).alias("category"),
        F.col("_b.keyword").alias("keyword"),
        *keep,
    )


def host_rules(labelled: DataFrame) -> DataFrame:
    """One rule per labelled host: exact for IPv4-shaped and dotless hosts, else its last two labels."""
    exact = is_exact_host(F.col("host"))
    return labelled.where(F.col("category").isNotNull()).select(
        "host",
        F.when(exact, F.col("host")).otherwise(last_two_labels(F.col("host"))).alias("rule_domain"),
        exact.alias("exact"),
        "category",
    )


def matching_rules(hosts: DataFrame, keyed_rules: DataFrame) -> DataFrame:
    """``keyed_rules`` (one row per rule_domain and exact) that match each distinct host, with the ``host``.

    Matching is an equi-join: a host is looked up under itself (exact rules) and under
    each of its dot-suffixes of two labels or more (domain rules), and a domain match is
    kept only when the labels before the domain are well formed. No pattern is evaluated per (host, rule) pair.
    """
    labels = F.split(F.col("host"), r"\.")
    n = F.size(labels)
    suffixes = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, n - i + 1), "."))
    cands = hosts.select(
        "host",
        F.explode(F.array_union(
            F.array(F.struct(F.col("host").alias("rule_domain"), F.lit(True).alias("exact"))),
            F.transform(suffixes, lambda s: F.struct(s.alias("rule_domain"), F.lit(False).alias("exact"))),
        )).alias("_c"),
    ).select("host", "_c.rule_domain", "_c.exact")
    matched = cands.join(keyed_rules, ["rule_domain", "exact"])
    ok = (F.col("host") == F.col("rule_domain")) | (
        ~F.col("exact") & subdomain_prefix_ok(F.col("host"), F.col("rule_domain"))
    )
    return matched.where(ok)


def host_categories(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Smallest matching rule category for each distinct host (hosts without a match are absent)."""
    keyed_rules = rules.groupBy("rule_domain", "exact").agg(F.min("category").alias("category"))
    return matching_rules(hosts, keyed_rules).groupBy("host").agg(F.min("category").alias("category"))


def with_categories(rows: DataFrame, rules: DataFrame, fallback: str = "other") -> DataFrame:
    """``rows`` with the rule category of their ``host``, ``fallback`` when none matches.

    For reports: ``rows`` are already counted per host, so the log itself is never shuffled
    to its categories. They are pinned, as their hosts are matched first. When the categories
    are too many for a broadcast, a host in very many rows is spread over several tasks.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    cats = host_categories(rows.select("host").where(F.col("host").isNotNull()).distinct(), rules).checkpoint()
    small, hinted = small_side(cats, CATEGORY_ROWS)
    if hinted:
        joined = rows.join(small, "host", "left")
    else:
        counts = rows.groupBy("host").agg(F.count(F.lit(1)).alias("n")).checkpoint()
        joined = salted_left_join(rows, cats, "host", counts, salt_from=rows.columns)
    return joined.withColumn("category", F.coalesce(F.col("category"), F.lit(fallback)))


def classify_requests(log: DataFrame, rules: DataFrame, fallback: str = "other", pin: bool = True) -> DataFrame:
    """Every log row with its normalised host and rule category (``fallback`` when none matches).

    Hosts are counted once (a partial aggregate, so a dominant host collapses map-side) and
    each distinct host is matched against the rules once. Categories of up to
    ``CATEGORY_ROWS`` hosts are broadcast to the log, which then is not shuffled; more join
    back with the hot hosts salted over several tasks.

    With ``pin`` counts and categories are written once with a reliable checkpoint, so the
    log is scanned twice in all. A caller whose log is already persisted (a stream's
    micro-batch) can pass ``pin=False``.
    """
    with_host = log.withColumn("host", normalize_host("req_host"))
    counts = with_host.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    if pin:
        ensure_checkpoint_dir(log.sparkSession)
        counts = counts.checkpoint(eager=True)
    cats = host_categories(counts.select("host").where(F.col("host").isNotNull()), rules)
    if pin:
        cats = cats.checkpoint()
    small, hinted = small_side(cats, CATEGORY_ROWS)
    joined = with_host.join(small, "host", "left") if hinted else salted_left_join(with_host, cats, "host", counts)
    return joined.withColumn("category", F.coalesce(F.col("category"), F.lit(fallback)))
