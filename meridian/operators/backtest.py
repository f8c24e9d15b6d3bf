"""How well host rules give back the categories that they were learned from, and those of unseen hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.hosts import normalize_host
from meridian.operators.hosts import matching_rules


def rules_backtest(rules: DataFrame, log: DataFrame) -> DataFrame:
    """Per category: its hosts, how many the rules assign, recall and predict, and the traffic behind them.

    ``rules`` has one rule per labelled host, whose category is the host's true one. A host is
    recalled if all rules together give it that category, and predicted if the rules of all
    other hosts do. ``unmatched`` hosts match no other host's rule. Hosts that share a rule
    domain are counted there once, so leaving a host out takes a look at the domain's two
    smallest categories and no second match.
    """
    per_domain = (
        rules.groupBy("rule_domain", "exact", "category").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("rule_domain", "exact")
        # A domain has at most as many entries as there are categories.
        .agg(F.slice(F.sort_array(F.collect_list(F.struct("category", "n"))), 1, 2).alias("first_two"))
    )
    own = rules.select("host", "category", F.struct("rule_domain", "exact").alias("own"))
    smallest = F.get("first_two", 0)
    alone = (F.struct("rule_domain", "exact") == F.col("own")) & (smallest["category"] == F.col("category")) & (smallest["n"] == 1)
    judged = matching_rules(rules.select("host"), per_domain).join(own, "host").groupBy("host").agg(
        F.min(smallest["category"]).alias("assigned"),
        F.min(F.when(alone, F.get("first_two", 1)["category"]).otherwise(smallest["category"])).alias("unseen"),
    )
    visits = log.groupBy(normalize_host("req_host").alias("host")).agg(F.count(F.lit(1)).alias("requests"))
    hosts = rules.select("host", "category").join(judged, "host", "left").join(visits, "host", "left")
    recalled = F.coalesce(F.col("assigned") == F.col("category"), F.lit(False))
    requests = F.coalesce("requests", F.lit(0))
    none = F.lit(0).cast("long")
    true_side = F.struct(
        "category", F.lit(1).alias("hosts"), none.alias("assigned"), recalled.cast("long").alias("recalled"),
        F.coalesce((F.col("unseen") == F.col("category")).cast("long"), none).alias("predicted"),
        F.col("unseen").isNull().cast("long").alias("unmatched"),
        requests.alias("requests"), F.when(recalled, requests).otherwise(none).alias("recalled_requests"),
    )
    figures = ["hosts", "assigned", "recalled", "predicted", "unmatched", "requests", "recalled_requests"]
    given_side = F.struct(F.col("assigned").alias("category"), *[F.lit(int(c == "assigned")).alias(c) for c in figures])
    kind = "array<struct<category:string," + ",".join(f"{c}:bigint" for c in figures) + ">>"
    sides = F.concat(F.array(true_side).cast(kind), F.array(given_side).cast(kind))
    return hosts.select(F.inline(sides)).where(F.col("category").isNotNull()).groupBy("category").agg(*[F.sum(c).alias(c) for c in figures])
