"""Recency, frequency and money per customer: capping, quantile scores and histograms.

Metrics are handled in long form ``(customer, metric, value)`` so one exact-quantile
pass serves all three, and per-metric statistics (one row per metric) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.numbers import money_sum
from meridian.operators.positions import exact_quantiles, quantile_columns
from meridian.session import ensure_checkpoint_dir

METRICS = ("recency", "frequency", "monetary")


def rfm_metrics(clean: DataFrame, as_of=None) -> DataFrame:
    """Per customer: days since last payment (to ``as_of`` or the latest day), payments, rouble sum."""
    per = clean.groupBy("customer").agg(
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("payments"),
        money_sum("amount_rub").alias("revenue_rub"),
    )
    return rfm_from_customers(per, as_of)


def rfm_from_customers(per: DataFrame, as_of=None) -> DataFrame:
    """RFM metrics from per-customer rows holding ``last_day``, ``payments`` and ``revenue_rub``.

    Lets a job that already aggregates payments per customer score them without a
    second pass over the payments.
    """
    ref = F.lit(as_of).cast("date") if as_of is not None else per.agg(F.max("last_day")).scalar()
    return per.select(
        "customer",
        F.datediff(ref, F.col("last_day")).cast("double").alias("recency"),
        F.col("payments").cast("double").alias("frequency"),
        F.col("revenue_rub").alias("monetary"),
    )


def to_long(metrics: DataFrame, names=METRICS) -> DataFrame:
    return metrics.unpivot("customer", list(names), "metric", "value")


def outlier_caps(long: DataFrame, by: Sequence[str] = ("metric",), count: str | None = None) -> DataFrame:
    """(by..., cap): q3 + 1.5 * IQR of each group's values."""
    quart = quantile_columns(long, "value", {"q1": 0.25, "q3": 0.75}, by=by, count=count)
    return quart.select(*by, (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("cap"))


def cap_outliers(long: DataFrame) -> DataFrame:
    """Cap each metric at q3 + 1.5 * IQR over customers; no lower cap; nulls stay null."""
    v = F.col("value")
    return long.join(F.broadcast(outlier_caps(long)), "metric", "left").withColumn(
        "value", F.when(v > F.col("cap"), F.col("cap")).otherwise(v)
    ).drop("cap")


def quantile_edges(long: DataFrame, bands: int = 3, by: Sequence[str] = ("metric",), count: str | None = None) -> DataFrame:
    """(by..., edges): the quantiles at i / n of each group, n = min(bands, distinct values), repeats merged."""
    probs = sorted({i / n for n in range(1, bands + 1) for i in range(n + 1)})
    edges_long = exact_quantiles(long, "value", probs, by=by, count=count)
    distinct = long.groupBy(*by).agg(F.count_distinct("value").alias("_d"))
    nb = F.least(F.lit(bands), F.col("_d"))
    return (
        edges_long.join(distinct, list(by))
        .where(F.abs(F.col("p") * nb - F.rint(F.col("p") * nb)) < F.lit(1e-9))
        .groupBy(*by)
        .agg(F.array_sort(F.array_distinct(F.collect_list("value"))).alias("edges"))
    )


def band_score(v: Column, edges: Column, ascending: Column | None = None) -> Column:
    """The score of ``v`` in the right-closed bins between ``edges``: the lowest bin scores highest; null outside.

    Where ``ascending`` holds, the lowest bin scores 1.
    """
    bins = F.greatest(F.size(edges) - 1, F.lit(1))
    below = F.size(F.filter(F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0))), lambda e: v > e))
    inside = (v >= F.element_at(edges, 1)) & (v <= F.element_at(edges, -1))
    score = bins - below if ascending is None else F.when(ascending, below + F.lit(1)).otherwise(bins - below)
    return F.when(v.isNotNull() & inside, score.cast("int"))


def quantile_scores(long: DataFrame, bands: int = 3, ascending: tuple[str, ...] = ()) -> DataFrame:
    """Score values in quantile bands per metric; the lowest band scores highest.

    n = min(bands, distinct values); edges are the quantiles at i/n with repeats merged;
    bins are right-closed with the lowest edge included. With b bins, a value scores
    b minus the number of inner edges below it, so a value on an edge takes the lower bin.
    A constant metric keeps one bin and scores 1. Metrics named in ``ascending`` score
    the other way round (lowest band 1).
    """
    flipped = F.col("metric").isin(list(ascending)) if ascending else None
    return long.join(F.broadcast(quantile_edges(long, bands)), "metric", "left").withColumn(
        "score", band_score(F.col("value"), F.col("edges"), flipped)
    ).drop("edges")


def quantile_scores_strict(long: DataFrame, bands: int = 3) -> DataFrame:
    """Score values in exactly ``bands`` right-closed quantile bins per metric, labelled ``bands``..1.

    Edges are the quantiles at i / ``bands``. Unlike :func:`quantile_scores`, repeated
    edges are not merged: the job fails with an error naming the metric, also when only rows
    are counted. The check is an expression in the plan, so it costs no extra pass over the data.
    A metric without any value has no edges and no rows.
    """
    probs = [i / bands for i in range(bands + 1)]
    edges = exact_quantiles(long, "value", probs, by=["metric"]).groupBy("metric").agg(
        F.array_sort(F.collect_list("value")).alias("edges")
    )
    repeated = F.size(F.array_distinct("edges")) < F.size("edges")
    failed = F.raise_error(F.concat(F.lit("repeated quantile edges in metric "), F.col("metric")))
    # The join needs its key whatever columns are read later, so the check cannot be pruned away.
    checked = edges.select(F.when(repeated, failed.cast("string")).otherwise(F.col("metric")).alias("metric"), "edges")
    inner = F.slice(F.col("edges"), 2, F.lit(bands - 1))
    v = F.col("value")
    below = F.size(F.filter(inner, lambda e: v > e))
    inside = (v >= F.element_at("edges", 1)) & (v <= F.element_at("edges", -1))
    return long.join(F.broadcast(checked), "metric").withColumn(
        "score", F.when(v.isNotNull() & inside, (F.lit(bands) - below).cast("int"))
    ).drop("edges")


def customer_metrics(clean: DataFrame, as_of=None) -> DataFrame:
    """Per-customer metrics in long form, computed once and pinned with a reliable checkpoint.

    Capping and scoring read them several times (counts, quantiles, joins); without the
    checkpoint each read would rescan and re-aggregate the payments.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    return to_long(rfm_metrics(clean, as_of)).checkpoint(eager=True)


def rfm_segments(clean: DataFrame, bands: int = 3, as_of=None, ascending: tuple[str, ...] = ()) -> DataFrame:
    """One row per scored customer: capped metrics, R/F/M scores and the joined code.

    By default every metric's lowest band scores highest, so the most frequent and
    highest-spending customers get F = M = 1; ``ascending`` flips chosen metrics.
    """
    return scored_segments(customer_metrics(clean, as_of), bands, ascending)


def scored_segments(metrics: DataFrame, bands: int = 3, ascending: tuple[str, ...] = ()) -> DataFrame:
    """Capping, scoring and the RFM code for long-form metrics ``(customer, metric, value)``."""
    capped = cap_outliers(metrics)
    scored = quantile_scores(capped, bands, ascending)
    wide = scored.groupBy("customer").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in METRICS],
        *[F.max(F.when(F.col("metric") == m, F.col("score"))).alias(k) for m, k in zip(METRICS, "rfm")],
    )
    return (
        wide.where(F.col("r").isNotNull() & F.col("f").isNotNull() & F.col("m").isNotNull())
        .withColumn("rfm", F.concat(F.col("r").cast("string"), F.col("f").cast("string"), F.col("m").cast("string")))
        .select("customer", "recency", "frequency", "monetary", "r", "f", "m", "rfm")
    )


def histogram(long: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bin counts per metric from its minimum to maximum, last bin closed.

    Edges are min + i * (max - min) / bins with the last edge at max, and a value is
    placed by its edges, so results agree with numpy.histogram. A constant metric puts
    every value in bin 0 of width 0. Empty bins are reported with 0.
    """
    v = F.col("value")
    stats = long.where(v.isNotNull()).groupBy("metric").agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= F.lit(bins), F.col("_hi")).otherwise(F.col("_lo") + i.cast("double") * step)

    guess = F.least(
        F.floor((v - F.col("_lo")) * (F.lit(float(bins)) / (F.col("_hi") - F.col("_lo")))).cast("int"),
        F.lit(bins - 1),
    )
    placed = long.where(v.isNotNull()).join(F.broadcast(stats), "metric")
    placed = placed.withColumn(
        "bin",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(guess),
    )
    b = F.col("bin")
    placed = placed.withColumn(
        "bin",
        F.when(F.col("_hi") == F.col("_lo"), b)
        .when(v < edge(b), b - 1)
        .when((v >= edge(b + 1)) & (b != bins - 1), b + 1)
        .otherwise(b),
    )
    counts = placed.groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("customers"))
    axis = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    b = F.col("bin")
    lower = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(edge(b))
    upper = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(edge(b + 1))
    return axis.join(counts, ["metric", "bin"], "left").select(
        "metric", b.cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
    )


def rfm_histograms(clean: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(cap_outliers(customer_metrics(clean)), bins)
