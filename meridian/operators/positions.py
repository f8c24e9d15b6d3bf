"""Global running positions and exact quantiles without funnelling data into one task.

A window ordered over a whole table runs in a single task, and Spark's exact
``percentile`` keeps every distinct value of a group in one aggregation buffer.
Both break when one group holds a large share of the rows. Here the rows are
range-partitioned on the ordering key, each partition computes its own running
totals, and only one small row per partition (its total) is combined to get the
partition's offset. Every task therefore sees at most one range slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.joins import small_side
from meridian.session import ensure_checkpoint_dir


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_totals(df: DataFrame, order: Sequence[str | Column], weight: str | Column | None = None) -> DataFrame:
    """Add ``_cum`` (running sum of ``weight`` in ``order``, inclusive) and ``_pos`` (1-based row position).

    ``weight`` defaults to 1 per row. The partition layout is pinned with a reliable
    checkpoint so that the per-partition offsets refer to the same rows on every use.
    """
    order_cols = _cols(order)
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sliced = (
        df.withColumn("_w", w.cast("long") if weight is None else w)
        .repartitionByRange(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
    )
    inside = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        sliced.withColumn("_lcum", F.sum("_w").over(inside))
        .withColumn("_lpos", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, not by the data.
    per_part = local.groupBy("_pid").agg(F.sum("_w").alias("_ptot"), F.count(F.lit(1)).alias("_pcnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_ptot").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_pcnt").over(before), F.lit(0)).alias("_poff"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn("_cum", F.col("_off") + F.col("_lcum"))
        .withColumn("_pos", F.col("_poff") + F.col("_lpos"))
        .drop("_pid", "_lcum", "_lpos", "_off", "_poff")
    )


# Up to this many distinct (group, value) pairs, Spark's exact ``percentile`` aggregate
# (which keeps a group's distinct values in one buffer) is used; beyond it, the
# range-partitioned path, whose tasks hold one range slice each.
BUFFERED_PAIRS = 1_000_000


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    buffered_pairs: int = BUFFERED_PAIRS,
    count: str | None = None,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group (like numpy/pandas ``quantile``).

    Returns one row per group and probability: ``by..., p, value, n`` where ``n`` is the
    group's count of non-null values. A row stands for as many values as its column ``count``
    says, or for one. Distinct (group, value) pairs are counted first,
    so repeated values never enlarge a task. When the pairs number at most
    ``buffered_pairs`` (checked with one count), the pre-counted pairs feed Spark's
    ``percentile`` with frequencies; larger inputs take the range-partitioned path.
    """
    by = list(by)
    ensure_checkpoint_dir(df.sparkSession)
    # Pinned once: the size check and whichever path follows read the same pairs.
    counted_pairs = (
        df.where(F.col(value).isNotNull()).groupBy(*by, value)
        .agg((F.sum(count) if count else F.count(F.lit(1))).alias("_n"))
        .checkpoint(eager=True)
    )
    if buffered_pairs > 0 and counted_pairs.limit(buffered_pairs + 1).count() <= buffered_pairs:
        ps = [float(p) for p in probs]
        per = counted_pairs.groupBy(*by).agg(
            F.percentile(F.col(value).cast("double"), F.array(*[F.lit(p) for p in ps]), F.col("_n")).alias("_q"),
            F.sum("_n").alias("n"),
        )
        return per.select(
            *by,
            F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_q").alias("value"))),
            "n",
        ).select(*by, "p", "value", "n")
    single = not by
    counted = counted_pairs
    if single:
        counted = counted.withColumn("_g", F.lit(0))
        by = ["_g"]
    ranked = running_totals(counted, [*by, value], "_n")
    # Each group's first cumulative position and size.
    groups = ranked.groupBy(*by).agg(
        F.min(F.col("_cum") - F.col("_w")).alias("_gstart"),
        F.max("_cum").alias("_gend"),
    )
    groups, _ = small_side(groups)
    joined = ranked.join(groups, by)
    start = F.col("_cum") - F.col("_w") - F.col("_gstart")  # first 0-based rank in the group
    end = F.col("_cum") - F.col("_gstart") - F.lit(1)  # last 0-based rank in the group
    n = F.col("_gend") - F.col("_gstart")
    targets = []
    for p in probs:
        h = (n - F.lit(1)).cast("double") * F.lit(float(p))
        lo = F.floor(h)
        hi = F.ceil(h)
        targets.append(
            F.struct(
                F.lit(float(p)).alias("p"),
                ((start <= lo) & (lo <= end)).alias("lo_hit"),
                ((start <= hi) & (hi <= end)).alias("hi_hit"),
                (h - lo).alias("frac"),
                (hi - h).alias("above"),
            )
        )
    hits = joined.select(
        *by,
        F.col(value).cast("double").alias("_v"),
        n.alias("n"),
        F.explode(F.array(*targets)).alias("_t"),
    ).where(F.col("_t.lo_hit") | F.col("_t.hi_hit"))
    per_p = hits.groupBy(*by, F.col("_t.p").alias("p")).agg(
        F.max(F.when(F.col("_t.lo_hit"), F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_t.hi_hit"), F.col("_v"))).alias("_hi"),
        F.first("_t.frac").alias("_frac"),
        F.first("_t.above").alias("_above"),
        F.first("n").alias("n"),
    )
    out = per_p.select(
        *by,
        "p",
        # The same arithmetic as ``percentile``, so both paths agree to the last bit.
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
        .otherwise(F.col("_above") * F.col("_lo") + F.col("_frac") * F.col("_hi"))
        .alias("value"),
        "n",
    )
    return out.drop("_g") if single else out


def quantile_columns(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    by: Sequence[str] = (),
    buffered_pairs: int = BUFFERED_PAIRS,
    count: str | None = None,
) -> DataFrame:
    """Exact quantiles widened to one named column per probability: ``by..., <name>..., n``."""
    long = exact_quantiles(df, value, sorted(set(probs.values())), by, buffered_pairs, count)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name) for name, p in probs.items()]
    return long.groupBy(*by).agg(*aggs, F.max("n").alias("n"))


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], name: str = "rank") -> DataFrame:
    """1-based row position within each ``by`` group in ``order``, computed without per-group tasks."""
    by = list(by)
    ranked = running_totals(df, [*[F.col(b) for b in by], *_cols(order)])
    if not by:
        return ranked.withColumnRenamed("_pos", name).drop("_w", "_cum")
    starts, _ = small_side(ranked.groupBy(*by).agg(F.min("_pos").alias("_start")))
    return (
        ranked.join(starts, by)
        .withColumn(name, (F.col("_pos") - F.col("_start") + F.lit(1)).cast("int"))
        .drop("_w", "_cum", "_pos", "_start")
    )
