"""Mixing text sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. A budget above the source's size first takes whole
epochs, every document once each; the remainder is a fractional epoch. Its documents come
in the order of exponential keys, -ln(u) / quality, where u is a fixed hash of the document:
good documents tend to come early, and reruns choose alike. The prefix sum of their sizes
ends where the budget is met.

The order is never built for a whole source. Keys fall into fine bins, bins are summed, and
only the documents of the bin where a budget ends are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.common import SPACED_WORD, pin
from meridian.operators.joins import small_side

BINS = 1 << 16
# Weights of the sources in code-point order of their names, repeating.
WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Word budget per source from (source, source_size): adds ``target``.

    The budgets share ``share`` times all words by weight. None exceeds ``most`` times its
    source; what that cuts off goes to the others by weight, until none is above. Closed
    form: sources in order of size per weight are capped while the level that the rest
    would get still exceeds their cap. ``sizes`` has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("w", F.get(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
    cap = most * F.col("source_size")
    by_cap = Window.orderBy(F.col("source_size") / F.col("w"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0))
    )
    levels = ranked.withColumn("level", level)
    # The level is highest at the first source that it leaves below its cap, and holds from there on.
    final = F.max(F.when(F.col("level") * F.col("w") <= cap, F.col("level"))).over(everything)
    return levels.select(
        "source", "source_size", F.least(cap, F.coalesce(final, F.lit(float("inf"))) * F.col("w")).alias("target")
    )


def sampling_key(doc_id: Column, quality: Column, seed: int = 0) -> Column:
    """Exponential key with rate ``quality``; null or non-positive qualities count as 1."""
    rate = F.when(quality > 0, quality).otherwise(F.lit(1.0))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(uniform) / rate


def mix_sources(docs: DataFrame, quality: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: its size, its source's size and target, and how often and how much the mix takes it.

    ``docs`` has (doc_id, text, source), ``quality`` (doc_id, quality). ``times`` is the
    number of copies in the mix and ``taken`` their words. Null texts have no words. Rows that
    repeat a ``doc_id`` within a source are taken or left together. A source's total misses
    its target by at most half the size of the document at which its budget ends.
    """
    rated = quality.select("doc_id", "quality").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    sized = docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(SPACED_WORD)).cast("long").alias("size")
    )
    keyed = pin(
        sized.join(rated, "doc_id", "left")
        .withColumn("key", sampling_key(F.col("doc_id"), F.col("quality"), seed))
        .withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * BINS).cast("int"))
        .drop("quality")
    )
    bins = pin(keyed.groupBy("source", "bin").agg(F.sum("size").alias("words")))
    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = pin(targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - epochs * F.col("source_size")))

    upto = Window.partitionBy("source").orderBy("bin")
    summed = bins.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    same = F.col("p.source").eqNullSafe(F.col("b.source"))
    last_bin = (
        summed.alias("b")
        .join(plan.alias("p"), same)
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
        .select("b.source", "b.bin", "before", "rest")
    )
    last_bin, _ = small_side(pin(last_bin))
    order = Window.partitionBy("source").orderBy("key")
    edge = (
        keyed.alias("k")
        .join(last_bin.alias("l"), F.col("k.source").eqNullSafe(F.col("l.source")) & (F.col("k.bin") == F.col("l.bin")))
        .groupBy("k.source", "key", "before", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.col("before") + F.sum("size").over(order))
        .where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    ends = (
        plan.alias("p")
        .join(last_bin.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")), "left")
        .join(edge.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source")), "left")
        .select("p.source", "source_size", "target", "epochs", F.col("l.bin").alias("last_bin"), "last_key")
    )
    ends, _ = small_side(pin(ends.withColumnRenamed("source", "_source")))
    partly = F.coalesce((F.col("bin") < F.col("last_bin")) | (F.col("key") <= F.col("last_key")), F.lit(False))
    times = F.col("epochs") + partly.cast("long")
    return keyed.join(ends, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken")
    )


def label_quality(labels: DataFrame) -> DataFrame:
    """Sampling weights from quality labels: good text 2, bad text 0.5. Unlabelled documents weigh 1."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).alias("quality"))
