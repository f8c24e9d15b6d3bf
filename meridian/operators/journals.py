"""Journal rankings: per-area rows, medians, top areas and box-plot statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.joins import small_side
from meridian.operators.positions import quantile_columns
from meridian.session import ensure_checkpoint_dir


def prepare_journals(journals: DataFrame) -> DataFrame:
    """One row per journal row and ';'-separated area, with a numeric share of women authors.

    Items are trimmed; an empty item (from a trailing ';') stays as ''. Rows whose share
    does not read as a number, or without areas, are dropped.
    """
    text = F.translate(F.col("female_pct"), ",", ".")
    value = F.when(
        text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"),
        F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double"),
    )
    return (
        journals.where(F.col("areas").isNotNull())
        .withColumn("female_pct", value)
        .where(F.col("female_pct").isNotNull())
        .select(
            "sourceid", "year", "title",
            F.explode(F.split(F.col("areas"), ";")).alias("_area"),
            F.col("sjr_best_quartile").alias("quartile"),
            "female_pct",
        )
        .select("sourceid", "year", "title", F.regexp_replace("_area", r"^\s+|\s+$", "").alias("area"), "quartile", "female_pct")
    )


def area_medians(prepared: DataFrame) -> DataFrame:
    """Rows and exact median share per year and area."""
    q = quantile_columns(prepared, "female_pct", {"median": 0.5}, by=["year", "area"])
    return q.select("year", "area", F.col("n").alias("journals"), "median")


def top_areas(medians: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` areas with the highest median (ties by area) per ``by`` group, with rank.

    The window sees one row per area of a year: the number of subject areas, not journals.
    """
    order = Window.partitionBy(*by).orderBy(F.desc("median"), F.asc("area"))
    ranked = medians.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select(*by, "area", "rank", "median")


def share_changes(prepared: DataFrame) -> DataFrame:
    """Per year and area: the median share of women authors, its change on the year before, and where it comes from.

    ``own_change`` is the median change of the journals listed in both years; ``stayed``,
    ``joined`` and ``gone`` count journals in both years, only in this and only in the year
    before. A year before that has no journals of the area gives null changes.
    """
    ensure_checkpoint_dir(prepared.sparkSession)
    # A journal's copies and repeated areas count once.
    listed = prepared.groupBy("area", "sourceid", "year").agg(F.max("female_pct").alias("share"))
    own = Window.partitionBy("area", "sourceid").orderBy("year")
    followed = F.lag("year").over(own) == F.col("year") - 1
    listed = listed.withColumn("own_change", F.when(followed, F.col("share") - F.lag("share").over(own))).checkpoint()
    medians = quantile_columns(listed, "share", {"median": 0.5}, by=["year", "area"])
    changes = quantile_columns(listed, "own_change", {"own_change": 0.5}, by=["year", "area"]).withColumnRenamed("n", "stayed")
    # One row per area and year from here on.
    figures = medians.join(changes, ["year", "area"], "left").withColumn("stayed", F.coalesce("stayed", F.lit(0)))
    years = Window.partitionBy("area").orderBy("year")
    follows = F.lag("year").over(years) == F.col("year") - 1
    return figures.select(
        "year", "area", F.col("n").alias("journals"), "median",
        F.when(follows, F.round(F.col("median") - F.lag("median").over(years), 4)).alias("change"),
        "stayed",
        (F.col("n") - F.col("stayed")).alias("joined"),
        F.coalesce(F.when(follows, F.lag("n").over(years) - F.col("stayed")), F.lit(0)).alias("gone"),
        F.round("own_change", 4).alias("own_change"),
    )


def box_stats(values: DataFrame, by: Sequence[str], value: str = "female_pct") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR, never inside the box) and outliers.

    ``values`` are read once, to count how often each value occurs in a group. All figures come
    from these counts.
    """
    by = list(by)
    ensure_checkpoint_dir(values.sparkSession)
    counts = values.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_k")).checkpoint()
    quart = quantile_columns(counts, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by, count="_k").checkpoint()
    # One row per group: broadcast when the group count allows, so a dominant group's
    # values are never gathered into one join task.
    few, _ = small_side(quart)
    reach = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    v = F.col("_v")
    ends = counts.join(few, by).groupBy(*by).agg(
        F.min(F.when(v >= F.col("q1") - reach, v)).alias("_low"), F.max(F.when(v <= F.col("q3") + reach, v)).alias("_high")
    )
    stats = (
        quart.join(ends, by)
        .withColumn("low_whisker", F.least("_low", "q1"))
        .withColumn("high_whisker", F.greatest("_high", "q3"))
        .checkpoint()
    )
    whiskers, _ = small_side(stats.select(*by, "low_whisker", "high_whisker"))
    outside = counts.join(whiskers, by).where((v < F.col("low_whisker")) | (v > F.col("high_whisker")))
    # Repeated outlier values travel once with their count and are expanded after the merge.
    outliers = outside.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("_v", F.col("_k").cast("int").alias("_k")))).alias("_o")).select(
        *by, F.flatten(F.transform("_o", lambda o: F.array_repeat(o["_v"], o["_k"]))).alias("outliers")
    )
    return stats.join(outliers, by, "left").select(
        *by, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "low_whisker", "high_whisker",
        F.coalesce(F.col("outliers"), F.array().cast("array<double>")).alias("outliers"),
    )
