"""Reshaping helpers: cross-tabs, rule lists, row-level group bounds and text joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.joins import salted_left_join, small_side
from meridian.operators.positions import rank_within
from meridian.session import ensure_checkpoint_dir

AGGREGATES = {
    "nunique": lambda c: F.count_distinct(c),
    "sum": lambda c: F.sum(c),
    "mean": lambda c: F.avg(c),
    "count": lambda c: F.count(c),
    "first": lambda c: F.first(c),
}


def pivot_aggregate(
    df: DataFrame, index: str, columns: str, values: str, aggfunc: str = "sum", fill=None,
    keys: Sequence | None = None,
) -> DataFrame:
    """Cross-tab: one row per ``index``, one column per ``columns`` value in ``keys``.

    Without ``keys``, the columns are the distinct non-null values, as many as the session's
    ``spark.sql.pivotMaxValues`` allows.
    """
    if keys is None:
        df = df.where(F.col(columns).isNotNull())
    wide = df.groupBy(index).pivot(columns, keys).agg(AGGREGATES[aggfunc](F.col(values)))
    return wide.na.fill(fill) if fill is not None else wide


def rules_by_category(rules: DataFrame, category: str = "category", pattern: str = "rule_domain") -> DataFrame:
    """The distinct patterns of each non-null category, one row each, numbered in ascending order.

    Columns: category, pattern, ``position`` (1-based within the category), ``hosts``
    (rules with that pattern) and ``rules`` (all rules of the category). A category may
    hold a large share of all rules, so its list stays long: positions come from a
    range-partitioned ranking instead of gathering the category into one array.
    """
    per = rules.where(F.col(category).isNotNull() & F.col(pattern).isNotNull()).groupBy(category, pattern).agg(
        F.count(F.lit(1)).alias("hosts")
    )
    totals, _ = small_side(per.groupBy(category).agg(F.sum("hosts").alias("rules")))
    ranked = rank_within(per, [category], [pattern], "position")
    return ranked.join(totals, category).select(category, pattern, "position", "hosts", "rules")


def group_bounds(df: DataFrame, key: str, value: str, first: str = "first", last: str = "last") -> DataFrame:
    """Each row with its group's minimum and maximum ``value``.

    The bounds are a partial aggregate joined back on the key, with the rows of hot keys
    spread over several tasks. Null keys form no group and get null bounds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    bounds = df.groupBy(key).agg(
        F.min(value).alias(first), F.max(value).alias(last), F.count(F.lit(1)).alias("n")
    ).checkpoint()
    known = bounds.where(F.col(key).isNotNull()).drop("n")
    return salted_left_join(df, known, key, bounds.select(key, "n"))


def concat_non_null(cols: Sequence[str | Column], sep: str = ", ") -> Column:
    """The non-null values joined by ``sep``; '' when all are null."""
    return F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c for c in cols])
