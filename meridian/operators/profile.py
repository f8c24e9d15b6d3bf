"""Profiling raw tables: nulls, value frequencies, substring and distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.positions import rank_within


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column in table order, from a single aggregation pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"), F.col(f"_{i}").alias("nulls"))
        for i, c in enumerate(df.columns)
    ])
    return counts.select(F.inline(entries))


def null_breakdown(df: DataFrame, columns: Sequence[str], by: str = "status") -> DataFrame:
    """Per column, counts of each non-null ``by`` value among rows where the column is null."""
    grouped = df.where(F.col(by).isNotNull()).groupBy(by).agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)]
    )
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_{i}").alias("rows")) for i, c in enumerate(columns)])
    return (
        grouped.select(F.col(by), F.inline(entries))
        .where(F.col("rows") > 0)
        .select("column", F.col(by).alias(by), F.col("rows").cast("long").alias("rows"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, frequency of each exact non-null value with its rank (rows desc, value asc)."""
    tagged = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_t")).select("_t.*")
    counts = tagged.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    return rank_within(counts, ["column"], [F.desc("rows"), F.asc("value")]).select("column", "value", "rows", "rank")


def pattern_counts(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose non-null value contains ``pattern`` (case-sensitive) and those that do not."""
    c = F.col(column)
    return df.where(c.isNotNull()).groupBy(c.contains(F.lit(pattern)).alias("contains")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def distinct_count(df: DataFrame, column: str, where) -> DataFrame:
    """Distinct non-null values of ``column`` and row count among rows matching ``where``."""
    return df.where(where).agg(F.count_distinct(column).alias("customers"), F.count(F.lit(1)).alias("rows"))


def without_text(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` is null or does not contain ``text`` (plain text, case-sensitive)."""
    return df.where(F.col(column).isNull() | ~F.contains(F.col(column), F.lit(text)))
