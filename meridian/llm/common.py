"""Shared pieces: pinned tables, word patterns and a let-binding for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.session import ensure_checkpoint_dir

# Words separated by ASCII white space (blank, tab to carriage return).
SPACED_WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def pin(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later steps read it instead of re-running its plan.

    The files survive lost executors. Use it for tables that are small beside the texts.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def spaced_words(text: Column) -> Column:
    """The white-space separated words of ``text``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def read_table(spark, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")
