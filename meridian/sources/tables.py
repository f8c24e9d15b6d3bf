"""Publishing a set of tables so that a rerun replaces the earlier set atomically.

Each run writes its tables under ``<out>/<run_id>/<name>`` and, only after every
table is written, a ``_COMPLETE`` marker. Readers take the newest run that has a
marker, so they see either the previous complete set or the new one, never a mix.
Run ids sort by time. Earlier runs stay in place for the storage's retention policy.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.csv import read_csv, write_csv


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


class TableSet:
    """One run's tables under ``out``; call :meth:`commit` after the last write."""

    def __init__(self, spark: SparkSession, out: str, run_id: str | None = None):
        self.spark = spark
        self.out = out
        self.run_id = run_id or new_run_id()
        self.names: list[str] = []

    def path(self, name: str) -> str:
        return _join(self.out, self.run_id, name)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a table of this run (replacing a partial attempt of the same run) and read it back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self.names.append(name)
        return self.spark.read.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of this run as a CSV folder and read it back with the same schema."""
        write_csv(df, self.path(name))
        self.names.append(name)
        return read_csv(self.spark, self.path(name), df.schema)

    def commit(self) -> str:
        marker = self.spark.createDataFrame(
            [(self.run_id, name) for name in self.names], "run_id string, table string"
        )
        marker.coalesce(1).write.mode("overwrite").parquet(self.path("_COMPLETE"))
        return self.run_id


def latest_run(spark: SparkSession, out: str) -> str:
    """Newest run id with a completion marker."""
    markers = spark.read.parquet(_join(out, "*", "_COMPLETE"))
    found = markers.agg(F.max("run_id")).first()[0]
    if found is None:
        raise FileNotFoundError(f"no complete run under {out}")
    return found


def read_published(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.parquet(_join(out, latest_run(spark, out), name))
