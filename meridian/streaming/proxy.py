"""Streaming ingest, hourly category counts and risk alerts for the proxy log.

The log arrives as files. Repeated deliveries are exact copies (same ``ingest_ts``), so
de-duplication keys on every column. Its watermark follows the time at which files land:
the state holds only the last watermark delay of files, and a file that holds old requests
is never too late.

All jobs restart from their checkpoint without losing or repeating rows: the ingest uses
the exactly-once Parquet file sink; the hourly counts and the risk alerts write each
micro-batch's rows under its batch id, replacing that batch's output on a retry. Readers
sum the partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.hosts import normalize_host
from meridian.operators.hosts import classify_requests
from meridian.operators.joins import small_side

PROXY_SCHEMA = T.StructType([
    T.StructField("ts_millis", T.TimestampNTZType()),
    T.StructField("cn", T.StringType()),
    T.StructField("proxy_ip", T.StringType()),
    T.StructField("proxy_port", T.IntegerType()),
    T.StructField("proxy_service", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("req_host", T.StringType()),
    T.StructField("tx_bytes", T.LongType()),
    T.StructField("rx_bytes", T.LongType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
])

INGEST_COLUMNS = [
    "ts_millis", "cn", "proxy_ip", "proxy_port", "proxy_service", "error", "req_host", "host",
    "tx_bytes", "rx_bytes", "ingest_ts", "day",
]


def proxy_stream(spark: SparkSession, landing: str, files_per_batch: int = 4) -> DataFrame:
    """The landing folder as a stream, oldest files first, with the time ``landed`` of each row's file."""
    return (
        spark.readStream.schema(PROXY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .withColumn("landed", F.col("_metadata.file_modification_time"))
    )


def distinct_deliveries(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Drop repeated deliveries (rows equal in every column) whose files land within ``delay`` of each other."""
    return stream.withWatermark("landed", delay).dropDuplicatesWithinWatermark(PROXY_SCHEMA.fieldNames()).drop("landed")


def ingest(spark: SparkSession, landing: str, table_dir: str, checkpoint: str, files_per_batch: int = 4):
    """Run the ingest until the landing folder is drained; the table is partitioned by request day."""
    rows = distinct_deliveries(proxy_stream(spark, landing, files_per_batch)).select(
        *[c for c in PROXY_SCHEMA.fieldNames() if c != "ingest_ts"],
        normalize_host("req_host").alias("host"),
        "ingest_ts",
        F.to_date("ts_millis").alias("day"),
    )
    query = (
        rows.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .partitionBy("day")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table as committed by the file sink (its log decides which files count)."""
    return spark.read.parquet(table_dir).select(*INGEST_COLUMNS)


def hourly_category_counts(
    spark: SparkSession,
    landing: str,
    rules: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_lateness: str = "4 days",
    files_per_batch: int = 4,
):
    """Stream requests and bytes per hour and category into per-batch partial counts.

    Rows arriving more than ``max_lateness`` after their request time are left out.
    Each micro-batch is classified against the static rule table with the batch
    classifier and aggregated; its partial counts are written under ``batch=<id>``
    with dynamic partition overwrite, so a replayed batch replaces, not adds.
    """
    rows = distinct_deliveries(proxy_stream(spark, landing, files_per_batch)).where(
        F.col("ingest_ts") <= F.col("ts_millis") + F.expr(f"INTERVAL {max_lateness}")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The classifier reads the batch several times (host counts, hot-key check, join);
        # persisting it keeps the source and de-duplication state from running once per read.
        batch.persist()
        classified = classify_requests(batch, rules, pin=False)
        partial = classified.groupBy(
            F.date_trunc("hour", F.col("ts_millis")).cast("timestamp_ntz").alias("hour"), "category"
        ).agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.coalesce(F.col("tx_bytes"), F.lit(0)) + F.coalesce(F.col("rx_bytes"), F.lit(0))).alias("bytes"),
        )
        (
            partial.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(out_dir)
        )
        batch.unpersist()

    query = (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current hourly counts: the sum of every committed batch's partial counts."""
    return spark.read.parquet(out_dir).groupBy("hour", "category").agg(
        F.sum("requests").cast("long").alias("requests"), F.sum("bytes").cast("long").alias("bytes")
    )


ALERT_SCHEMA = "cn string, host string, alerted_at timestamp_ntz, requested_at timestamp_ntz, score double"


def risk_alerts(
    spark: SparkSession,
    landing: str,
    scores: DataFrame,
    out_dir: str,
    checkpoint: str,
    min_score: float = 7,
    files_per_batch: int = 4,
):
    """Raise one alert when a user first reaches a host whose ``threat_score`` is at least ``min_score``.

    ``scores`` has one row per host. An alert is written with the batch in which its request
    arrives, and never changed or repeated afterwards, however late other requests come: each
    micro-batch leaves out the users and hosts that earlier batches in ``out_dir`` have raised.
    A replayed batch replaces its own alerts only. Keep ``out_dir`` as long as its checkpoint.
    """
    risky, _ = small_side(scores.where(F.col("threat_score") >= min_score).select("host", "threat_score"), max_rows=1_000_000)
    visits = (
        proxy_stream(spark, landing, files_per_batch)
        .where(F.col("cn").isNotNull())
        .select("cn", normalize_host("req_host").alias("host"), "ingest_ts", "ts_millis")
        .join(risky, "host")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.groupBy("cn", "host").agg(
            F.min(F.struct("ingest_ts", "ts_millis")).alias("first"), F.max("threat_score").alias("score")
        ).select("cn", "host", F.col("first.ingest_ts").alias("alerted_at"), F.col("first.ts_millis").alias("requested_at"), "score")
        if batch_id:
            raised = _stored_alerts(batch.sparkSession, out_dir).where(F.col("batch") < batch_id)
            alerts = alerts.join(raised.select("cn", "host"), ["cn", "host"], "left_anti")
        (
            alerts.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(out_dir)
        )

    query = (
        visits.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _stored_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(out_dir)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return _stored_alerts(spark, out_dir).drop("batch")
