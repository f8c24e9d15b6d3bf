"""Orders followed through their payment attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.calendar import parse_timestamp
from meridian.operators.payments import COMPLETED, recode_status, to_roubles

REFUND_TYPE = "Возврат"


def order_recovery(raw: DataFrame) -> DataFrame:
    """One row per order: its attempts, whether and when it was paid, and the money in roubles.

    An attempt is a dated payment of the order that is no refund. ``outcome`` is 'paid' if the
    first attempt succeeds, 'recovered' if only a later one does, else 'unpaid'. The amount is
    that of the first success, or of the last attempt of an unpaid order. Copies of a payment
    count once. An order's attempts are never gathered: its first and last ones are aggregates.
    """
    attempts = raw.where(F.col("order_id").isNotNull() & ~F.col("type").eqNullSafe(REFUND_TYPE)).select(
        "order_id",
        "id",
        parse_timestamp("action_date").alias("at"),
        F.coalesce(recode_status(F.col("status")) == COMPLETED, F.lit(False)).alias("succeeds"),
        to_roubles(F.col("final_sum"), F.col("operation_currency")).alias("amount"),
    )
    once = attempts.where(F.col("at").isNotNull()).groupBy("order_id", "id").agg(F.min(F.struct("at", "id", "succeeds", "amount")).alias("a"))
    orders = once.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("a").alias("first"),
        F.min(F.when(F.col("a.succeeds"), F.col("a"))).alias("success"),
        F.max("a").alias("last"),
    )
    return orders.select(
        "order_id",
        "attempts",
        F.col("first.at").alias("first_at"),
        F.when(F.col("first.succeeds"), "paid").when(F.col("success").isNotNull(), "recovered").otherwise("unpaid").alias("outcome"),
        F.col("success.at").alias("paid_at"),
        F.when(F.col("success").isNotNull(), F.col("success.amount")).otherwise(F.col("last.amount")).alias("amount_rub"),
    )
