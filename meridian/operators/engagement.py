"""Active-customer figures, the monthly trend and the per-customer profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.numbers import money_sum, round_half_even
from meridian.operators.cohorts import customer_months
from meridian.operators.rfm import rfm_from_customers, scored_segments, to_long
from meridian.session import ensure_checkpoint_dir

GRAINS = {"dau": "day", "wau": "week", "mau": "month"}


def active_users(clean: DataFrame, customer: str = "customer", denominator: str = "wau") -> DataFrame:
    """Mean distinct customers per active day, week and month (truncated) and stickiness.

    Stickiness is dau / ``denominator`` x 100 (``"wau"`` by default, or ``"mau"``).

    All three grains come from one scan: each payment is tagged once per grain and a
    single aggregation counts distinct customers per (grain, period).
    """
    tagged = clean.select(
        F.col(customer).alias("_c"),
        F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.col(c).alias("period")) for g, c in GRAINS.items()])).alias("_t"),
    )
    per_period = tagged.groupBy(F.col("_t.grain").alias("grain"), F.col("_t.period").alias("period")).agg(
        F.count_distinct("_c").alias("active")
    )
    means = per_period.groupBy("grain").agg(F.avg("active").alias("mean"))
    row = means.agg(*[F.max(F.when(F.col("grain") == g, F.col("mean").cast("long"))).alias(g) for g in GRAINS])
    return row.select(
        "dau", "wau", "mau",
        (F.try_divide(F.col("dau").cast("double"), F.col(denominator).cast("double")) * F.lit(100.0)).alias(
            "stickiness"
        ),
    )


def monthly_trend(clean: DataFrame, customer: str = "customer", amount: str = "final_sum") -> DataFrame:
    """Per month: mean payment, two-row rolling mean, new and cumulative customers, revenue by acquisition month.

    The month windows see one row per calendar month, so they stay small at any scale.
    """
    cm = customer_months(clean, customer, amount)
    # Each customer-month row counts once under its payment month and once under its
    # cohort (acquisition) month; one aggregation then gives both views, reading the
    # payments once. Every cohort month is also a payment month, so no month is lost.
    tagged = cm.select(F.explode(F.array(
        F.struct(F.col("month").alias("month"), F.lit(False).alias("_acq"), "payments", "revenue", "age"),
        F.struct(F.col("cohort").alias("month"), F.lit(True).alias("_acq"), "payments", "revenue", "age"),
    )).alias("_t")).select("_t.*")
    paid = ~F.col("_acq")
    per_month = tagged.groupBy("month").agg(
        (F.sum(F.when(paid, F.col("revenue"))) / F.sum(F.when(paid, F.col("payments")))).cast("double").alias("_mean"),
        F.count(F.when(paid & (F.col("age") == 0), F.lit(1))).alias("new_customers"),
        F.rint(F.sum(F.when(F.col("_acq"), F.col("revenue"))).cast("double")).alias("acquisition_revenue"),
    )
    ordered = Window.orderBy("month")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        per_month
        .withColumn("acquisition_revenue", F.coalesce(F.col("acquisition_revenue"), F.lit(0.0)))
        .withColumn("mean_payment", round_half_even(F.col("_mean")))
        .withColumn("rolling_mean", (F.col("mean_payment") + F.lag("mean_payment").over(ordered)) / F.lit(2.0))
        .withColumn("cumulative_customers", F.sum("new_customers").over(so_far))
        .withColumn("cumulative_revenue", F.sum("acquisition_revenue").over(so_far))
    )
    return out.select(
        "month", "mean_payment", "rolling_mean", F.col("new_customers").cast("long").alias("new_customers"),
        F.col("cumulative_customers").cast("long").alias("cumulative_customers"),
        "acquisition_revenue", "cumulative_revenue",
    )


def customer_profiles(clean: DataFrame) -> DataFrame:
    """One row per customer: first/last day, cohort, lifetime, totals, currencies and RFM code.

    The per-customer aggregate is pinned once (reliable checkpoint) and feeds both the
    profile and the RFM scores, so the payments are read a single time.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    per = clean.groupBy("customer").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("payments"),
        money_sum("final_sum").alias("revenue"),
        money_sum("amount_rub").alias("revenue_rub"),
        F.array_sort(F.collect_set("operation_currency")).alias("currencies"),
    ).checkpoint(eager=True)
    codes = scored_segments(to_long(rfm_from_customers(per))).select("customer", "rfm")
    return per.join(codes, "customer", "left").select(
        "customer", "first_day", "last_day",
        F.trunc("first_day", "month").alias("cohort"),
        F.floor(F.datediff("last_day", "first_day") / F.lit(30)).cast("int").alias("lifetime"),
        "payments", "revenue", "revenue_rub", "currencies", "rfm",
    )
