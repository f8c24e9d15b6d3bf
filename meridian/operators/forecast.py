"""Revenue per customer of every cohort, extended to the age of the oldest one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.numbers import money_sum
from meridian.session import ensure_checkpoint_dir


def revenue_forecast(report: DataFrame) -> DataFrame:
    """(cohort, age, revenue, forecast, ltv) for every cohort and age up to the oldest cohort's.

    ``report`` has the running revenue and the size of each cohort per age. Ages that a cohort
    has not reached are forecast: its revenue grows from age to age as that of all cohorts that
    have lived through the same ages did. The report has one row per pair of months, so its
    table stays small however many payments there are.
    """
    ensure_checkpoint_dir(report.sparkSession)
    month = F.year("cohort") * 12 + F.month("cohort")
    cells = report.select("cohort", month.alias("month"), "age", "cohort_size", "running_revenue").checkpoint()
    latest = cells.agg(F.max(F.col("month") + F.col("age"))).scalar()
    cohorts = cells.groupBy("cohort", "month").agg(F.max("cohort_size").alias("size")).withColumn("seen", latest - F.col("month"))
    oldest = F.max("seen").over(Window.partitionBy())  # over one row per cohort
    grid = cohorts.withColumn("last", oldest).select("cohort", "size", "seen", F.explode(F.sequence(F.lit(0), "last")).alias("age"))
    by_age = Window.partitionBy("cohort").orderBy("age")
    known = grid.join(cells.select("cohort", "age", "running_revenue"), ["cohort", "age"], "left").withColumn(
        "revenue", F.last(F.when(F.col("age") <= F.col("seen"), F.col("running_revenue")), ignorenulls=True).over(by_age)
    ).checkpoint()
    grown = known.withColumn("before", F.lag("revenue").over(by_age)).where((F.col("age") > 0) & (F.col("age") <= F.col("seen")))
    rates = grown.groupBy("age").agg(money_sum("revenue").alias("now"), money_sum("before").alias("past")).select(
        "age", F.when(F.col("past") > 0, F.col("now") / F.col("past")).otherwise(F.lit(1.0)).alias("rate")
    )
    growth = rates.agg(F.transform(F.sort_array(F.collect_list(F.struct("age", "rate"))), lambda x: x["rate"]).alias("growth"))
    ahead = F.col("age") > F.col("seen")
    to_come = F.slice("growth", F.col("seen") + 1, F.greatest(F.col("age") - F.col("seen"), F.lit(0)))
    return known.join(F.broadcast(growth)).select(
        "cohort", "age",
        F.aggregate(to_come, F.col("revenue"), lambda revenue, rate: revenue * rate).alias("revenue"),
        ahead.alias("forecast"),
        "size",
    ).select("cohort", "age", "revenue", "forecast", (F.col("revenue") / F.col("size")).alias("ltv"))
