"""How customers move between RFM codes from month to month.

A customer's figures change only in months with a payment. Between two such months they are one
state, valid for a span of months. States are built in one pass over the payments; each
month's quantiles come from counts of the states valid in it, and each state is scored with the
limits of every month in its span where it lies, without another shuffle of the customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.numbers import money_sum_decimal
from meridian.operators.rfm import METRICS, band_score, outlier_caps, quantile_edges
from meridian.session import ensure_checkpoint_dir

NEW = "new"


def customer_states(clean: DataFrame, months: DataFrame) -> DataFrame:
    """(customer, at, until, state, before) for each customer and month with a payment.

    ``state`` has the customer's last day, number of payments and money spent so far; it is valid
    from month number ``at`` up to but not including ``until``. ``before`` is the state it replaces.
    """
    monthly = clean.groupBy("customer", "month").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("payments"), money_sum_decimal("amount_rub").alias("revenue")
    )
    own = Window.partitionBy("customer").orderBy("at")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.struct(
        "last_day",
        F.sum("payments").over(so_far).cast("double").alias("frequency"),
        F.round(F.sum("revenue").over(so_far).cast("double"), 2).alias("monetary"),
    )
    # A calendar has few months, so they travel to every task.
    placed = monthly.join(F.broadcast(months.select("month", F.col("no").alias("at"), "months")), "month")
    return placed.select(
        "customer", "at", F.coalesce(F.lead("at").over(own), F.col("months") + 1).alias("until"), state.alias("state")
    ).withColumn("before", F.lag("state").over(own))


def month_limits(states: DataFrame, months: DataFrame, bands: int) -> DataFrame:
    """(no, recency, frequency, monetary): the cap and the band edges of each metric at the end of each month."""
    day = F.unix_date(F.col("state.last_day")).cast("double")
    values = F.array(*[
        F.struct(F.lit(name).alias("metric"), value.alias("value"))
        for name, value in zip(METRICS, (day, F.col("state.frequency"), F.col("state.monetary")), strict=True)
    ])
    spans = states.select(F.inline(values), "at", "until").groupBy("metric", "value", "at", "until").agg(F.count(F.lit(1)).alias("n"))
    ends = F.broadcast(months.select("no", F.unix_date("month_end").alias("_end")))
    counts = (
        spans.withColumn("no", F.explode(F.sequence("at", F.col("until") - 1)))
        .join(ends, "no")
        .withColumn("value", F.when(F.col("metric") == METRICS[0], F.col("_end") - F.col("value")).otherwise(F.col("value")))
        .groupBy("no", "metric", "value")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    by = ["no", "metric"]
    caps = outlier_caps(counts, by, "n").checkpoint()
    capped = counts.join(F.broadcast(caps), by).withColumn("value", F.least("value", "cap"))
    limits = caps.join(quantile_edges(capped, bands, by, "n"), by)
    return limits.groupBy("no").agg(*[F.max(F.when(F.col("metric") == m, F.struct("cap", "edges"))).alias(m) for m in METRICS])


def _code(state: Column, limits: Column, month_end: Column) -> Column:
    values = F.datediff(month_end, state["last_day"]).cast("double"), state["frequency"], state["monetary"]
    scores = [
        band_score(F.least(value, limits[name]["cap"]), limits[name]["edges"]).cast("string")
        for name, value in zip(METRICS, values, strict=True)
    ]
    return F.concat(*scores)


def segment_moves(clean: DataFrame, bands: int = 3) -> DataFrame:
    """(month, from_rfm, to_rfm, customers): how many customers had which RFM codes at two months' ends.

    Every month with payments is compared with the one before it. At a month's end all customers
    seen so far are scored over their payments up to that day, also those who paid nothing in the
    month. Customers who paid for the first time come from 'new'.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    calendar = Window.orderBy("month")
    months = clean.select("month").distinct().select(
        "month",
        F.last_day("month").alias("month_end"),
        F.row_number().over(calendar).alias("no"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("months"),
    ).checkpoint()
    states = customer_states(clean, months).checkpoint()
    limits = month_limits(states, months, bands).select("no", F.struct(*METRICS).alias("limits"))
    known = months.join(limits, "no")
    past = [F.lag(c).over(calendar).alias(f"last_{c}") for c in ("limits", "month_end")]
    at = F.broadcast(known.select("no", "month", "month_end", "limits", *past))
    scored = states.withColumn("no", F.explode(F.sequence("at", F.col("until") - 1))).join(at, "no")
    earlier = F.when(F.col("no") == F.col("at"), F.col("before")).otherwise(F.col("state"))
    moved = scored.select(
        "month",
        F.when(earlier.isNull(), F.lit(NEW)).otherwise(_code(earlier, F.col("last_limits"), F.col("last_month_end"))).alias("from_rfm"),
        _code(F.col("state"), F.col("limits"), F.col("month_end")).alias("to_rfm"),
    )
    return moved.groupBy("month", "from_rfm", "to_rfm").agg(F.count(F.lit(1)).alias("customers"))
