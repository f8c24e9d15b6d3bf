"""How likely every customer is to pay in the coming month, learned from who came back before.

After each month with a payment a customer waits until the next one. Waits of equal length
after equal histories are counted together, so the chance to return after any number of
months comes from a small table of counts, not from a row per customer and month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import ensure_checkpoint_dir

# Histories differ in the number of months with payments, up to this many, and in the ten days of the last payment.
MOST_ACTIVE = 12
LONGEST_GAP = 24
# A history's own rate counts as much as that of its gap once it has this many cases.
PRIOR_CASES = 20.0


def _scores(monthly: DataFrame, month: int) -> DataFrame:
    """(customer, score) for ``month``, from the rows of earlier months only."""
    own = Window.partitionBy("customer").orderBy("no")
    states = monthly.where(F.col("no") < month).select(
        "customer", "no",
        F.least(F.row_number().over(own), F.lit(MOST_ACTIVE)).alias("active"),
        F.least(F.floor((F.dayofmonth("last_day") - 1) / 10), F.lit(2)).alias("part"),
        F.lead("no").over(own).alias("next"),
    ).checkpoint()
    returned = F.col("next").isNotNull()
    waits = states.groupBy("active", "part", (F.coalesce("next", F.lit(month - 1)) - F.col("no")).alias("length"), returned.alias("returned")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cases = (
        waits.where("length > 0")
        .withColumn("months", F.explode(F.sequence(F.lit(1), "length")))
        .withColumn("won", F.when(F.col("returned") & (F.col("months") == F.col("length")), F.col("n")).otherwise(0))
        .groupBy("active", "part", F.least("months", F.lit(LONGEST_GAP)).alias("gap"))
        .agg(F.sum("n").alias("n"), F.sum("won").alias("won"))
        .checkpoint()
    )
    by_gap = cases.groupBy("gap").agg(((F.sum("won") + 0.5) / (F.sum("n") + 1)).alias("usual"))
    longest = cases.agg(F.max("gap")).first()[0] or 1  # nobody has waited longer before
    waiting = states.where(~returned).withColumn("gap", F.least(F.lit(month) - F.col("no"), F.lit(longest)))
    # At most MOST_ACTIVE * 3 * LONGEST_GAP rows each.
    rated = waiting.join(F.broadcast(by_gap), "gap", "left").join(F.broadcast(cases), ["active", "part", "gap"], "left")
    usual = F.coalesce("usual", F.lit(0.5))
    score = (F.coalesce("won", F.lit(0)) + PRIOR_CASES * usual) / (F.coalesce("n", F.lit(0)) + PRIOR_CASES)
    return rated.select("customer", score.alias("score"))


def return_scores(clean: DataFrame) -> DataFrame:
    """(month, customer, score, paid) for the latest month, as a test, and for the month after it.

    Every customer with an earlier payment is scored from 0 to 1. ``paid`` tells whether they
    did pay, and is null for the coming month.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    number = F.year("month") * 12 + F.month("month")
    monthly = clean.groupBy("customer", "month").agg(F.max("day").alias("last_day")).withColumn("no", number).checkpoint()
    latest = monthly.agg(F.max("no")).first()[0] or 1
    payers = monthly.where(F.col("no") == latest).select("customer", F.lit(True).alias("_paid"))
    tested = _scores(monthly, latest).join(payers, "customer", "left").withColumn("paid", F.coalesce("_paid", F.lit(False)))
    coming = _scores(monthly, latest + 1).withColumn("paid", F.lit(None).cast("boolean"))
    dated = [
        rows.select(F.make_date(F.lit((no - 1) // 12), F.lit((no - 1) % 12 + 1), F.lit(1)).alias("month"), "customer", "score", "paid")
        for rows, no in ((tested, latest), (coming, latest + 1))
    ]
    return reduce(DataFrame.unionByName, dated)
