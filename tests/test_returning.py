"""Scores of returning customers: who is scored, what the scores may depend on, and how well they rank."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meridian.operators.returning import return_scores
from meridian.plans import payments


def ranking(scores: pd.Series, paid: pd.Series) -> float:
    """Share of (payer, non-payer) pairs in which the payer scores higher; equal scores count half."""
    ranks, n = scores.rank(), int(paid.sum())
    return (ranks[paid].sum() - n * (n + 1) / 2) / (n * (len(paid) - n))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_scores_rank_payers_as_well_as_recency_does(spark, data_dir, folder):
    clean = payments.clean(spark, f"{data_dir}/{folder}").select("customer", "month", "day").toPandas()
    found = payments.payer_return_scores(spark, f"{data_dir}/{folder}").toPandas()
    latest = clean.month.max()
    after = (latest.replace(day=28) + dt.timedelta(days=5)).replace(day=1)
    earlier = clean[clean.month < latest].groupby("customer").day.max()
    test, coming = found[found.month == latest].set_index("customer"), found[found.month == after]
    assert len(found) == len(test) + len(coming)
    assert sorted(test.index) == sorted(earlier.index) and sorted(coming.customer) == sorted(clean.customer.unique())
    assert found.score.between(0, 1).all() and coming.paid.isna().all()
    paid = pd.Series(test.index.isin(clean[clean.month == latest].customer), test.index)
    assert (test.paid.astype(bool) == paid).all()
    recency = pd.to_datetime(earlier).reindex(test.index)
    if len(test) >= 300:
        assert ranking(test.score, paid) >= ranking(recency, paid) - 0.02


def test_scores_do_not_see_the_scored_month(spark):
    # Made-up payments over five months.
    rows = [(f"c{i}", dt.date(2024, m, 1 + i % 28)) for i in range(60) for m in range(1, 5) if (i * m) % 3]
    def scored(last):
        clean = spark.createDataFrame(rows + last, "customer string, day date").withColumn("month", F.trunc("day", "month"))
        return {r.customer: r.score for r in return_scores(clean).where("month = '2024-05-01'").collect()}
    assert scored([("c1", dt.date(2024, 5, 2))]) == scored([(f"c{i}", dt.date(2024, 5, 9)) for i in range(40, 70)])
    none = spark.createDataFrame([], "customer string, day date, month date")
    assert return_scores(none).count() == 0
