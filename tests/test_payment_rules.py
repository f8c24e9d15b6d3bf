"""Payment rules on small rows built here: rounding, conversion, cohort ages, scores, saved lifetime outputs."""

import datetime as dt

import pytest
from pyspark.sql.utils import AnalysisException

from meridian.functions.numbers import round_half_even
from meridian.operators import engagement, payments, rfm

RAW = ("id long, order_id string, customer string, action_date string, status string, type string, aim string, "
       "operation_currency string, operation_sum double, final_sum double, comission_sum double, comission_perc double")


def raw_rows(spark, rows):
    """rows: (id, customer, action_date, final_sum[, currency[, status]])"""
    full = []
    for r in rows:
        i, cust, date, amount = r[:4]
        cur = r[4] if len(r) > 4 else "RUB"
        status = r[5] if len(r) > 5 else "Завершена"
        full.append((i, f"o{i}", cust, date, status, "Оплата", None, cur, amount, amount, 0.0, 0.0))
    return spark.createDataFrame(full, RAW)


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (0.575,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [0.12, 0.57, 1.01]


def test_conversion_and_cleaning(spark):
    raw = raw_rows(spark, [
        (1, "a", "2024-01-01 10:00:00", 10.0, "USD"), (2, "a", "2024-01-02", 10.0, "KZT"),
        (3, None, "02.01.2024 10:30", 10.0, None), (4, "b", "не указано", 10.0), (5, "b", "", 10.0),
        (6, "b", "2024-01-01 10:00:00", None), (7, "c", "2024-01-01 10:00:00", 5.0, "RUB", " Завершена"),
        (8, "c", "2024-01-01 10:00:00", 5.0, "rub", "Completed"),
    ])
    clean = {r.id: r for r in payments.clean_payments(raw).collect()}
    assert sorted(clean) == [1, 2, 3, 8]
    assert clean[1].amount_rub == pytest.approx(967.821)
    assert clean[2].amount_rub == 10.0 and clean[3].amount_rub == 10.0
    assert clean[3].customer == "Unknown_1" and clean[3].day == dt.date(2024, 1, 2)
    assert clean[1].week == dt.date(2024, 1, 1) and clean[1].month == dt.date(2024, 1, 1)
    reasons = {r.reason: r.rows for r in payments.cleaning_summary(raw).collect()}
    assert reasons == {"kept": 4, "no_date": 2, "no_final_sum": 1, "not_completed": 1}


def _long(spark, values, metric="m"):
    return spark.createDataFrame([(f"c{i}", metric, float(v)) for i, v in enumerate(values)],
                                 "customer string, metric string, value double")


def test_cap_outliers(spark):
    capped = {r.customer: r.value for r in rfm.cap_outliers(_long(spark, [1, 2, 3, 4, 100])).collect()}
    assert capped["c4"] == 7.0 and capped["c0"] == 1.0


@pytest.mark.parametrize("values,scores", [
    ([1, 1, 1, 1, 2, 2, 3, 9], [2, 2, 2, 2, 2, 2, 1, 1]),
    ([1, 1, 1, 1, 2, 3, 9], [2, 2, 2, 2, 2, 1, 1]),
    ([5, 5, 5], [1, 1, 1]),
    ([1, 2, 3, 4, 5, 6], [3, 3, 2, 2, 1, 1]),
])
def test_quantile_scores(spark, values, scores):
    got = {r.customer: r.score for r in rfm.quantile_scores(_long(spark, values)).collect()}
    assert [got[f"c{i}"] for i in range(len(values))] == scores


def test_quantile_scores_strict_matches_qcut(spark):
    import random

    import pandas as pd

    rng = random.Random(7)
    values = rng.sample(range(1000), 40) + [3.5]
    got = {r.customer: r.score for r in rfm.quantile_scores_strict(_long(spark, values), 4).collect()}
    expected = pd.qcut(pd.Series(values, dtype=float), 4, labels=[4, 3, 2, 1]).astype(int).tolist()
    assert [got[f"c{i}"] for i in range(len(values))] == expected


def test_quantile_scores_strict_fails_on_repeated_edges(spark):
    with pytest.raises(Exception, match="repeated quantile edges in metric m"):
        rfm.quantile_scores_strict(_long(spark, [1, 1, 1, 1, 2, 2, 3, 9])).collect()
    with pytest.raises(Exception, match="repeated quantile edges"):
        rfm.quantile_scores_strict(_long(spark, [5] * 9)).count()  # reads no score


def test_histogram_matches_numpy(spark):
    import numpy as np

    values = [0.0, 0.1, 0.3, 0.7, 1.0, 2.5, 2.9, 3.0, 3.0]
    counts, edges = np.histogram(values, bins=30)
    got = sorted(rfm.histogram(_long(spark, values)).collect(), key=lambda r: r.bin)
    assert [r.customers for r in got] == list(counts)
    assert [r.lower for r in got] == pytest.approx(list(edges[:-1]))
    const = sorted(rfm.histogram(_long(spark, [4, 4])).collect(), key=lambda r: r.bin)
    assert const[0].customers == 2 and const[0].lower == const[0].upper == 4.0 and const[1].customers == 0


def test_rolling_mean_of_two_rows(spark):
    raw = raw_rows(spark, [(1, "a", "2024-01-05 00:00:00", 10.0), (2, "a", "2024-02-05 00:00:00", 20.0),
                           (3, "b", "2024-04-05 00:00:00", 40.0)])
    rows = sorted(engagement.monthly_trend(payments.clean_payments(raw)).collect(), key=lambda r: r.month)
    assert [r.rolling_mean for r in rows] == [None, 15.0, 30.0]
    assert [r.cumulative_customers for r in rows] == [1, 1, 2]
    assert [r.cumulative_revenue for r in rows] == [30.0, 30.0, 70.0]


def _saved_cohort_input(spark):
    """Payments reproducing the saved February 2024 lifetime cohort, plus axis and horizon customers."""
    rows, n = [], [0]

    def customer(name, first, lifetime, amounts):
        last = first + dt.timedelta(days=30 * lifetime)
        dates = [first] + [last] * (len(amounts) - 1) if len(amounts) > 1 else [first]
        for d, a in zip(dates, amounts):
            n[0] += 1
            rows.append((n[0], name, d.strftime("%Y-%m-%d %H:%M:%S"), float(a)))

    feb = dt.datetime(2024, 2, 1, 10, 0, 0)
    customer("f0a", feb, 0, [484]); customer("f0b", feb, 0, [484])
    customer("f1", feb, 1, [484, 484])
    customer("f3a", feb, 3, [234, 234, 235, 235]); customer("f3b", feb, 3, [234, 235, 235])
    amounts = [547] * 38
    extra = 20802 - sum(amounts)
    for i in range(extra):
        amounts[i] += 1
    split = [6, 6, 6, 5, 5, 5, 5]
    start = 0
    for i, k in enumerate(split):
        customer(f"f5{i}", feb, 5, amounts[start:start + k]); start += k
    jan = dt.datetime(2024, 1, 1, 10, 0, 0)
    for k in (2, 4, 6):
        customer(f"j{k}", jan, k, [100, 100])
    customer("jul", dt.datetime(2024, 7, 1, 10, 0, 0), 0, [50])
    return raw_rows(spark, rows)


def test_ascending_scores(spark):
    got = {r.customer: r.score for r in rfm.quantile_scores(_long(spark, [1, 2, 3, 4, 5, 6]), ascending=("m",)).collect()}
    assert [got[f"c{i}"] for i in range(6)] == [1, 1, 2, 2, 3, 3]
