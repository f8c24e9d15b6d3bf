"""Monthly RFM moves against scoring every month anew in plain Python."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter
from fractions import Fraction

import pytest

from meridian.operators.segment_moves import segment_moves
from meridian.plans import payments


def quantile(values, numerator, denominator):
    position = Fraction((len(values) - 1) * numerator, denominator)
    low = int(position)
    if position == low or values[low] == values[low + 1]:
        return values[low]
    part = float(position) - low
    return (1 - part) * values[low] + part * values[low + 1]


def scores(values):
    ordered = sorted(values.values())
    q1, q3 = quantile(ordered, 1, 4), quantile(ordered, 3, 4)
    capped = {c: min(v, q3 + 1.5 * (q3 - q1)) for c, v in values.items()}
    ordered = sorted(capped.values())
    n = min(3, len(set(ordered)))
    edges = sorted({quantile(ordered, i, n) for i in range(n + 1)})
    bins = max(len(edges) - 1, 1)
    return {c: str(bins - sum(v > e for e in edges[1:-1])) for c, v in capped.items()}


def moves_by_month(rows):
    """(month, from, to) -> customers, from rows (customer, day, amount)."""
    out, last = Counter(), {}
    for month in sorted({day.replace(day=1) for _, day, _ in rows}):
        end = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        seen = {}
        for customer, day, amount in rows:
            if day <= end:
                latest, n, money = seen.get(customer, (day, 0, 0))
                seen[customer] = (max(latest, day), n + 1, money + Fraction(amount))
        metrics = [
            scores({c: float((end - s[0]).days) for c, s in seen.items()}),
            scores({c: float(s[1]) for c, s in seen.items()}),
            scores({c: round(float(s[2]), 2) for c, s in seen.items()}),
        ]
        codes = {c: "".join(m[c] for m in metrics) for c in seen}
        out.update((month, last.get(c, "new"), code) for c, code in codes.items())
        last = codes
    return out


def as_counter(moves):
    return Counter({(r.month, r.from_rfm, r.to_rfm): r.customers for r in moves.collect()})


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_moves_equal_scoring_each_month_anew(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = [tuple(r) for r in payments.clean(spark, base).select("customer", "day", "amount_rub").collect()]
    assert as_counter(payments.rfm_segment_moves(spark, base)) == moves_by_month(rows)


def test_months_without_payments_are_left_out(spark):
    day = dt.date
    rows = [("a", day(2024, 1, 31), 5.0), ("b", day(2024, 1, 1), 7.0), ("a", day(2024, 4, 2), 1.0), ("c", day(2024, 4, 30), 1.0)]
    clean = spark.createDataFrame(rows, "customer string, day date, amount_rub double").selectExpr("*", "date_trunc('month', day)::date AS month")
    found = as_counter(segment_moves(clean))
    assert found == moves_by_month(rows)
    assert {m for m, *_ in found} == {day(2024, 1, 1), day(2024, 4, 1)}
    assert segment_moves(clean.where("false")).count() == 0
