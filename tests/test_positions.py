"""Distributed positions and exact quantiles agree with numpy on tied and grouped data."""

import numpy as np
import pytest

from meridian.operators.positions import exact_quantiles, rank_within, running_totals


@pytest.mark.parametrize("buffered", [0, 1_000_000])
def test_exact_quantiles_match_numpy(spark, buffered):
    rng = np.random.default_rng(7)
    rows = [("a", float(v)) for v in rng.integers(0, 5, 200)] + [("b", float(v)) for v in rng.normal(size=31)]
    rows += [("c", 3.0)] + [("b", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.1, 0.25, 1 / 3, 0.5, 2 / 3, 0.75, 1.0]
    got = {(r.g, r.p): (r.value, r.n) for r in exact_quantiles(df, "v", probs, by=["g"], buffered_pairs=buffered).collect()}
    for g in "abc":
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for p in probs:
            value, n = got[(g, p)]
            assert n == len(vals)
            assert value == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)


def test_running_totals_and_ranks(spark):
    df = spark.createDataFrame([(f"h{i}", (i * 7) % 5) for i in range(50)], "h string, w long").repartition(4)
    rows = sorted(running_totals(df, ["w", "h"], "w").collect(), key=lambda r: r._pos)
    assert [r._pos for r in rows] == list(range(1, 51))
    expected = np.cumsum([r.w for r in rows])
    assert [r._cum for r in rows] == list(expected)
    ranked = rank_within(df, ["w"], ["h"]).collect()
    for w in range(5):
        hs = sorted(r.h for r in ranked if r.w == w)
        assert sorted((r.h, r.rank) for r in ranked if r.w == w) == [(h, i + 1) for i, h in enumerate(hs)]


@pytest.mark.parametrize("buffered", [0, 1_000_000])
def test_global_quantiles(spark, buffered):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 1, 2, 9, 9, 9, 3]], "v double")
    got = {r.p: r.value for r in exact_quantiles(df, "v", [0.25, 0.5, 0.9], buffered_pairs=buffered).collect()}
    vals = np.array([5, 1, 1, 2, 9, 9, 9, 3], dtype=float)
    assert got == {p: pytest.approx(np.quantile(vals, p)) for p in (0.25, 0.5, 0.9)}
