"""Approximate payment quantiles stay within their stated rank error of the exact ranks."""

import pytest

from meridian.plans import payments


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_quantiles_within_rank_error(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    clean = payments.clean(spark, base).select("month", "final_sum").toPandas()
    got = payments.approx_payment_quantiles(spark, base).toPandas()
    assert len(got) == 5 * clean["month"].nunique()
    for (month, p), row in got.set_index(["month", "p"]).iterrows():
        values = clean.loc[clean["month"] == month, "final_sum"]
        n = len(values)
        assert row["n"] == n
        below, upto = int((values < row["value"]).sum()), int((values <= row["value"]).sum())
        # Some rank the value holds in the sorted month lies within 0.01 n of p n.
        assert below - 0.01 * n <= p * n <= upto + 0.01 * n, (month, p, row["value"])
        assert (values == row["value"]).any()
