"""Small listings checked by value: top rows, previews, spread arrays, category counts, and the dashboard's single parse."""

from __future__ import annotations

from collections import Counter

from meridian.catalog import table
from meridian.operators import labels, payments as operators
from meridian.plans import hosts, journals, payments


def test_top_values_are_the_largest(spark, sf001):
    sizes = [r.rx_bytes for r in table(spark, sf001, "proxy_log").select("rx_bytes").where("rx_bytes IS NOT NULL").collect()]
    found = hosts.top_values(spark, sf001).collect()
    assert [r.rx_bytes for r in sorted(found, key=lambda r: r.rank)] == sorted(sizes, reverse=True)[:10]
    assert sorted(r["rank"] for r in found) == list(range(1, 11))


def test_preview_shows_the_first_rows(spark, sf001):
    keys = sorted((r.sourceid, r.year) for r in table(spark, sf001, "journals").collect())
    assert [(r.sourceid, r.year) for r in journals.preview(spark, sf001).collect()] == keys[:5]


def test_arrays_spread_over_numbered_columns(spark):
    rows = spark.createDataFrame([("a", [3, 7, 9]), ("b", []), ("c", None), ("d", [None, 1])], "host string, codes array<int>")
    found = labels.spread_array(rows, "codes", "code_")
    assert found.columns == ["host", "code_1", "code_2", "code_3"]
    assert sorted(map(tuple, found.collect())) == [("a", 3, 7, 9), ("b", None, None, None), ("c", None, None, None), ("d", None, 1, None)]


def test_sites_are_counted_per_category(spark, sf001):
    rows = hosts.consensus_label(spark, sf001).collect()
    sites = Counter(r.category for r in rows if r.category is not None)
    voted = Counter(r.category for r in rows if r.category is not None and r.source == "vote")
    found = hosts.category_site_counts(spark, sf001).collect()
    assert {r.category: (r.sites, r.voted) for r in found} == {c: (n, voted[c]) for c, n in sites.items()}


def test_dashboard_parses_the_export_once(spark, sf001, monkeypatch, tmp_path):
    calls, classify = [], operators.classify_payments
    monkeypatch.setattr(operators, "classify_payments", lambda *args: calls.append(1) or classify(*args))
    summary = {r.reason: r["rows"] for r in payments.payment_dashboard(spark, sf001, str(tmp_path)).collect()}
    assert len(calls) == 1
    raw = table(spark, sf001, "payments")
    assert sum(summary.values()) == raw.count()
    assert summary["kept"] == operators.clean_payments(raw).count()
