"""Weights of label sources against plain Python over the same merged labels."""

from __future__ import annotations

import pytest

from meridian.operators import source_trust
from meridian.operators.labels import VOTERS
from meridian.plans import hosts
from meridian.sources.tables import read_published

SOURCES = ["cats_base", "cats_gpt", "alpha_1", "alpha_2", *VOTERS]


def heaviest(given, weights):
    totals = {}
    for source, label in given.items():
        totals[label] = totals.get(label, 0) + weights[source]
    return min(totals, key=lambda label: (-totals[label], label))


def weigh(rows):
    hosts_labels = {}
    for r in rows:
        given = {**{s: r[s] for s in SOURCES[:4]}, **{v: r.votes.get(v) for v in VOTERS}}
        given = {s: v.strip().lower() for s, v in given.items() if v is not None}
        hosts_labels[r.host] = {s: v for s, v in given.items() if v not in ("", "uncategorized", "others")}
    counted = [g for g in hosts_labels.values() if len(g) > 1]
    weights = dict.fromkeys(SOURCES, 1000)
    for _ in range(20):
        labels, agreed = dict.fromkeys(SOURCES, 0), dict.fromkeys(SOURCES, 0)
        for given in counted:
            for source, label in given.items():
                labels[source] += 1
                agreed[source] += heaviest({s: v for s, v in given.items() if s != source}, weights) == label
        before, weights = weights, {s: 1000 * agreed[s] // labels[s] if labels[s] else 0 for s in SOURCES}
        if weights == before:
            break
    best = {host: heaviest(given, weights) for host, given in hosts_labels.items() if given}
    return {s: (labels[s], agreed[s], weights[s]) for s in SOURCES}, best


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_weights_and_labels_equal_plain_python(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    expected, best = weigh(hosts.merged(spark, base).collect())
    found = hosts.source_reliability(spark, base, str(tmp_path))
    assert {r.source: (r.labels, r.agreed, r.weight) for r in found.collect()} == expected
    assert dict(map(tuple, read_published(spark, str(tmp_path), "host_labels").collect())) == best


def test_ties_go_to_the_smallest_label_and_silent_sources_weigh_nothing(spark):
    # Invented labels.
    rows = [("a.com", "News", " news ", "sport", "art", {}), ("b.com", "Others", "web", None, None, {}), ("c.com", None, None, None, None, {})]
    merged = spark.createDataFrame(rows, "host string, cats_base string, cats_gpt string, alpha_1 string, alpha_2 string, votes map<string,string>")
    labelled = source_trust.source_labels(merged)
    found = {r.source: (r.labels, r.agreed, r.weight) for r in source_trust.source_reliability(labelled).collect()}
    expected, _ = weigh(merged.collect())
    assert found == expected
    assert found["Ardent"] == (0, 0, 0)
    none = source_trust.source_reliability(labelled.where("false")).collect()
    assert {(r.labels, r.agreed, r.weight) for r in none} == {(0, 0, 0)}
