"""Label parsing, voting, rules and classification against plain-Python statements of the rules."""

import pandas as pd
import pytest

from meridian.operators import hosts as hops
from meridian.operators import labels as lops
from meridian.plans import hosts
from tests import brute as B


def _key(t):
    return tuple("" if x is None else str(x) for x in t)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def tables(base):
    def rd(t):
        return pd.read_parquet(f"{base}/{t}.parquet")
    return {t: rd(t) for t in ["url_responses", "category_codes", "vendor_reports", "model_labels", "proxy_log"]}


def test_category_codes(spark, base, tables):
    r = tables["url_responses"]
    got = sorted((x.url, x.host, tuple(x.codes)) for x in hosts.category_codes_parse(spark, base).collect())
    want = sorted((u, B.host_from_url(u), tuple(B.codes_of(c))) for u, c in zip(r.url, r.category))
    assert got == want


def test_vendor_verdicts(spark, base, tables):
    got = sorted((x.host, x.vendor, x.label) for x in hosts.vendor_verdicts(spark, base).collect())
    assert sorted(got, key=_key) == sorted(B.vendor_verdicts(tables["vendor_reports"]), key=_key)


def test_merge_consensus_rules_and_classification(spark, base, tables):
    t = tables
    rows = B.merged(t["model_labels"], t["url_responses"], t["category_codes"], t["vendor_reports"])
    got = {
        r.host: dict(cats_base=r.cats_base, cats_gpt=r.cats_gpt, alpha_1=r.alpha_1, alpha_2=r.alpha_2,
                     votes=dict(r.votes))
        for r in hosts.merge_label_sources(spark, base).collect()
    }
    assert got == rows
    cons = B.consensus(rows)
    assert {r.host: (r.category, r.source, r.votes) for r in hosts.consensus_label(spark, base).collect()} == cons
    rules = B.rules(cons)
    assert sorted(tuple(r) for r in hosts.host_rules(spark, base).collect()) == sorted(rules)
    for r in hosts.classify_hosts(spark, base).collect():
        assert r.host == B.norm_host(r.req_host)
        assert r.category == B.classify(r.host, rules)


def test_backtest_judges_each_host_by_the_others(spark, base, tables):
    rules = [tuple(r) for r in hosts.host_rules(spark, base).collect()]
    by_domain = {}
    for rule in rules:
        by_domain.setdefault(rule[1], []).append(rule)

    def given(host, without=None):
        parts = host.split(".")
        near = [r for i in range(len(parts)) for r in by_domain.get(".".join(parts[i:]), []) if r[0] != without]
        found = B.classify(host, near)
        return None if found == "other" and "other" not in {r[3] for r in near} else found

    visits = tables["proxy_log"]["req_host"].map(B.norm_host).value_counts()
    want = {c: [0] * 7 for *_, c in rules}
    for host, _, _, category in rules:
        assigned, unseen, requests = given(host), given(host, without=host), int(visits.get(host, 0))
        if assigned is not None:
            want[assigned][1] += 1
        recalled = assigned == category
        for i, n in enumerate([1, 0, recalled, unseen == category, unseen is None, requests, requests * recalled]):
            want[category][i] += n
    got = {r.category: list(r)[1:] for r in hosts.host_rules_backtest(spark, base).collect()}
    assert got == want


def test_agreement_matrix_is_symmetric(spark, base):
    m = {(r.source_a, r.source_b): r.matches for r in hosts.agreement_matrix(spark, base).collect()}
    assert len(m) == 15 * 15
    for (a, b), v in m.items():
        assert m[(b, a)] == v
        if a == b:
            assert v == 0


def test_rule_edge_cases(spark):
    # Made-up hosts and labels for the matching rules.
    labelled = spark.createDataFrame(
        [("www.a.com", "news"), ("1.2.3.4", "ip"), ("a.com", "news"), ("a.com", "games"), ("intranet", "corp")],
        "host string, category string",
    )
    rules = hops.host_rules(labelled)
    log = spark.createDataFrame(
        [(h,) for h in ["a.com", "X.Y.A.COM.", "ba.com", "11.2.3.45", "1.2.3.4:8080", "intranet", "b.intranet",
                        "bad label.a.com", "пример.a.com", None]],
        "req_host string",
    )
    got = {r.req_host: r.category for r in hops.classify_requests(log, rules).collect()}
    assert got["a.com"] == "games"
    assert got["X.Y.A.COM."] == "games"
    assert got["ba.com"] == "other"
    assert got["11.2.3.45"] == "other"
    assert got["1.2.3.4:8080"] == "ip"
    assert got["intranet"] == "corp"
    assert got["b.intranet"] == "other"
    assert got["bad label.a.com"] == "other"
    assert got["пример.a.com"] == "games"
    assert got[None] == "other"


def test_vote_ties_and_fallback(spark):
    merged = spark.createDataFrame(
        [("h1", "gpt1", {"Ardent": "z", "Bit.Guard": "a", "Kestrel": "a", "Norvale ThreatScope": "z"}),
         ("h2", "gpt2", {"Ardent": None, "Rootline": "uncategorized", "Other": "news"}),
         ("h3", None, {})],
        "host string, cats_gpt string, votes map<string,string>",
    )
    got = {r.host: (r.category, r.source, r.votes) for r in lops.consensus(merged).collect()}
    assert got == {"h1": ("z", "vote", 2), "h2": ("gpt2", "model", 0), "h3": (None, "model", 0)}


def test_literal_parsing_edge_cases(spark):
    # Made-up response texts, including malformed and truncated ones.
    texts = [
        (1, None), (2, "{'category': {'categories': [3, 7]"), (3, "{'category': {'categories': [5, 6]}, 'success': True}"),
        (4, '{"category": {"categories": [8]}, "success": true}'), (5, ""), (6, "{'category': None}"),
        (7, "{'category': {'categories': [1]}} trailing"), (8, "{'category': {'note': 'it\\'s \"x\"', 'categories': [2]}}"),
    ]
    df = spark.createDataFrame(texts, "k int, t string")
    got = {r.k: list(r.c) for r in df.select("k", lops.category_codes(df.t).alias("c")).collect()}
    assert got == {1: [], 2: [], 3: [5, 6], 4: [8], 5: [], 6: [], 7: [], 8: [2]}
    reports = spark.createDataFrame(
        [(0, "f", "a.com", "{'V1': 'news, media', 'V2': 'Games', 'v2': 'x', 'V3': 'a', 'V4': 'b', 'V5': 'c', "
                           "'V6': 'd', 'V7': 'e'}"),
         (1, "f", "b.com", "{}"), (2, "f", "c.com", "{'V1': 'x'")],
        "row_index long, src_file string, url string, cats string",
    )
    v = sorted((r.host, r.vendor, r.label) for r in lops.vendor_verdicts(reports).collect() if r.host == "a.com")
    assert len(v) == 8 and ("a.com", "V1", "news, media") in v and ("a.com", "v2", "x") in v
    empties = {r.host: (r.vendor, r.label) for r in lops.vendor_verdicts(reports).collect() if r.host != "a.com"}
    assert empties == {"b.com": (None, None), "c.com": (None, None)}


def test_keyword_paths_agree(spark, sf001):
    from meridian.catalog import table

    hosts_df = hosts.host_visit_rollup(spark, sf001)
    rules = table(spark, sf001, "keyword_rules")
    broadcast = sorted(tuple(r) for r in hops.keyword_labels(hosts_df, rules).collect())
    gram = sorted(tuple(r) for r in hops.keyword_labels(hosts_df, rules, broadcast_rows=0).collect())
    assert broadcast == gram
