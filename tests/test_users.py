"""User jobs and traffic reports against plain Python over a made-up proxy log."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from meridian.operators import hosts, traffic

START = dt.datetime(2024, 8, 1, 22)
RULES = [("news.com", "news.com", False, "news"), ("games.net", "games.net", False, "games"), ("com", "com", True, "bare")]
CATEGORY = {"a.news.com": "news", "news.com": "news", "games.net": "games", "com": "bare", "x.org": "other", None: "other"}
COLUMNS = (
    "ts_millis timestamp_ntz, cn string, proxy_service string, error string, req_host string, tx_bytes long, rx_bytes long"
)


@pytest.fixture(scope="module")
def rows():
    """Made-up requests: one user has half of them, some repeat, hosts and users may be null."""
    rng = random.Random(3)
    made = []
    for _ in range(400):
        at = START + dt.timedelta(minutes=10 * rng.randrange(600))
        made.append((at, rng.choice(["hot", "hot", "hot", "u1", "u2", None]), rng.choice(["p", "q"]),
                     rng.choice([None, " ", "timeout"]), rng.choice(list(CATEGORY)), rng.choice([None, 5]), rng.randrange(9)))
    return made + made[:40]


@pytest.fixture(scope="module")
def log(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5).persist()


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, rule_domain string, exact boolean, category string")


def test_traffic_reports_count_every_row(log, rules, rows):
    category = lambda r: CATEGORY[r[4]]
    coverage = {r.category: (r.requests, r.hosts) for r in traffic.category_coverage(log, rules).collect()}
    assert coverage == {c: (sum(category(r) == c for r in rows), len({r[4] for r in rows if r[4] and category(r) == c}))
                        for c in set(map(category, rows))}
    ranked = [(r.category, r.requests) for r in traffic.category_counts(log, rules).orderBy("rank").collect()]
    assert ranked == sorted(Counter(map(category, rows)).items(), key=lambda x: (-x[1], x[0]))
    days, measures, hours = defaultdict(list), defaultdict(list), defaultdict(set)
    for r in rows:
        days[r[0].date(), category(r)].append(r[1])
        measures[r[2], category(r)].append(r)
        hours[category(r), r[0].hour].add(r[1])
    got = {(r.day, r.category): (r.requests, r.users) for r in traffic.daily_category_traffic(log, rules).collect()}
    assert got == {k: (len(v), len(set(v) - {None})) for k, v in days.items()}
    got = {(r.proxy_service, r.category): tuple(r)[2:] for r in traffic.traffic_measures(log, rules).collect()}
    assert got == {k: (len(v), sum(r[3] == "timeout" for r in v), sum(r[5] or 0 for r in v), sum(r[6] for r in v),
                       len({r[4] for r in v} - {None})) for k, v in measures.items()}
    table = traffic.hourly_users(log, rules).collect()
    assert {(r.category, h): r[f"h{h:02d}"] for r in table for h in range(24)} == {
        (c, h): len(hours[c, h] - {None}) for c in set(map(category, rows)) for h in range(24)
    }
