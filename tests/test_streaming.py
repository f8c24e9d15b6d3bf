"""The proxy-log stream survives a stop: a restart neither loses nor repeats rows."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from meridian.streaming import proxy


def _batch(spark, start, n, repeat_every=5):
    # Made-up proxy requests; every fifth row is delivered twice.
    rows = []
    for i in range(start, start + n):
        ts = dt.datetime(2024, 8, 1) + dt.timedelta(minutes=i)
        row = (ts, f"u{i % 3}", "10.0.0.1", 8080, "https", None, f"H{i % 4}.example.com:443", 10, 20,
               ts + dt.timedelta(seconds=30))
        rows.append(row)
        if i % repeat_every == 0:
            rows.append(row)
    return spark.createDataFrame(rows, proxy.PROXY_SCHEMA)


def test_ingest_restarts_without_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    landing, staged = os.path.join(work, "landing"), os.path.join(work, "staged")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    os.makedirs(landing)
    for k, (start, n) in enumerate([(0, 40), (40, 40), (80, 40)]):
        _batch(spark, start, n).coalesce(1).write.parquet(os.path.join(staged, str(k)))
    def land(k):
        src = os.path.join(staged, str(k))
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(src, name), os.path.join(landing, f"{k}-{name}"))
    land(0)
    proxy.ingest(spark, landing, table, ckpt)
    first = proxy.read_ingested(spark, table).count()
    assert first == 40
    land(1)
    land(2)
    proxy.ingest(spark, landing, table, ckpt)  # restart from the checkpoint
    got = proxy.read_ingested(spark, table)
    assert got.count() == 120
    assert got.distinct().count() == 120
    assert {r.host for r in got.select("host").distinct().collect()} == {f"h{i}.example.com" for i in range(4)}
    assert got.where(F.col("day") != F.to_date("ts_millis")).count() == 0


def test_hourly_counts_match_brute_force_across_restart(spark):
    # Made-up requests: repeated deliveries, one row 3 days late (counted), one 5 days late (left out).
    base = dt.datetime(2024, 8, 1)
    files = [[], [], []]
    for i in range(90):
        ts = base + dt.timedelta(minutes=7 * i)
        host = "other.test" if i % 7 == 0 else f"H{i % 4}.example.com:443"
        row = (ts, f"u{i % 3}", "10.0.0.1", 8080, "https", None, host, i, 2 * i, ts + dt.timedelta(seconds=30))
        files[i // 30].append(row)
        if i % 5 == 0:
            files[i // 30].append(row)
    last_ingest = max(r[-1] for r in files[2])
    late = (base, "u9", "10.0.0.1", 8080, "https", None, "h1.example.com", 5, 5, last_ingest + dt.timedelta(minutes=1))
    too_late = (last_ingest - dt.timedelta(days=5), "u9", "10.0.0.1", 8080, "https", None, "h2.example.com", 7, 7,
                last_ingest + dt.timedelta(minutes=2))
    late = (last_ingest - dt.timedelta(days=3), *late[1:])
    files[2] += [late, too_late]

    rules = spark.createDataFrame([("h0.example.com", "example.com", False, "web")],
                                  "host string, rule_domain string, exact boolean, category string")
    work = tempfile.mkdtemp(prefix="run-hourly-", dir="/tmp")
    landing, out, ckpt = (os.path.join(work, p) for p in ("landing", "out", "ckpt"))
    os.makedirs(landing)

    def land(k):
        staged = os.path.join(work, f"staged-{k}")
        spark.createDataFrame(files[k], proxy.PROXY_SCHEMA).coalesce(1).write.parquet(staged)
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(staged, name), os.path.join(landing, f"{k}-{name}"))

    land(0)
    land(1)
    proxy.hourly_category_counts(spark, landing, rules, out, ckpt)
    land(2)
    proxy.hourly_category_counts(spark, landing, rules, out, ckpt)  # restart from the checkpoint

    expected = {}
    for r in {r for f in files for r in f}:
        ts, host, tx, rx, ingest = r[0], r[6], r[7], r[8], r[9]
        if ingest > ts + dt.timedelta(days=4):
            continue
        key = (ts.replace(minute=0, second=0, microsecond=0), "web" if "example.com" in host else "other")
        n, b = expected.get(key, (0, 0))
        expected[key] = (n + 1, b + tx + rx)
    got = {(r.hour, r.category): (r.requests, r.bytes) for r in proxy.read_hourly_counts(spark, out).collect()}
    assert got == expected


def _land(spark, work, landing, k, rows):
    """Write ``rows`` as one more file of the landing folder."""
    staged = os.path.join(work, f"staged-{k}")
    spark.createDataFrame(rows, proxy.PROXY_SCHEMA).coalesce(1).write.parquet(staged)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(staged, name), os.path.join(landing, f"{k}-{name}"))


def _request(user, host, asked, arrived):
    # Made-up requests; times are minutes of one day.
    day = dt.datetime(2024, 8, 1)
    return (day + dt.timedelta(minutes=asked), user, "10.0.0.1", 8080, "https", None, host, 1, 1, day + dt.timedelta(minutes=arrived))


def test_files_that_land_late_are_kept(spark):
    work = tempfile.mkdtemp(prefix="run-late-", dir="/tmp")
    landing, table, ckpt = (os.path.join(work, p) for p in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    new, old = [_request("u", "a.com", t, t) for t in (1000, 1001)], [_request("u", "a.com", t, t) for t in (1, 1, 2)]
    for k, rows in enumerate([new, new, old]):  # the last file is 16 hours behind, the second a copy
        _land(spark, work, landing, k, rows)
        proxy.ingest(spark, landing, table, ckpt)
    found = proxy.read_ingested(spark, table)
    assert sorted(r.ingest_ts for r in found.collect()) == sorted({r[-1] for r in new + old})


def test_one_alert_per_user_and_risky_host(spark):
    work = tempfile.mkdtemp(prefix="run-alerts-", dir="/tmp")
    landing, out, ckpt = (os.path.join(work, p) for p in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    scores = spark.createDataFrame([("bad.com", 7.0), ("worse.com", 9.5), ("fine.com", 6.9)], "host string, threat_score double")
    first = [_request("a", "BAD.com.", 5, 20), _request("a", "bad.com:443", 3, 20), _request("a", "bad.com", 1, 21),
             _request("b", "fine.com", 1, 2), _request(None, "bad.com", 1, 2), _request("c", None, 1, 2)]
    later = [first[0], _request("a", "bad.com", 0, 30), _request("a", "worse.com", 29, 31), _request("b", "bad.com", 2, 32)]
    for k, rows in enumerate([first, later]):
        _land(spark, work, landing, k, rows)
        proxy.risk_alerts(spark, landing, scores, out, ckpt)  # the second run restarts from the checkpoint
    day = dt.datetime(2024, 8, 1)
    found = {(r.cn, r.host, (r.alerted_at - day).seconds // 60, (r.requested_at - day).seconds // 60, r.score)
             for r in spark.read.parquet(out).collect()}
    assert found == {("a", "bad.com", 20, 3, 7.0), ("a", "worse.com", 31, 29, 9.5), ("b", "bad.com", 32, 2, 7.0)}
    assert spark.read.parquet(out).count() == 3


def test_replayed_alerts_are_not_repeated(spark):
    work = tempfile.mkdtemp(prefix="run-replay-", dir="/tmp")
    landing, out, ckpt, stopped = (os.path.join(work, p) for p in ("landing", "out", "ckpt", "stopped"))
    os.makedirs(landing)
    scores = spark.createDataFrame([("bad.com", 7.0)], "host string, threat_score double")
    for k, user in enumerate("ab"):
        _land(spark, work, landing, k, [_request("a", "bad.com", k, k), _request(user, "bad.com", k, k)])
        query = proxy.risk_alerts(spark, landing, scores, out, ckpt)
        # Pairs are grouped by the batch's own shuffle, not one by one in a state of every user and host.
        assert not any(p["stateOperators"] for p in query.recentProgress)
    # The checkpoint as a stop leaves it when the second batch is written but not yet committed.
    shutil.copytree(ckpt, stopped, ignore=lambda folder, names: [
        n for n in names if folder.endswith("commits") and n in ("1", ".1.crc")
    ])
    proxy.risk_alerts(spark, landing, scores, out, stopped)
    assert os.path.exists(os.path.join(stopped, "commits", "1"))
    assert sorted(r.cn for r in proxy.read_alerts(spark, out).collect()) == ["a", "b"]
