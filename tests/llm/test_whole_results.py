"""Whole results of the corpus jobs against plain Python over the same tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from meridian.llm import decontaminate, jobs

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, base):
    return spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "source").collect()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("sent", ["to every task", "by shuffle"])
def test_benchmark_overlap(spark, base, docs, monkeypatch, sent):
    if sent == "by shuffle":
        monkeypatch.setattr(decontaminate, "small_side", lambda df, *_, **__: (df, False))
    items = {}
    for item in spark.read.parquet(f"{base}/benchmark.parquet").collect():
        w = WORD.findall((item.text or "").translate(LOWER))
        for k in range(max(1, len(w) - 12) if w else 0):
            items.setdefault(tuple(w[k : k + 13]), set()).add(str(item.item_id))
    sizes = {len(phrase) for phrase in items}
    want = Counter()
    for doc in docs:
        w, hit, found = WORD.findall((doc.text or "").translate(LOWER)), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in items:
                    hit.update(range(k, k + n))
                    found |= items[tuple(w[k : k + n])]
        digest = sha(",".join(sorted(found)))
        want[doc.doc_id, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)] += 1
    got = jobs.benchmark_overlap(spark, base).drop("near_items").collect()
    assert Counter(map(tuple, got)) == want


def test_secret_findings(spark, base, docs):
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = Counter()
    for doc in docs:
        text = doc.text or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = Counter(kind for _, kind, _ in spans)
        digest = sha(",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans)))
        want[doc.doc_id, kinds[0], kinds[1], kinds[2], digest] += 1
    got = jobs.secret_findings(spark, base).drop("spans").collect()
    assert Counter(map(tuple, got)) == want


def test_quality_counts(spark, base, docs):
    want = Counter()
    for doc in docs:
        text = doc.text or ""
        w = SPACED.findall(text)
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {i for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for i in range(k, k + 5)}
        lines = Counter(line for line in text.split("\n") if SPACED.search(line))
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        want[doc.doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
             lines.total() - len(lines), len(repeated), failed] += 1
    got = jobs.quality_verdicts(spark, base).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    ).collect()
    assert Counter(tuple(r)[:-1] for r in got) == want
    assert not any(r.kept for r in got if r.base_failed)


def test_source_mix(spark, base, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(SPACED.findall(doc.text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left = {}, 1.5 * sizes.total()
    while len(target) < len(names):
        level = left / sum(weight[s] for s in names if s not in target)
        full = [s for s in names if s not in target and level * weight[s] > 2 * sizes[s]]
        if not full:
            target |= {s: level * weight[s] for s in names if s not in target}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
    got = jobs.source_mix(spark, base).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((d.doc_id, len(SPACED.findall(d.text or ""))) for d in docs)
    taken, longest = Counter(), Counter()
    for r in got:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(target[r.source]))
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
    copies = max(Counter(d.doc_id for d in docs).values())  # rows that repeat an id are taken together
    assert all(abs(taken[s] - target[s]) <= copies * longest[s] for s in names)


def test_url_verdicts(spark, base):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    want = Counter()
    for page in spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url").collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page.url or "")
        host, path = (parts[1].translate(LOWER), parts[2]) if parts else ("", "")
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        want[page.page_id, host, path, max(fits, key=len, default=None)] += 1
    got = jobs.url_verdicts(spark, base).collect()
    assert Counter((r.page_id, r.host, r.path, r.rule) for r in got) == want
    assert all(r.verdict == rules.get(r.rule, r.verdict) and r.verdict in ("allow", "block") for r in got)
