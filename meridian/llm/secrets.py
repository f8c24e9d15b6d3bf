"""Secret scanning: fixed patterns plus a small character network for findings they miss.

Patterns find assignments to secret-sounding names, access keys and long hexadecimal
strings. Every other long token that mixes in a digit is a candidate. A convolutional
network reads the candidate and the text around it, character by character; long candidates
are read in overlapping pieces, and the most suspicious one counts. It is trained
in numpy on findings labelled by the patterns: matched values against the remaining
candidates. In half of its training examples the surrounding text is blanked, so it has to
learn what a secret looks like, not only what stands around it. Scores are calibrated on
held-out findings, and the threshold is the highest that still recalls the wanted share.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(r"[0-9]")

# The network is fitted on the findings of at most this many documents, lowest hashed id first.
TRAINING_DOCUMENTS = 10_000
MIN_RECALL = 0.98
BEFORE, VALUE, AFTER = 24, 40, 24
Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, start of the secret value) of every pattern match, in text order."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign", m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access", m.start()) for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex", m.start()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, known: list[tuple[int, int, str, int]]) -> list[tuple[int, int]]:
    """Long tokens with a digit that no pattern match overlaps."""
    if not _DIGIT.search(text):
        return []
    tokens = [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])]
    starts = [start for start, *_ in known]
    reached = list(accumulate((end for _, end, *_ in known), max))  # furthest end of the matches so far

    def free(a: int, b: int) -> bool:
        before = bisect_left(starts, b)
        return not before or reached[before - 1] <= a

    return [(a, b) for a, b in tokens if free(a, b)]


def encode(text: str, start: int, end: int, at: int = 0) -> np.ndarray:
    """Character codes of the text before a token, of the token from place ``at`` on and of the text after it, padded with 0."""
    before = text[max(0, start - BEFORE) : start].encode("ascii", "replace")
    value = text[start + at : min(end, start + at + VALUE)].encode("ascii", "replace")
    after = text[end : end + AFTER].encode("ascii", "replace")
    codes = before.rjust(BEFORE, b"\0") + value.ljust(VALUE, b"\0") + after.ljust(AFTER, b"\0")
    return np.frombuffer(codes, np.uint8) & 127


def pieces(text: str, start: int, end: int) -> list[np.ndarray]:
    """The codes of a whole token, in pieces that overlap by half or more."""
    last = max(0, end - start - VALUE)
    return [encode(text, start, end, at) for at in [*range(0, last, VALUE // 2), last]]


@dataclass
class CharNetwork:
    """Embedding, one convolution with maximum pooling, and a logistic output with its threshold."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    threshold: float = 0.5
    slope: float = 1.0
    shift: float = 0.0

    WIDTH = 5

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        seen = np.lib.stride_tricks.sliding_window_view(self.embed[codes], self.WIDTH, axis=1)
        seen = np.ascontiguousarray(seen.transpose(0, 1, 3, 2)).reshape(len(codes), codes.shape[1] - self.WIDTH + 1, -1)
        maps = np.maximum(seen @ self.filters + self.bias, 0)
        # The text before the token, the token and the text after it are pooled apart.
        cuts = (0, BEFORE - self.WIDTH + 1, BEFORE + VALUE, maps.shape[1])
        best = np.stack([maps[:, a:b].argmax(1) + a for a, b in zip(cuts, cuts[1:])], 1)
        pooled = np.take_along_axis(maps, best, 1).reshape(len(codes), -1)
        return seen, best, pooled, pooled @ self.out[:-1] + self.out[-1]

    def probability(self, codes: np.ndarray) -> np.ndarray:
        logit = np.concatenate([self._forward(codes[i : i + 2048])[3] for i in range(0, len(codes), 2048)])
        return 1 / (1 + np.exp(-np.clip(self.slope * logit + self.shift, -30, 30)))

    @classmethod
    def fit(cls, codes: np.ndarray, labels: np.ndarray, epochs: int = 12, seed: int = 0) -> CharNetwork | None:
        """Train, calibrate and set the threshold; None without at least ten findings of either label."""
        if min((labels == 1).sum(), (labels == 0).sum()) < 10:
            return None
        rng = np.random.default_rng(seed)
        size, count = 8, 16
        net = cls(
            rng.normal(0, 0.3, (128, size)), rng.normal(0, 0.2, (cls.WIDTH * size, count)), np.zeros(count),
            np.append(rng.normal(0, 0.2, 3 * count), 0.0),
        )
        order = rng.permutation(len(codes))
        held, train = order[: len(order) // 5], order[len(order) // 5 :]
        weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (net.embed, net.filters, net.bias, net.out)]
        step = 0
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
                x = codes[at].copy()
                alone = rng.random(len(at)) < 0.5
                x[alone, :BEFORE] = x[alone, BEFORE + VALUE :] = 0
                seen, best, pooled, logit = net._forward(x)
                error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[at]) * weight[at] / len(at)
                g_out = np.append(pooled.T @ error, error.sum())
                g_pool = (error[:, None] * net.out[:-1] * (pooled > 0)).reshape(len(at), 3, count)
                g_maps = np.zeros((*seen.shape[:2], count))
                np.put_along_axis(g_maps, best, g_pool, 1)
                g_filters = np.einsum("nlw,nlc->wc", seen, g_maps, optimize=True)
                g_seen = (g_maps @ net.filters.T).reshape(len(at), seen.shape[1], cls.WIDTH, size)
                g_embed = np.zeros_like(net.embed)
                for k in range(cls.WIDTH):
                    np.add.at(g_embed, x[:, k : k + seen.shape[1]], g_seen[:, :, k])
                step += 1
                for p, g, (m, v) in zip(
                    (net.embed, net.filters, net.bias, net.out), (g_embed, g_filters, g_maps.sum((0, 1)), g_out), moments, strict=True
                ):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        net._calibrate(codes[held], labels[held])
        return net

    def _calibrate(self, codes: np.ndarray, labels: np.ndarray) -> None:
        """Fit slope and shift of the logit on held-out findings, then place the threshold by recall."""
        logit = self._forward(codes)[3]
        for _ in range(200):
            error = 1 / (1 + np.exp(-np.clip(self.slope * logit + self.shift, -30, 30))) - labels
            self.slope -= 0.05 * float((error * logit).mean() / (1 + (logit**2).mean()))
            self.shift -= 0.5 * float(error.mean())
        real = self.probability(codes)[labels == 1]
        self.threshold = float(np.quantile(real, 1 - MIN_RECALL, method="lower")) if len(real) else 0.5


def train_network(docs: DataFrame) -> CharNetwork | None:
    """The network fitted on findings from a bounded sample of documents."""
    sample = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    def findings(frames):
        for frame in frames:
            rows = []
            for text in frame["text"].dropna():
                known = pattern_spans(text)
                rows += [(codes.tobytes(), 1) for _, end, _, value in known for codes in pieces(text, value, end)]
                rows += [(codes.tobytes(), 0) for token in candidates(text, known) for codes in pieces(text, *token)]
            yield pd.DataFrame(rows, columns=["codes", "label"])

    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id", "left_semi")  # at most TRAINING_DOCUMENTS ids
        .select("text")
        .mapInPandas(findings, "codes binary, label int")
        .groupBy("codes", "label")
        .count()
        .orderBy(F.xxhash64("codes"), "label")
        .limit(2 * TRAINING_DOCUMENTS)
        .toPandas()
    )
    if found.empty:
        return None
    codes = np.frombuffer(b"".join(map(bytes, found["codes"])), np.uint8).reshape(len(found), -1)
    return CharNetwork.fit(codes, found["label"].to_numpy())


def spans_of(texts: list[str], network: CharNetwork | None) -> list[list[Span]]:
    """All secret spans of each text, by start and then kind."""
    found, pending, first, codes = [], [], [], []
    for i, text in enumerate(texts):
        known = pattern_spans(text)
        found.append([(a, b, kind) for a, b, kind, _ in known])
        for token in candidates(text, known) if network else []:
            pending.append((i, *token))
            first.append(len(codes))
            codes += pieces(text, *token)
    if codes:
        secret = np.maximum.reduceat(network.probability(np.stack(codes)), first) >= network.threshold
        for (i, a, b), yes in zip(pending, secret, strict=True):
            if yes:
                found[i].append((a, b, "model"))
    return [sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))) for spans in found]


def secret_spans(text: Column, network: CharNetwork | None) -> Column:
    """Array of (kind, start, end) of every secret in ``text``; places count code points, ends are exclusive."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        spans = spans_of(texts.fillna("").tolist(), network)
        return pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in s] for s in spans])

    return scan(text)


def redacted(text: Column, network: CharNetwork | None, mark: str = "[SECRET]") -> Column:
    """``text`` with every secret span replaced by ``mark``; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, spans_of(texts.fillna("").tolist(), network), strict=True):
            pieces, upto = [], 0
            for start, end, _ in spans:
                if start >= upto:
                    pieces += [text[upto:start], mark]
                upto = max(upto, end)
            out.append("".join([*pieces, text[upto:]]) if spans else text)
        return pd.Series(out, dtype=object)

    return clean(text)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document; null and empty texts have no spans, repeated rows are each returned."""
    docs = docs.select("doc_id", "text")
    return docs.select("doc_id", secret_spans(F.col("text"), train_network(docs)).alias("spans"))
