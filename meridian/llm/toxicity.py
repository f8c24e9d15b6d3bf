"""Toxic span tagging with a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Words that occur far more often in
toxic documents than in clean ones mark the toxic tokens of labelled documents; the field
learns a weight per word and for each transition from these. Forward-backward passes give
every token its marginal probability. Tokens above one half form the offending spans. The
score follows from the expected number of toxic tokens in the worst passage of the text: over
a whole text, the small probabilities of clean words would add up with its length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that teach the field, per label, lowest hashed id first.
TRAINING_DOCUMENTS = 1_000
CHUNK = 64
# Characters of the passages that the field learns from and that a text is judged by.
PASSAGE = 4_000
_TOKEN = re.compile(r"[^\W\d_]+")


def _lower(text: str) -> str:
    """``text`` in lower case and of equal length: the dotted capital I alone would become two characters."""
    return text.replace("\u0130", "i").lower()


def _chunks(tokens: np.ndarray) -> np.ndarray:
    """Token ids in rows of ``CHUNK``, padded with -1."""
    rows = max(1, -(-len(tokens) // CHUNK))
    out = np.full(rows * CHUNK, -1)
    out[: len(tokens)] = tokens
    return out.reshape(rows, CHUNK)


def _worst_passage(text: str, p: np.ndarray) -> float:
    """The highest sum of the tokens' values ``p`` over any ``PASSAGE`` characters of the text."""
    if len(text) <= PASSAGE:
        return float(p.sum())
    places = np.array([m.span() for m in _TOKEN.finditer(_lower(text))], np.int64).reshape(-1, 2)
    upto = np.concatenate([[0], np.cumsum(p[: len(places)])])
    end = np.searchsorted(places[:, 1], places[:, 0] + PASSAGE, "right")
    return float((upto[end] - upto[:-1]).max(initial=0))


@dataclass
class SpanField:
    """Word weights (the last one for all other words), transition weights and the score's logistic curve."""

    words: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def tokens(self, text: str) -> np.ndarray:
        other = len(self.words)
        return np.array([self.words.get(w, other) for w in _TOKEN.findall(_lower(text))], np.int64)

    def passes(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward odds of the toxic state at every place, and the words' own odds."""
        own = np.exp(np.clip(np.where(chunks >= 0, self.weights[chunks], -20), -20, 20)).T
        (cc, ct), (tc, tt) = np.exp(self.moves)
        ahead, behind = np.empty_like(own), np.ones_like(own)
        ahead[0] = own[0]
        for t in range(1, len(own)):
            ahead[t] = own[t] * (ct + tt * ahead[t - 1]) / (cc + tc * ahead[t - 1])
        for t in range(len(own) - 2, -1, -1):
            then = own[t + 1] * behind[t + 1]
            behind[t] = (tc + tt * then) / (cc + ct * then)
        return ahead, behind, own

    def marginals(self, chunks: np.ndarray) -> np.ndarray:
        ahead, behind, _ = self.passes(chunks)
        odds = ahead * behind
        return (odds / (1 + odds)).T * (chunks >= 0)

    def judge(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Score of each text and the token places that are more likely toxic than not."""
        chunks = [_chunks(self.tokens(t)) for t in texts]
        sizes = [len(c) for c in chunks]
        p = self.marginals(np.concatenate(chunks)) if chunks else np.zeros((0, CHUNK))
        ends = np.cumsum(sizes)
        expected = np.array([_worst_passage(t, p[e - n : e].ravel()) for t, e, n in zip(texts, ends, sizes, strict=True)])
        marks = [np.flatnonzero(p[e - n : e].ravel() > 0.5) for e, n in zip(ends, sizes, strict=True)]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(20 * expected) + self.shift, -30, 30))), marks

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, rounds: int = 50) -> SpanField:
        """Train on labelled documents. Without any, nothing counts as toxic."""
        if not texts:
            return cls({}, np.array([-4.0]), np.zeros((2, 2)), shift=-3.0)
        found = [_TOKEN.findall(_lower(t)) for t in texts]
        counts: dict[str, list[int]] = {}
        for words, label in zip(found, toxic, strict=True):
            for w in set(words):
                counts.setdefault(w, [0, 0])[label] += 1
        n = np.maximum(np.bincount(toxic, minlength=2), 1)
        common = {w: (a / n[0], b / n[1]) for w, (a, b) in counts.items() if a + b >= 5}
        # Toxic words: in at least 1 % of toxic documents and ten times as often as in clean ones.
        marks = {w for w, (a, b) in common.items() if b >= 0.01 and b >= 10 * (a + 0.5 / n[0])}
        field = cls({w: i for i, w in enumerate(sorted(common))}, np.full(len(common) + 1, -4.0), np.zeros((2, 2)))
        bad = np.array([w in marks for w in sorted(common)] + [False])
        chunks = [_chunks(field.tokens(t)) for t in texts]
        label = np.repeat(toxic, [len(c) for c in chunks])
        every = np.concatenate(chunks)
        truth = (bad[every] & (every >= 0) & (label[:, None] == 1)).astype(float)
        real, seen = every >= 0, np.bincount(every[every >= 0], minlength=len(bad)) + 1.0
        pairs = real[:, 1:] & real[:, :-1]
        for _ in range(rounds):
            ahead, behind, own = field.passes(every)
            odds = ahead * behind
            gap = (truth - (odds / (1 + odds)).T) * real
            grown = np.bincount(every[real], gap[real], minlength=len(bad)) / seen
            left, right = ahead[:-1], own[1:] * behind[1:]
            joint = np.stack([np.ones_like(left), right, left, left * right]) * np.exp(field.moves).reshape(4, 1, 1)
            joint = (joint / joint.sum(0)).transpose(0, 2, 1)[:, pairs].mean(1) if pairs.any() else np.zeros(4)
            a, b = truth[:, :-1][pairs], truth[:, 1:][pairs]
            wanted = np.array([((1 - a) * (1 - b)).mean(), ((1 - a) * b).mean(), (a * (1 - b)).mean(), (a * b).mean()]) if pairs.any() else joint
            field.weights = field.weights + 4 * grown - 0.001 * field.weights
            field.moves = field.moves + 2 * (wanted - joint).reshape(2, 2)
        field._calibrate(chunks, toxic)
        return field

    def _calibrate(self, chunks: list[np.ndarray], toxic: np.ndarray) -> None:
        x = np.log1p(20 * np.array([self.marginals(c).sum() for c in chunks]))
        for _ in range(3000):
            p = 1 / (1 + np.exp(-np.clip(self.slope * x + self.shift, -30, 30)))
            self.slope -= 0.5 * float(((p - toxic) * x).mean())
            self.shift -= 0.5 * float((p - toxic).mean())


def train_span_field(docs: DataFrame, labels: DataFrame) -> SpanField:
    """The field fitted on a bounded sample of ``labels`` (doc_id, toxic) and their texts."""
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [
        known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for k in (0, 1)
    ]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # at most twice TRAINING_DOCUMENTS rows
    # Very long texts teach through their middle part, so the sample's size is bounded too.
    middle = F.greatest(F.char_length("text") / 2 - PASSAGE // 2, F.lit(0)).cast("int") + 1
    rows = (
        docs.where(F.col("text").isNotNull())
        .join(sample, "doc_id")
        .select("doc_id", "toxic", F.substring(F.col("text"), middle, F.lit(PASSAGE)).alias("text"))
        .orderBy("doc_id", "text")
        .limit(2 * TRAINING_DOCUMENTS)
        .collect()
    )
    return SpanField.fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64))


def toxicity(text: Column, field: SpanField) -> Column:
    """Struct (score, spans): probability that the text is toxic, and its offending words by code point."""

    @F.pandas_udf("struct<score:double,spans:array<struct<start:int,end:int>>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        scores, spans = [], []
        texts = texts.fillna("").tolist()
        for first in range(0, len(texts), 256):
            part = texts[first : first + 256]
            score, marks = field.judge(part)
            scores.append(score)
            for t, m in zip(part, marks, strict=True):
                places = [x.span() for x in _TOKEN.finditer(_lower(t))] if len(m) else []
                spans.append([{"start": places[i][0], "end": places[i][1]} for i in m])
        return pd.DataFrame({"score": np.concatenate(scores) if scores else [], "spans": spans})

    return tag(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, spans) for every document; null and empty texts score like texts without toxic words."""
    field = train_span_field(docs.select("doc_id", "text"), labels)
    found = docs.select("doc_id", toxicity(F.col("text"), field).alias("found"))
    return found.select("doc_id", "found.score", "found.spans")
