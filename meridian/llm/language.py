"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of 64 bytes from both ends, gives every byte position a
probability for each language, and the document's probabilities are their mean over the
whole text. It is trained in numpy by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents that teach the network, lowest hashed id first, and the piece of text taken from each.
TRAINING_DOCUMENTS = 1_000
TRAINING_CHARACTERS = 256
UNKNOWN = "und"
STEPS = 64
HIDDEN = 4
# Windows read at once: their state fits a processor's cache.
WINDOWS = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _windows(text: bytes) -> np.ndarray:
    padded = np.frombuffer(text.ljust(-(-len(text) // STEPS) * STEPS, b"\0"), np.uint8)
    return padded.reshape(-1, STEPS)


@dataclass
class ByteNetwork:
    """One gated recurrent layer in each direction and a softmax over languages at every byte."""

    languages: list[str]
    inputs: list[np.ndarray]
    states: list[np.ndarray]
    out: np.ndarray

    def _read(self, codes: np.ndarray, way: int) -> tuple[np.ndarray, list[tuple]]:
        """Hidden states at every position of ``codes`` (position, window), and what backpropagation needs."""
        h = np.zeros((codes.shape[1], HIDDEN), np.float32)
        hidden, kept = np.empty((*codes.shape, HIDDEN), np.float32), []
        for t in range(len(codes)) if way == 0 else range(len(codes) - 1, -1, -1):
            x, u = self.inputs[way][codes[t]], h @ self.states[way]
            gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * u[:, 2 * HIDDEN :])
            kept.append((t, h, update, reset, new, u[:, 2 * HIDDEN :]))
            h = h + update * (new - h)
            hidden[t] = h
        return hidden, kept

    def _positions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        both = [self._read(codes, way) for way in (0, 1)]
        hidden = np.concatenate([both[0][0], both[1][0]], -1)
        p = np.exp(np.clip(hidden @ self.out[:-1] + self.out[-1], -30, 30))
        return p / p.sum(-1, keepdims=True), hidden, [b[1] for b in both]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean position probabilities of each text; every byte counts, padding does not."""
        total, part, owner, held = np.zeros((len(texts), len(self.languages))), [], [], 0

        def flush() -> None:
            codes = np.ascontiguousarray(np.concatenate(part).T)
            p = self._positions(codes)[0] * (codes > 0)[..., None]
            np.add.at(total, np.concatenate(owner), p.sum(0))

        for i, text in enumerate(texts):
            windows = _windows(text)
            for first in range(0, len(windows), WINDOWS):
                piece = windows[first : first + WINDOWS]
                part.append(piece)
                owner.append(np.full(len(piece), i))
                held += len(piece)
                if held >= WINDOWS:
                    flush()
                    part, owner, held = [], [], 0
        if part:
            flush()
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], epochs: int = 6, seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        names = sorted(set(languages))
        draw = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
        net = cls(
            names,
            [draw(256, 3 * HIDDEN) for _ in range(2)],
            [draw(HIDDEN, 3 * HIDDEN) for _ in range(2)],
            draw(2 * HIDDEN + 1, len(names)),
        )
        pieces = [_windows(t.encode()) for t in texts]
        codes = np.concatenate(pieces)
        labels = np.repeat([names.index(x) for x in languages], [len(p) for p in pieces])
        weights = [*net.inputs, *net.states, net.out]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 128)):
                step += 1
                gradients = net._gradients(np.ascontiguousarray(codes[at].T), labels[at])
                for w, g, (m, v) in zip(weights, gradients, moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return net

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Cross-entropy gradients of all positions, carried back through time in both directions."""
        p, hidden, kept = self._positions(codes)
        real = (codes > 0)[..., None]
        error = (p - np.eye(len(self.languages), dtype=np.float32)[labels]) * real / real.sum()
        out = np.concatenate([np.einsum("tbh,tbl->hl", hidden, error), error.sum((0, 1))[None]])
        back = error @ self.out[:-1].T
        inputs, states = [np.zeros_like(w) for w in self.inputs], [np.zeros_like(w) for w in self.states]
        for way in (0, 1):
            carry = np.zeros((codes.shape[1], HIDDEN), np.float32)
            seen = np.empty((*codes.shape, 3 * HIDDEN), np.float32)
            for t, h, update, reset, new, u in reversed(kept[way]):
                g = carry + back[t, :, way * HIDDEN : (way + 1) * HIDDEN]
                g_new = g * update * (1 - new * new)
                g_update = g * (new - h) * update * (1 - update)
                g_reset = g_new * u * reset * (1 - reset)
                seen[t] = np.concatenate([g_update, g_reset, g_new], 1)
                g_u = np.concatenate([g_update, g_reset, g_new * reset], 1)
                states[way] += h.T @ g_u
                carry = g * (1 - update) + g_u @ self.states[way].T
            for k in range(3 * HIDDEN):
                inputs[way][:, k] = np.bincount(codes.ravel(), seen[..., k].ravel(), 256)
        return [*inputs, *states, out]


def train_language_network(labelled: DataFrame) -> ByteNetwork | None:
    """The network fitted on (doc_id, text, lang) rows; None when no row has both text and language."""
    room = F.greatest(F.char_length("text") - TRAINING_CHARACTERS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id"), room).cast("int") + 1
    ids = labelled.where(F.col("lang").isNotNull()).select("doc_id").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = (
        labelled.join(F.broadcast(ids), "doc_id", "left_semi")  # at most TRAINING_DOCUMENTS ids
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("doc_id", "lang", F.substring(F.col("text"), start, F.lit(TRAINING_CHARACTERS)).alias("piece"))
        .orderBy("doc_id", "lang", "piece")
        .limit(2 * TRAINING_DOCUMENTS)
        .collect()
    )
    return ByteNetwork.fit([r["piece"] for r in rows], [r["lang"] for r in rows]) if rows else None


def language(text: Column, network: ByteNetwork | None) -> Column:
    """Struct (lang, score) of the likeliest language; ``und`` with score 0 for texts without a letter."""

    @F.pandas_udf("struct<lang:string,score:double>")
    def read(texts: pd.Series) -> pd.DataFrame:
        p = network.probabilities([t.encode() for t in texts])
        return pd.DataFrame({"lang": np.array(network.languages, object)[p.argmax(1)], "score": p.max(1).clip(0, 1)})

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return nothing
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(readable, read(F.when(readable, text).otherwise(F.lit("")))).otherwise(nothing)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, learned from the ``labelled`` rows only.

    Null texts and texts without a letter are ``und``. Repeated rows are each returned.
    """
    network = train_language_network(labelled.select("doc_id", "text", "lang"))
    found = docs.select("doc_id", language(F.col("text"), network).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
