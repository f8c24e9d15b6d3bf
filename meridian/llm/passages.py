"""Repeated passages across documents: paragraph MinHash banding with exact verification.

A document is read as paragraphs (lines of at least 20 words) and as 30-word windows whose
starts depend on the words alone. Any passage of 51 words or more that two documents share
holds at least one such window, wherever it begins, so passages inside longer paragraphs are
found too. Around the places found, the windows at every word are compared as well: they reach
to the passage's first and last word.

Equal pieces meet through a hash of their words. Edited paragraphs meet through MinHash
bands: with eight bands of two values, paragraphs that are 80 % alike share a band with a
probability of 0.9997. The Jaccard similarity of all paragraphs that meet is then computed
exactly, and links are followed to whole clusters. The first document of a cluster keeps the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import pin
from meridian.llm.components import connected_components
from meridian.llm.jaccard import block_links, meetings
from meridian.llm.wordhash import gram_hashes, mix, text_slices, words_of
from meridian.operators.joins import small_side

SHINGLE = 5
PARAGRAPH_WORDS = 20
WINDOW_WORDS = 30
# Among any so many neighbouring words one starts a window: 21 + 30 words make the 51 above.
WINDOW_GAP = 21
BANDS, ROWS = 8, 2
MIN_PERCENT = 80
_SEEDS = np.random.default_rng(3).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def _starts(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest word-pair hash in every run of ``WINDOW_GAP`` words."""
    pair = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    least = (pair >> np.uint64(32) << np.uint64(32)) | np.arange(len(pair), dtype=np.uint64)
    wide, out = 1, least
    while wide * 2 <= WINDOW_GAP:
        out = np.minimum(out[:-wide], out[wide:]) if len(out) > wide else out
        wide *= 2
    rest = WINDOW_GAP - wide
    out = np.minimum(out[:-rest], out[rest:]) if rest and len(out) > rest else out
    return np.unique(out & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _pieces(data: np.ndarray, offsets: np.ndarray):
    """(words, first word, end word, is paragraph) of every piece in a slice of texts."""
    words = words_of(data, offsets)
    n = len(words.hash)
    if n < PARAGRAPH_WORDS:
        none = np.zeros(0, np.int64)
        return words, none, none, none.astype(bool)
    line = np.cumsum(words.data == 10)[words.start]
    begins = np.flatnonzero(np.concatenate([[True], (words.row[1:] != words.row[:-1]) | (line[1:] != line[:-1])]))
    ends = np.append(begins[1:], n)
    long = ends - begins >= PARAGRAPH_WORDS
    begins, ends = begins[long], ends[long]
    at = _starts(words.hash)
    at = at[at + WINDOW_WORDS <= n]
    at = at[words.row[at] == words.row[at + WINDOW_WORDS - 1]]
    first = np.concatenate([begins, at])
    return words, first, np.concatenate([ends, at + WINDOW_WORDS]), np.arange(len(first)) < len(begins)


def _content(words, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each piece's words in order."""
    step = np.uint64(0x9E3779B97F4A7C15)
    power = np.cumprod(np.full(len(words.hash) + 1, step), dtype=np.uint64)
    inverse = np.cumprod(np.full(len(words.hash) + 1, pow(int(step), -1, 1 << 64), np.uint64), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * power[:-1], dtype=np.uint64)])
    # Sums of later pieces carry a higher power; taking it out makes equal words equal, in whatever slice they lie.
    return mix((sums[end] - sums[first]) * inverse[first])


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(1)):
            words, first, end, _ = _pieces(data, offsets)
            if not len(first):
                continue
            row = words.row[first]
            opening = np.searchsorted(words.row, row)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_content(words, first, end).view(np.int64)),
                    batch.column(0).slice(low, high - low).take(pa.array(row)),
                    pa.array((first - opening).astype(np.int32)),
                    pa.array((end - opening).astype(np.int32)),
                ],
                names=["content", "doc_id", "start", "end"],
            )


def _windows_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows at every word of the ranges ``spans`` and next to them; ``beyond`` marks those that reach out."""
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(1)):
            words = words_of(data, offsets)
            spans = batch.column(2).slice(low, high - low)
            row, ranges = pc.list_parent_indices(spans).to_numpy(), pc.list_flatten(spans)
            opening, closing = np.searchsorted(words.row, row), np.searchsorted(words.row, row, "right")
            begin = opening + pc.struct_field(ranges, "start").to_numpy()
            end = opening + pc.struct_field(ranges, "end").to_numpy()
            # A passage reaches less than WINDOW_GAP words beyond the windows found in it.
            least = np.maximum(begin - WINDOW_GAP + 1, opening)
            most = np.minimum(end + WINDOW_GAP - 1, closing) - WINDOW_WORDS
            n = np.maximum(most - least + 1, 0)
            of = np.repeat(np.arange(len(n)), n)
            if not len(of):
                continue
            first = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + least[of]
            start = (first - opening[of]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_content(words, first, first + WINDOW_WORDS).view(np.int64)),
                    batch.column(0).slice(low, high - low).take(pa.array(row[of])),
                    pa.array(start),
                    pa.array(start + np.int32(WINDOW_WORDS)),
                    pa.array((first < begin[of]) | (first + WINDOW_WORDS > end[of])),
                ],
                names=["content", "doc_id", "start", "end", "beyond"],
            )


def _window_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different window of a slice, with the first and the last document that hold it."""
    for batch in _windows_around(batches):
        held = pa.Table.from_batches([batch]).group_by("content", use_threads=False)
        held = held.aggregate([("doc_id", "min"), ("doc_id", "max"), ("beyond", "max")])
        held = held.select(["content", "doc_id_min", "doc_id_max", "beyond_max"])
        yield from held.rename_columns(["content", "first_doc", "last_doc", "beyond"]).to_batches()


def _windows_beyond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _windows_around(batches):
        yield batch.filter(batch.column(4)).select(["content", "doc_id", "start", "end"])


def _paragraph_grams(data: np.ndarray, offsets: np.ndarray):
    """Contents of distinct paragraphs with the range of their shingles: (content, shingles, low, high)."""
    words, first, end, whole = _pieces(data, offsets)
    first, end = first[whole], end[whole]
    content, one = np.unique(_content(words, first, end), return_index=True) if len(first) else (np.zeros(0, np.uint64), first)
    _, grams, at = gram_hashes(words, SHINGLE)
    return content, grams, np.searchsorted(at, first[one]), np.searchsorted(at, end[one] - SHINGLE + 1)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sent: set[int] = set()  # paragraphs already described by this task: copies add nothing
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            content, grams, low, high = _paragraph_grams(data, offsets)
            fresh = np.array([c not in sent for c in content.tolist()], bool)
            content, low, high = content[fresh], low[fresh], high[fresh]
            sent.update(content.tolist())
            if not len(content):
                continue
            edges = np.stack([low, high], 1).ravel()
            least = [np.minimum.reduceat(np.append(mix(grams ^ seed), ~np.uint64(0)), edges)[::2] for seed in _SEEDS]
            for b in range(BANDS):
                value = mix(least[ROWS * b] * np.uint64(3) + least[ROWS * b + 1] + np.uint64(b))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), pa.array(content.view(np.int64))], names=["band", "content"]
                )


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            content, grams, low, high = _paragraph_grams(data, offsets)
            sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(low, high, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(content.view(np.int64)), pa.array(sets, pa.binary())], names=["node", "grams"]
            )


def edited_paragraphs(docs: DataFrame) -> DataFrame:
    """(node, component): clusters of different paragraphs linked by a similarity of 80 % or more."""
    bands = docs.select("text").mapInArrow(_bands, "band long, content long")
    met = pin(
        bands.repartition("band")
        .sortWithinPartitions("band", "content")
        .mapInArrow(meetings, "block long, set_hash long")
        .select("block", F.col("set_hash").alias("node"))
        .distinct()
    )
    members = met.unionByName(met.select("block", F.col("block").alias("node")).distinct())
    wanted, _ = small_side(pin(members.select("node").distinct()), max_rows=2_000_000)
    sets = docs.select("text").mapInArrow(_shingled, "node long, grams binary")
    sets = pin(sets.join(wanted, "node", "left_semi").dropDuplicates(["node"]))
    sized = members.join(sets.select("node", (F.octet_length("grams") / 8).cast("long").alias("size")), "node")
    return connected_components(block_links(pin(sized), sets, MIN_PERCENT))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents that share passages with others: (doc_id, first_docs, n_repeated, removable, spans).

    ``spans`` are the merged word ranges (from 0, ends exclusive) found in other documents as
    well, ``n_repeated`` their words. ``first_docs`` lists the documents that keep the
    passages; ``removable`` tells whether this document may drop some. Documents without
    shared passages, null and short texts have no row. Rows that repeat a ``doc_id`` count as one
    document.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    clusters, _ = small_side(pin(edited_paragraphs(docs)), max_rows=1_000_000)
    pieces = docs.mapInArrow(_located, f"content long, doc_id {kind}, start int, end int")
    placed = pieces.join(clusters, pieces["content"] == clusters["node"], "left").select(
        F.coalesce("component", "content").alias("cluster"), "doc_id", "start", "end"
    )
    shared = pin(
        placed.groupBy("cluster")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where(F.col("first_doc") != F.col("last_doc"))
        .drop("last_doc")
    )
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, s: F.when(
            F.try_element_at(done, F.lit(-1))["end"] >= s["start"],
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"), F.greatest(F.try_element_at(done, F.lit(-1))["end"], s["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    hits = pin(placed.join(shared, "cluster").select("doc_id", "first_doc", "start", "end"))
    places, _ = small_side(pin(hits.groupBy(F.col("doc_id").alias("in_doc")).agg(merged.alias("spans"))), max_rows=1_000_000)
    placed_docs = docs.join(places, F.col("doc_id").eqNullSafe(F.col("in_doc"))).select("doc_id", "text", "spans")
    longer = (
        placed_docs.mapInArrow(_window_holders, f"content long, first_doc {kind}, last_doc {kind}, beyond boolean")
        .groupBy("content")
        .agg(F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"), F.max("beyond").alias("beyond"))
        .where((F.col("first_doc") != F.col("last_doc")) & F.col("beyond"))
        .select("content", "first_doc")
    )
    longer, _ = small_side(pin(longer), max_rows=1_000_000)
    beyond = placed_docs.mapInArrow(_windows_beyond, f"content long, doc_id {kind}, start int, end int")
    ends = beyond.join(longer, "content").select("doc_id", "first_doc", "start", "end")
    found = hits.unionByName(ends).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("first_doc")).alias("first_docs"), merged.alias("spans")
    )
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    removable = F.exists("first_docs", lambda d: d != F.col("doc_id"))
    return found.select("doc_id", "first_docs", words.alias("n_repeated"), removable.alias("removable"), "spans")
