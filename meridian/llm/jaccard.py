"""Similarity join of documents on their sets of word n-grams, and the near-copy groups it links.

The join is a blocked sparse matrix product: documents times n-grams, times its transpose,
counts how many n-grams each pair shares. Pairs whose count stays below the bound that
their set sizes set are discarded. Only blocks that can hold a linked pair are multiplied:

1. Documents with equal sets form one class, so exact copies cost nothing further.
2. The hash range is cut into more parts than two linked sets can differ in. Linked sets
   therefore agree on whole parts, and the fewer of its parts a set leaves empty, the more of them
   have to agree.
3. Only parts that several sets have can agree. A set with fewer of them than a link takes is
   dropped; the others meet at the rarest of them. So documents that have little more than a
   notice in common do not meet, however many there are.
4. Documents meeting at a part gather in a block around its smallest member. A block with
   more n-grams or documents than a task should hold is cut into tiles, and every pair of tiles is
   multiplied in a task of its own.

No link is missed: steps 2 and 3 are exact for the given similarity, not a sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import pin
from meridian.llm.components import connected_components
from meridian.llm.wordhash import gram_sets, mix, segment_sums, text_slices
from meridian.operators.joins import small_side

# n-grams in one tile of a block: two tiles and their product fit a task of a few hundred MB.
TILE_GRAMS = 1_000_000
# Documents in one tile: the counts of all pairs of two tiles take 32 MB.
TILE_DOCUMENTS = 2_000
# Products counted at once.
PRODUCTS = 4_000_000


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word n-grams link when ``percent`` % of their union is shared."""

    words: int = 5
    percent: int = 80

    def classes(self, largest: int) -> np.ndarray:
        """First set size of each size class; linked sets lie in the same class or in neighbouring ones."""
        first = [1]
        while first[-1] <= largest:
            first.append(first[-1] * 100 // self.percent + 1)
        return np.array(first + [first[-1] * 100 // self.percent + 1])

    def parts(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per size class: how many parts its hash range is cut into, how many may stay empty, how many may differ.

        Linked sets of sizes a and b differ in at most (a + b)(1 - s)/(1 + s) members, and so in
        at most that many parts. With one part more, and those that may stay empty, a non-empty
        part agrees.
        """
        parts, spare, most = [], [], []
        for k in range(len(first) - 1):
            differ = (100 - self.percent) * 2 * (int(first[k + 1]) - 1) // (100 + self.percent)
            mean, empty = int(first[max(k - 1, 0)]), 0
            for _ in range(4):
                n = differ + 1 + empty
                empty = round(2 * n * math.exp(-mean / n))
            parts.append(differ + 1 + empty if differ else 1)
            spare.append(empty if differ else 0)
            most.append(differ)
        return np.array(parts), np.array(spare), np.array(most)


def _id_and(schema: str, docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}"


def set_summaries(docs: DataFrame, like: Similarity) -> DataFrame:
    """Each document's set size and a 128-bit hash of the set (``set_hash``, ``set_check``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                s = gram_sets(data, offsets, like.words)
                one = segment_sums(mix(s.gram), s.row, s.rows).view(np.int64)
                two = segment_sums(mix(s.gram + np.uint64(0x9E3779B97F4A7C15)), s.row, s.rows).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(s.size), pa.array(one), pa.array(two)],
                    names=["doc_id", "n_shingles", "set_hash", "set_check"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, _id_and("n_shingles long, set_hash long, set_check long", docs))


def _part_rows(like: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # sets already described by this task: copies add nothing
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                s = gram_sets(data, offsets, like.words)
                whole = segment_sums(mix(s.gram), s.row, s.rows)
                fresh = np.zeros(s.rows, bool)
                for i in np.flatnonzero(s.size):
                    if int(whole[i]) not in sent:
                        sent.add(int(whole[i]))
                        fresh[i] = True
                if not fresh.any():
                    continue
                first = like.classes(int(s.size.max()))
                parts, spare, differ = like.parts(first)
                own = np.searchsorted(first, s.size, "right") - 1
                keep = fresh[s.row]
                row, gram = s.row[keep], s.gram[keep]
                for ahead in (0, 1):
                    scheme = own + ahead
                    n = parts[scheme]
                    some = n[row] > 1  # one part is the whole set: only copies agree on it
                    r, g = row[some], gram[some]
                    if not len(r):
                        continue
                    part = ((g >> np.uint64(20)) * n[r].astype(np.uint64)) >> np.uint64(32)
                    begin = np.flatnonzero(np.concatenate([[True], (r[1:] != r[:-1]) | (part[1:] != part[:-1])]))
                    at, which = r[begin], part[begin]
                    label = (scheme[at].astype(np.uint64) << np.uint64(32)) | which
                    value = mix(np.add.reduceat(mix(g), begin) + mix(label))
                    filled = np.bincount(at, minlength=s.rows)
                    values, owners = [value], [at]
                    for i in np.flatnonzero(fresh & (n > 1) & (n - filled > spare[scheme])):
                        empty = np.setdiff1d(np.arange(n[i], dtype=np.uint64), which[at == i])
                        values.append(mix(mix((np.uint64(scheme[i]) << np.uint64(32)) | empty)))
                        owners.append(np.full(len(empty), i))
                    owner = np.concatenate(owners)
                    agree = np.maximum(filled - differ[scheme], 1)  # parts that every linked set shares at least
                    columns = [np.concatenate(values).view(np.int64), whole[owner].view(np.int64), scheme[owner], agree[owner]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "set_hash", "scheme", "agree"])

    return run


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (part, set): each set that shares a part, with the part's smallest set."""
    last_part = last_hub = None
    for batch in batches:
        part, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(part):
            continue
        begins = np.concatenate([[part[0] != last_part], part[1:] != part[:-1]])
        group = np.cumsum(begins)
        hubs = np.concatenate([[last_hub if last_hub is not None else 0], own[begins]])
        hub = hubs[group]
        last_part, last_hub = part[-1], hub[-1]
        meet = hub != own
        if meet.any():
            pairs = np.unique(np.stack([hub[meet], own[meet]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["block", "set_hash"])


def shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (part, set): those of parts that at least two sets have, once each."""
    last, sent = None, False  # the last row so far, and whether it was passed on
    for batch in batches:
        if not len(batch):
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns])
        rows = rows if last is None else np.hstack([last, rows])
        rows = rows[:, np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])]
        same = rows[0, 1:] == rows[0, :-1]
        shared = np.concatenate([[sent], same]) | np.concatenate([same, [False]])
        new = shared.copy()
        new[0] &= not sent
        last, sent = rows[:, -1:], bool(shared[-1])
        if new.any():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, new]], names=batch.schema.names)


def meeting_places(shared: DataFrame) -> DataFrame:
    """(block, set_hash) of the sets that may link, from rows (part, set_hash, scheme, agree) of shared parts.

    Linked sets have at least ``agree`` parts in common. With the rarest first, they then have one in
    common among those that are left when all but one of ``agree`` are taken off the end.
    """
    often, _ = small_side(pin(shared.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 2")), max_rows=1_000_000)
    ranked = shared.join(often, "part", "left").groupBy("set_hash", "scheme").agg(
        F.max("agree").alias("agree"), F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(2)), "part"))).alias("parts")
    )
    first = F.slice("parts", 1, (F.size("parts") - F.col("agree") + 1).cast("int"))
    met = ranked.where(F.size("parts") >= F.col("agree")).select(F.explode(first).alias("at"), "set_hash")
    return (
        met.select("at.part", "set_hash")
        .repartition("part")
        .sortWithinPartitions("part", "set_hash")
        .mapInArrow(meetings, "block long, set_hash long")
        .distinct()
    )


def _set_rows(like: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                s = gram_sets(data, offsets, like.words)
                ends = np.cumsum(s.size) * 8
                packed = s.gram.tobytes()
                sets = [packed[e - 8 * n : e] for e, n in zip(ends.tolist(), s.size.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sets, pa.binary())], names=["doc_id", "grams"]
                )

    return run


def shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """The product of two document-by-n-gram incidence matrices: n-grams shared by each pair."""
    column_of = np.concatenate(b)
    row_of = np.repeat(np.arange(len(b)), [len(x) for x in b])
    order = np.argsort(column_of, kind="stable")
    column_of, row_of = column_of[order], row_of[order]
    grams, rows = np.concatenate(a), np.repeat(np.arange(len(a)), [len(x) for x in a])
    low, high = np.searchsorted(column_of, grams, "left"), np.searchsorted(column_of, grams, "right")
    hits = high - low
    some = hits > 0
    low, hits, rows = low[some], hits[some], rows[some]
    total = np.zeros(len(a) * len(b), np.int64)
    upto = np.cumsum(hits)
    first = 0
    while first < len(hits):
        done = upto[first - 1] if first else 0
        end = max(int(np.searchsorted(upto, done + PRODUCTS, "right")), first + 1)
        n = hits[first:end]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[first:end], n)
        total += np.bincount(np.repeat(rows[first:end], n) * len(b) + row_of[at], minlength=len(total))
        first = end
    return total.reshape(len(a), len(b))


def _linked(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    sizes = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])[None, :]
    shared = shared_counts(a, b)
    return 100 * shared >= percent * (sizes - shared)


def _multiply(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links inside each (block, tile, tile) run of sorted rows, as a spanning star or chain of documents."""

    def links(rows: list[tuple]) -> Iterator[tuple]:
        left = [r for r in rows if r[3]]
        right = left if rows[0][1] == rows[0][2] else [r for r in rows if not r[3]]
        if not left or not right:  # no member of the block fell into one of the two tiles
            return
        found = _linked([r[5] for r in left], [r[5] for r in right], percent)
        for i, j in _spanning(found, left is right):
            yield left[i][4], right[j][4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            out = []
            names = [batch.column(i).to_pylist() for i in range(5)]
            for key in zip(*names, batch.column(5), strict=True):
                row = (*key[:5], np.frombuffer(key[5].as_buffer(), np.uint64))
                if held and held[0][:3] != row[:3]:
                    out += links(held)
                    held = []
                held.append(row)
            if out:
                yield _pairs(out)
        if held and (out := list(links(held))):
            yield _pairs(out)

    def _pairs(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in out]), pa.array([x[1] for x in out])], names=["a", "b"])

    return run


def _spanning(found: np.ndarray, same: bool) -> Iterator[tuple[int, int]]:
    """Links of ``found`` that connect what all its links connect, without listing every pair."""
    group = np.arange(found.shape[0] if same else sum(found.shape))
    shift = 0 if same else found.shape[0]
    for i in range(found.shape[0]):
        others = np.flatnonzero(found[i])
        for g in np.unique(group[others + shift]):
            if g != group[i]:
                yield i, int(others[group[others + shift] == g][0])
                group[group == g] = group[i]


def in_tiles(members: DataFrame) -> DataFrame:
    """(block, left, right, is_left, node): the members (block, node, size) at every pair of tiles they take part in.

    A tile holds about ``TILE_GRAMS`` n-grams and ``TILE_DOCUMENTS`` members at most.
    """
    needed = F.greatest(F.ceil(F.sum("size") / TILE_GRAMS), F.ceil(F.count("node") / TILE_DOCUMENTS))
    tiles = members.groupBy("block").agg(needed.cast("int").alias("tiles"))
    # Few blocks need more than one tile, so the members stay where they are.
    several, _ = small_side(pin(tiles.where(F.col("tiles") > 1)))
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    return (
        members.join(several, "block", "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "block",
            F.least("own", "other").alias("left"),
            F.greatest("own", "other").alias("right"),
            (F.col("own") <= F.col("other")).alias("is_left"),
            "node",
        )
    )


def block_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect all members of a block which are at least ``percent`` % alike.

    ``members`` has (block, node, size), ``sets`` one row (node, grams) per node with its
    distinct n-gram hashes, ascending, as bytes. Every pair of a block is compared, tile by
    tile; of the links found, only a spanning set is returned.
    """
    kind = members.schema["node"].dataType.simpleString()
    return (
        in_tiles(members)
        .join(sets, "node")
        .select("block", "left", "right", "is_left", "node", "grams")
        .repartition("block", "left", "right")
        .sortWithinPartitions("block", "left", "right", "node")
        .mapInArrow(_multiply(percent), f"a {kind}, b {kind}")
    )


def near_copies(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document: the smallest id reachable over links.

    Two documents link when their n-gram sets are at least ``like.percent`` % alike. A text
    shorter than an n-gram is one n-gram; null texts and texts without words link with
    nothing. Ids are expected to be unique; rows that repeat an id are each returned, and
    the id then joins the groups of all its texts. Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    summary = pin(set_summaries(docs, like))
    full = summary.where(F.col("n_shingles") > 0)
    classes = pin(
        full.groupBy("set_hash", "set_check").agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"))
    )
    parts = docs.select("text").mapInArrow(_part_rows(like), "part long, set_hash long, scheme long, agree long")
    shared = (
        parts.repartition("part")
        .sortWithinPartitions("part", "set_hash")
        .mapInArrow(shared_parts, "part long, set_hash long, scheme long, agree long")
    )
    met = pin(meeting_places(pin(shared)))
    members = met.unionByName(met.select("block", F.col("block").alias("set_hash")).distinct())
    members = pin(members.join(classes, "set_hash").select("block", F.col("first_id").alias("node"), F.col("n_shingles").alias("size")))
    wanted, _ = small_side(members.select(F.col("node").alias("doc_id")).distinct())
    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_set_rows(like), _id_and("grams binary", docs))
    links = block_links(members, sets.withColumnRenamed("doc_id", "node"), like.percent)
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    merged = classes.drop("n_shingles").join(groups, "first_id", "left")
    named = full.join(merged, ["set_hash", "set_check"]).select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    alone = summary.where(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.unionByName(alone)
