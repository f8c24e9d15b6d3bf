"""Merkle manifest of a table: one digest for all rows, and a proof for each row.

The rows of a source, in order of their id, are the leaves of a tree in which every three
consecutive nodes become their digest; the roots of the sources are the leaves of one more tree.

The trees are worked through by time-forward processing. Each digest is a message to the node
above it, each proof suffix a message to the nodes below. Messages wait in Spark's external sort,
ordered by the label (tree, block, place) of their receiver, and a task takes them in that order.
A block is a subtree of ``LEVELS`` levels, so even a source of ten billion rows takes three
rounds up and three down, and no task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.common import pin
from meridian.operators.joins import small_side

ARITY = 3
LEVELS = 8
SPAN = ARITY**LEVELS  # leaves of a block

_NODES = "tree string, place long, n long, digest string"
_MESSAGES = "tree string, block long, path array<string>, subroot string, root string"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as byte count, colon and text, or ``-`` for null."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(v) for v in values]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``place``, the position in their ``tree`` by ``order``, and the tree's size ``n``.

    Rows are dealt by range, so a large tree spreads over many tasks. Only a row per tree and
    slice is counted together.
    """
    keys = ["tree", *order]
    dealt = nodes.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys, "_row").sortWithinPartitions(*keys)
    # The upper bits of such an id are the slice, the lower ones count up within it.
    at = pin(dealt.withColumn("_at", F.monotonically_increasing_id())).withColumn("_slice", F.shiftright("_at", 33))
    slices = at.groupBy("tree", "_slice").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(
        "tree",
        "_slice",
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(tree).alias("n"),
    )
    starts, _ = small_side(pin(starts))
    return at.join(starts, ["tree", "_slice"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_row", "_at", "_slice", "_shift")


def _levels(digests: list[str], whole: bool) -> list[list[str]]:
    """The nodes of a block by level: up to the root of a whole tree, else ``LEVELS`` levels up."""
    levels = [digests]
    while len(levels[-1]) > 1 if whole else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def _in_order(nodes: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """``nodes`` block by block, each block after the message that it waits for."""
    nodes = nodes.withColumn("block", F.floor(F.col("place") / SPAN))
    if messages is not None:
        nodes = nodes.unionByName(messages.withColumn("place", F.lit(-1).cast("long")), allowMissingColumns=True)
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    rows = chain.from_iterable(part.to_pylist() for batch in batches for part in _parts(batch))
    for _, block in groupby(rows, key=itemgetter("tree", "block")):
        yield list(block)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, SPAN) for i in range(0, len(batch), SPAN))


def _to_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, SPAN)):
        yield pa.RecordBatch.from_pylist(some, schema=schema)


def _send_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def roots() -> Iterator[dict]:
        for block in _blocks(batches):
            n = block[0]["n"]
            top = _levels([node["digest"] for node in block], whole=n <= SPAN)[-1][0]
            yield {"tree": block[0]["tree"], "place": block[0]["block"], "n": -(-n // SPAN), "digest": top}

    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("n", pa.int64()), ("digest", pa.string())])
    return _to_batches(roots(), schema)


def _fold(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes at the foot of each round of blocks, and the root of every tree."""
    rounds = []
    while True:
        rounds.append(nodes)
        nodes = pin(_in_order(nodes.select("tree", "place", "n", "digest")).mapInArrow(_send_up, _NODES))
        if nodes.where(F.col("n") > 1).isEmpty():
            return rounds, nodes


def _paths(block: list[dict]) -> Iterator[tuple[dict, tuple]]:
    """Each node of a block with its path: the digests left and right of it on every level up to the root.

    A path is a linked list (left, right, rest) whose rest all siblings share.
    """
    message, nodes = block[0], block[1:]
    rest: tuple = ()
    for right, left in zip(*[reversed(message["path"])] * 2, strict=True):
        rest = (left, right, rest)
    levels, above = _levels([node["digest"] for node in nodes], whole=nodes[0]["n"] <= SPAN), [rest]
    for level in reversed(levels[:-1]):
        above = [
            ("".join(level[i - i % ARITY : i]), "".join(level[i + 1 : i - i % ARITY + ARITY]), above[i // ARITY])
            for i in range(len(level))
        ]
    return zip(nodes, above, strict=True)


def _steps(path: tuple) -> Iterator[tuple[str, str]]:
    while path:
        left, right, path = path
        yield left, right


def _send_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def messages() -> Iterator[dict]:
        for block in _blocks(batches):
            for node, path in _paths(block):
                known = {"subroot": block[0]["subroot"], "root": block[0]["root"]}
                yield {"tree": node["tree"], "block": node["place"], "path": list(chain(*_steps(path))), **known}

    schema = pa.schema([
        ("tree", pa.string()), ("block", pa.int64()), ("path", pa.list_(pa.string())), ("subroot", pa.string()), ("root", pa.string()),
    ])
    return _to_batches(messages(), schema)


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = None

    def typed() -> Iterator[pa.RecordBatch]:
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            yield batch

    def proofs() -> Iterator[dict]:
        for block in _blocks(typed()):
            for node, path in _paths(block):
                proof, folded = list(chain(*_steps(path))), node["found"]
                for left, right in _steps(path):
                    folded = _digest(left + folded + right)
                yield {
                    "doc_id": node["doc_id"],
                    "leaf": node["digest"],
                    "subroot": block[0]["subroot"],
                    "root": block[0]["root"],
                    "proof": proof,
                    "proof_sha256": _digest("".join(proof)),
                    "folded_root": folded,
                }

    rows = proofs()
    for first in rows:  # the type of the ids is known once a row is
        fields = [("doc_id", kind), *[(c, pa.string()) for c in ("leaf", "subroot", "root")]]
        fields += [("proof", pa.list_(pa.string())), ("proof_sha256", pa.string()), ("folded_root", pa.string())]
        yield from _to_batches(chain([first], rows), pa.schema(fields))


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """The root over all ``leaves``, and for each the proof that it belongs to the root.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (the digest recorded for the row) and ``found``
    (the digest of the row as it is now); other columns are ignored. Returns one row per leaf:
    ``subroot`` (of its source), ``root``, ``proof`` (for each level up to the root, the joined
    digests left of the row's branch and right of it), ``proof_sha256``, ``folded_root`` (what
    ``found`` gives with that proof) and ``verified`` (whether that is the root).

    Rows without an id come first in their source, rows without a source form the first tree.
    Rows that repeat an id are ordered by their digest. An empty table has no root and no rows.
    """
    named = leaves.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        F.col("leaf").alias("digest"),
        "found",
    )
    # Dealing by range takes a look at the keys first, so the rows are digested once and stored.
    rounds, subroots = _fold(_numbered(pin(named), ["doc_id", "digest"]))
    sources = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("label"), "digest"), ["label"])
    upper, root = _fold(sources)

    start = root.select("tree", F.lit(0).cast("long").alias("block"), F.array().cast("array<string>").alias("path"))
    messages = start.withColumn("subroot", F.lit(None).cast("string")).join(root.select("tree", F.col("digest").alias("root")), "tree")
    for nodes in reversed(upper):
        messages = _in_order(nodes.select("tree", "place", "n", "digest"), messages).mapInArrow(_send_down, _MESSAGES)
    reached = messages.select(F.col("block").alias("place"), "path", "root").join(sources.select("place", "label", "digest"), "place")
    messages = reached.select(
        F.col("label").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("subroot"), "root"
    )
    for nodes in reversed(rounds[1:]):
        messages = _in_order(nodes, messages).mapInArrow(_send_down, _MESSAGES)
    kind = leaves.schema["doc_id"].dataType.simpleString()
    proofs = _in_order(rounds[0], messages).mapInArrow(
        _prove,
        f"doc_id {kind}, leaf string, subroot string, root string, proof array<string>, proof_sha256 string, folded_root string",
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
