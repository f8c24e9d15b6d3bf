"""Merkle manifests against a plain recursive computation. All rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from meridian.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """(root, proof of each leaf) by the definition, three nodes to a run."""
    nodes, proofs, at = list(leaves), ["" for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i // 3 * 3 : i // 3 * 3 + 3]
            proofs[leaf] += "".join(run[: i % 3] + run[i % 3 + 1 :])
            at[leaf] = i // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    sources = sorted({s for _, s, *_ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees.append((mine, *tree([r[2] for r in mine])))
    root, upper = tree([subroot for _, subroot, _ in trees])
    return sorted(
        (
            (row[0], row[2], subroot, root, digest(proof + above), row[2] == row[3])
            for (mine, subroot, proofs), above in zip(trees, upper)
            for row, proof in zip(mine, proofs)
        ),
        key=str,
    )


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_equal_the_definition(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "SPAN", 3**levels)
    rng = random.Random(levels)
    sizes = {None: 4, "a": 82, "b": 1, "é": 27, "": 28, "Z": 10}
    rows = []
    for source, size in sizes.items():
        for i in rng.sample(range(1_000), size):
            leaf = digest(f"{source}{i}")
            rows.append((i, source, leaf, leaf if rng.random() < 0.7 else digest("changed")))
    rows += [rows[0], rows[0], (None, "a", digest("no id"), digest("no id")), (rows[10][0], "a", digest("other"), digest("other"))]
    leaves = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, leaf string, found string, tree string, n int")
    found = merkle.merkle_proofs(leaves.repartition(5)).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found), key=str) == expected(rows)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    kinds = "doc_id string, source string, leaf string, found string"
    row = merkle.merkle_proofs(spark.createDataFrame([("k", "s", digest("a"), digest("a"))], kinds)).first()
    assert (row.doc_id, row.root, row.proof_sha256, row.verified) == ("k", digest("a"), digest(""), True)
    assert merkle.merkle_proofs(spark.createDataFrame([], kinds)).count() == 0


def test_row_digest_tells_null_from_text(spark):
    row = spark.sql("SELECT 12L AS a, 'é' AS b, CAST(NULL AS STRING) AS c, '-' AS d")
    found = row.select(merkle.row_digest([row.a, row.b, row.c, row.d])).first()[0]
    assert found == digest("2:122:é-1:-")
