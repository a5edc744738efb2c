"""The Merkle manifest against a tree hashed level by level in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from dispatchlens.llm import merkle, queries

VALUES = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root, and for each node its siblings to the left and right of every level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, i in zip(steps, at):
            low = i // 8 * 8
            own.append(("".join(nodes[low:i]), "".join(nodes[i + 1 : low + 8])))
        at = [i // 8 for i in at]
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], steps


def manifest_of(rows):
    """(doc_id, leaf, subroot, root, siblings) of every row."""
    sections = {}
    for row in rows:
        sections.setdefault(row[2], []).append(row)
    names = sorted(sections, key=lambda lang: (lang is not None, (lang or "").encode()))
    parts = []
    for name in names:
        leaves = sorted((r[0] is not None, r[0] or 0, leaf_of(r)) for r in sections[name])
        parts.append((leaves, *tree([leaf for _, _, leaf in leaves])))
    root, above = tree([subroot for _, subroot, _ in parts])
    return [
        (key if known else None, leaf, subroot, root, own + upper)
        for (leaves, subroot, steps), upper in zip(parts, above)
        for (known, key, leaf), own in zip(leaves, steps)
    ]


@pytest.mark.parametrize("levels", [2, 3, 5])
def test_proofs_equal_a_tree_hashed_level_by_level(spark, levels):
    langs = ["en"] * 700 + ["de"] * 64 + ["fr"] * 9 + [None] * 8 + [""] + [f"x{i}" for i in range(70)]
    rows = [(i * 7919 % 1000, None if i % 5 else "é", lang, i, f"Text {i}" if i % 9 else None) for i, lang in enumerate(langs)]
    rows += [rows[3]] * 30 + [(None, None, None, None, None)]
    table = spark.createDataFrame(
        [(*r, "clash", 1) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, leaf string, total int"
    ).repartition(5)
    built = merkle.build_manifest(table, VALUES, section="lang", key="doc_id", carried=F.col("leaf"), levels=levels)
    found = merkle.prove_rows(built).withColumn("folded", merkle.fold(F.col("leaf"), F.col("steps"))).collect()
    got = [(r.key, r.leaf, r.subroot, r.folded, [tuple(s) for s in r.steps]) for r in found]
    assert sorted(got, key=str) == sorted(manifest_of(rows), key=str)
    assert built.root() == got[0][3]
    assert {r.carried for r in found} == {"clash"}


def test_an_empty_table_has_no_root(spark):
    table = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    built = merkle.build_manifest(table, VALUES, section="lang", key="doc_id")
    assert built.root() is None
    assert merkle.prove_rows(built).count() == 0


def test_nodes_lie_in_recursive_halves():
    assert [len(level) for level in merkle.layout(4)] == [1, 8, 64, 512]
    top, below, third, fourth = merkle.layout(4)
    assert top.tolist() == [0] and below.tolist() == list(range(1, 9))
    # Each subtree below the upper half is one stretch: its root, then its eight leaves.
    assert third[:3].tolist() == [9, 18, 27] and fourth[:9].tolist() == [*range(10, 18), 19]


def test_document_manifest_finds_changed_texts(spark, data_root):
    data = f"{data_root}/odd"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data}/documents.parquet").select(*VALUES).collect()}
    want = {key: rest for key, *rest in manifest_of([tuple(r) for r in docs.values()])}
    capitals = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    found = queries.document_manifest(spark, data).collect()
    assert len(found) == len(docs)
    for row in found:
        leaf, subroot, root, steps = want[row.doc_id]
        doc = docs[row.doc_id]
        changed = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and doc.text is not None
        folded = leaf_of((*doc[:4], doc.text.translate(capitals))) if changed else leaf
        for left, right in steps:
            folded = sha(left + folded + right)
        proof = sha("".join(left + right for left, right in steps))
        assert tuple(row)[1:] == (leaf, subroot, root, proof, folded, folded == root)
