"""Merkle manifest against a level-by-level tree on small and odd rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelcraft.llm import manifest


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root and per leaf its siblings from the bottom up, one whole level after another."""
    siblings, at, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for row, place in enumerate(at):
            siblings[row] += level[place ^ 1:(place ^ 1) + 1]
        level, at = [hashed(*level[i:i + 2]) for i in range(0, len(level), 2)], [place // 2 for place in at]
    return level[0], siblings


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_matches_a_tree_built_level_by_level(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", height)  # low blocks need several layers
    rows = [(i, lang, f"text {i}", "x") for lang, many in [("en", 19), ("de", 8), (None, 5), ("é", 1)] for i in range(many)]
    rows += [(3, "de", None, None), (3, "de", None, None), (None, "en", "", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, root string")
    leaves = docs.withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    found = manifest.build_manifest(leaves, "lang", "doc_id").withColumns({
        "proof": manifest.siblings_digest(F.col("witness")), "folded": manifest.fold(F.col("leaf"), F.col("witness")),
        "broken": manifest.fold(manifest.digest(F.col("leaf")), F.col("witness"))}).collect()

    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = {}
    for doc_id, lang, text, _ in rows:
        groups.setdefault(lang, []).append(((doc_id is not None, doc_id or 0), hashed(*map(field, (doc_id, lang, text)))))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf for _, leaf in sorted(groups[lang])]) for lang in langs]
    root, above = tree([subroot for subroot, _ in trees])
    expected = sorted(
        (leaf, subroot, root, hashed(*siblings, *higher))
        for lang, (subroot, below), higher in zip(langs, trees, above)
        for (_, leaf), siblings in zip(sorted(groups[lang]), below))
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected
    assert all(r.folded == root != r.broken for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    leaves = spark.createDataFrame([(1, "en", "ab")], "doc_id bigint, lang string, leaf string")
    row = manifest.build_manifest(leaves, "lang", "doc_id").first()
    assert (row.subroot, row.root, row.witness) == ("ab", "ab", "")
    assert manifest.build_manifest(leaves.where("doc_id > 1"), "lang", "doc_id").isEmpty()
