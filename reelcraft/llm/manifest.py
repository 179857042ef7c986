"""Merkle manifest of a dataset: one root per table, and a witness per row that proves it.

Every group of rows (say, a language) is a binary hash tree over its rows in
order; the roots of all groups, in group order, are the leaves of a last tree.
Rows are appended to small aligned blocks. An append closes every open subtree
of its own height, and each closing extends the witnesses of both sides by the
other side's digest. The roots of finished blocks are then appended to the next
layer of blocks in the same way, so that no task ever sees more than one block.

A witness is text: the siblings from the leaf up to the root, each as ``<`` (it
stands to the left) or ``>`` (to the right) and its digest; ``-`` stands for a
node without a sibling, which is hashed alone.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcraft.llm.text import broadcast_if_small, saved
from reelcraft.operators.ordering import number_within

BLOCK_HEIGHT = 8


def digest(*parts: Column) -> Column:
    """Hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*[part.cast("binary") for part in parts]), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of one row: ``-`` for a null field, else its UTF-8 byte count, ``:`` and its text."""
    texts = [field.cast("string") for field in fields]
    return digest(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def append_all(leaves: list[str], height: int | None = None) -> tuple[str, list[str]]:
    """Root and witnesses of the tree over ``leaves``, appended one after another.

    With a ``height``, a tree that stays lower is hashed alone up to there, as
    its place in a larger tree asks for.
    """
    witnesses = [""] * len(leaves)
    grown: list[tuple[int, int, str]] = []  # open subtrees: height, first leaf, root; the highest comes first

    def close(level: int, first: int, root: str, end: int) -> None:
        while grown and grown[-1][0] == level:
            _, start, left = grown.pop()
            witnesses[start:first] = [w + ">" + root for w in witnesses[start:first]]
            witnesses[first:end] = [w + "<" + left for w in witnesses[first:end]]
            level, first, root = level + 1, start, sha256((left + root).encode()).hexdigest()
        grown.append((level, first, root))

    for at, leaf in enumerate(leaves):
        close(0, at, leaf, at + 1)
    while len(grown) > 1 or grown[0][0] < (height or 0):
        level, first, root = grown.pop()
        witnesses[first:] = [w + "-" for w in witnesses[first:]]
        close(level + 1, first, sha256(root.encode()).hexdigest(), len(leaves))
    return grown[0][2], witnesses


def grow_trees(nodes: DataFrame) -> DataFrame:
    """One row per tree and block of ``nodes``: tree, block, rows, root and witnesses.

    ``nodes`` needs tree, place (from 0, without gaps in each tree) and digest;
    ``rows`` holds them in order, with all their other columns, and
    ``witnesses`` a witness up to the tree's ``root`` for each.
    """
    appended = F.udf(  # rows go to Python in small batches, whatever a block's witnesses take
        lambda block, leaves: append_all(leaves, BLOCK_HEIGHT if block else None),
        "root string, witnesses array<string>", useArrow=False)
    block = F.shiftright("place", BLOCK_HEIGHT)
    rest = [name for name in nodes.columns if name not in ("tree", "place")]
    blocks = saved(
        nodes.groupBy("tree", block.alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("place", *rest))).alias("rows"))
        .withColumn("_grown", appended("block", "rows.digest"))
        .select("tree", "block", "rows", "_grown.*"))
    if blocks.where("block > 0").isEmpty():
        return blocks
    above = grow_trees(blocks.select("tree", F.col("block").alias("place"), F.col("root").alias("digest"))).select(
        "tree", "root", F.explode(F.arrays_zip("rows.place", "witnesses")).alias("_node")).select(
        "tree", F.col("_node.place").alias("block"), "root", F.col("_node.witnesses").alias("_above"))
    return blocks.drop("root").join(above, ["tree", "block"]).withColumn(
        "witnesses", F.transform("witnesses", lambda w: F.concat(w, "_above"))).drop("_above")


def build_manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's group), ``root`` (of all rows) and ``witness``.

    ``leaves`` needs a ``leaf`` digest; its other columns are carried along,
    except for earlier ones of the three names. Rows stand in the order of
    ``order``, null first, and repeated ones by leaf. A null group comes first,
    the others follow bytewise. A group of one row has that leaf as its
    subroot. An empty table has no rows and no root.
    """
    leaves = leaves.drop("subroot", "root", "witness")
    rows = saved(leaves.select(
        F.col(group).alias("group"), F.struct(*leaves.columns).alias("row"), F.col("leaf").alias("digest")))
    groups = number_within(rows.select("group").distinct().withColumn("_all", F.lit(0)), "_all", [F.col("group")],
                           "tree", start=0).select(F.col("group").alias("_group"), "tree")
    placed = number_within(rows, "group", [F.col(f"row.`{order}`"), F.col("digest")], "place", start=0)
    nodes = placed.join(broadcast_if_small(groups), F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", "place", "digest", "row")
    trees = grow_trees(nodes)
    subroots = trees.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("root").alias("digest"))
    top = grow_trees(subroots).select("root", F.explode(F.arrays_zip("rows", "witnesses")).alias("_node")).select(
        F.col("_node.rows.place").alias("tree"), F.col("_node.rows.digest").alias("subroot"), "root",
        F.col("_node.witnesses").alias("_above"))
    return (
        trees.drop("root").join(broadcast_if_small(saved(top), 50_000), "tree")
        .select("subroot", "root", "_above", F.explode(F.arrays_zip("rows", "witnesses")).alias("_node"))
        .select("_node.rows.row.*", "subroot", "root", F.concat("_node.witnesses", "_above").alias("witness")))


def siblings_digest(witness: Column) -> Column:
    """One digest over all siblings of a witness, from the leaf up."""
    return digest(F.translate(witness, "<>-", ""))


def fold(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness; any other root shows a changed row."""
    def climb(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.when(step.startswith("<"), digest(sibling, node)).otherwise(digest(node, sibling))

    return F.aggregate(F.regexp_extract_all(witness, F.lit("[<>-][0-9a-f]*"), F.lit(0)), leaf, climb)
