"""Exact n-gram Jaccard join: groups of documents whose shingle sets overlap enough.

Equal sets count as one. Sets that may link are found without loss: sizes fall
into bands, and in each band the hash space is cut into more ranges than two
linked sets can differ in, so linked sets agree on a whole range. Sets that agree
somewhere form families. Families are compared in tiles of bounded size, where
large ones are cut by size band. That happens twice: first only small hashed
bitmaps are compared, whose bits bound every overlap from above, and what they may
link makes smaller families; then the sorted arrays of these few are intersected.
Tiles return just enough links to connect what belongs together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.llm.graph import components
from reelcraft.llm.text import broadcast_if_small, let, lower_ascii, saved, split_words

SPARE_RANGES = 6
TILE_SHINGLES = 1_000_000
BITMAP_BITS = 4096  # of small sets; larger ones get more, so that their bits still tell them apart
MOST_BITS = 1 << 16


def shingle_set(text: Column, width: int) -> Column:
    """Sorted hashes of the distinct ``width``-word shingles; a shorter text is one shingle."""
    rolling = lambda hashes: F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (width - 1)), lambda i: F.xxhash64(F.slice(hashes, i, width)))
    shingles = lambda words: F.when(F.size(words) >= width, rolling(words)).when(
        F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    hashes = F.transform(split_words(lower_ascii(text)), lambda w: F.xxhash64(w))
    return F.sort_array(F.array_distinct(let(hashes, shingles)))


def size_bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """First size of every band; linked sets lie in the same band or in neighbouring ones."""
    firsts = [1]
    while firsts[-1] < largest:
        firsts.append(100 * firsts[-1] // percent + 1)
    return np.array(firsts)


def range_keys(shingles: np.ndarray, band: int, firsts: np.ndarray, percent: int) -> np.ndarray:
    """One key per range of the hash space, equal for sets of a band that agree on that range.

    Linked sets differ in at most ``differ`` shingles and so agree on at least
    SPARE_RANGES ranges. Empty ranges get keys only where a set has that many.
    """
    differ = 2 * int(firsts[band + 1] - 1) * (100 - percent) // (100 + percent)
    if not differ:
        return np.empty(0, "int64")
    ranges = differ + SPARE_RANGES
    cuts = np.searchsorted(shingles, np.linspace(-(2.0**63), 2.0**63, ranges + 1)[1:-1].astype("int64"))
    cuts = np.concatenate([[0], cuts, [len(shingles)]])
    sums = np.concatenate([[0], np.cumsum(shingles * np.int64(0x1B873593))])
    keys = (sums[cuts[1:]] - sums[cuts[:-1]]) * np.int64(-7046029254386353131) + np.arange(ranges) * 1_000_003 + band
    filled = cuts[1:] > cuts[:-1]
    return keys if (~filled).sum() >= SPARE_RANGES else keys[filled]


def families(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) for all sets that may link with another one.

    On every range, each set meets the first of those that agree there. One
    meeting is enough: linked sets may share a single key, and on each range
    another set can come first.
    """
    firsts = size_bands(percent)

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # copies within a task give the same keys
        for batch in batches:
            keys, nodes = [], []
            for node, shingles in zip(batch["node"], batch["shingles"]):
                if len(shingles) and node not in seen:
                    seen.add(node)
                    band = int(np.searchsorted(firsts, len(shingles), "right")) - 1
                    keys += [range_keys(shingles, b, firsts, percent) for b in (band, band + 1)]
                    nodes.append((node, len(keys[-1]) + len(keys[-2])))
            if nodes:
                yield pd.DataFrame({"key": np.concatenate(keys), "node": np.repeat(*np.array(nodes, "int64").T)})

    rows = sets.select("node", "shingles").mapInPandas(keyed, "key bigint, node bigint")
    first = F.first("node").over(Window.partitionBy("key").orderBy("node"))
    return components(rows.withColumn("a", first).where("a <> node").select("a", F.col("node").alias("b")))


def tiles(members: DataFrame, percent: int, load: Column) -> DataFrame:
    """``members`` (node, size, component) with ``tiles``, all those that a set is compared in.

    ``load`` says how many numbers a set brings to a tile.

    Small families share tiles. A large one is cut into blocks of a size band;
    each pair of blocks in the same or in neighbouring bands is a tile.
    """
    log_band = F.floor(F.log(F.col("size")) / float(np.log(100 / percent)))
    members = members.withColumn("load", load)
    total = members.groupBy("component").agg(F.sum("load").alias("total"))
    small_tiles = F.lit(max(1, (members.agg(F.sum("load")).first()[0] or 0) // TILE_SHINGLES * 2))
    banded = members.join(total, "component").withColumn("band", log_band)
    in_family = Window.partitionBy("component").orderBy("band")
    blocks = (
        banded.where(F.col("total") > TILE_SHINGLES).groupBy("component", "band")
        .agg(F.ceil(2 * F.sum("load") / TILE_SHINGLES).cast("int").alias("blocks"))
        .withColumns({"below": F.lag(F.struct("band", "blocks")).over(in_family),
                      "above": F.lead(F.struct("band", "blocks")).over(in_family)})
    )
    near = lambda other: F.when(F.abs(F.col(other)["band"] - F.col("band")) == 1, F.col(other)["blocks"]).otherwise(0)
    numbers = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tile = lambda band, a, b, kind: F.xxhash64("component", band, a, b, F.lit(kind))
    pairs = F.concat(
        F.transform(numbers(F.col("blocks")), lambda x: tile(F.col("band"), F.least(x, block), F.greatest(x, block), 0)),
        F.transform(numbers(near("below")), lambda x: tile(F.col("band") - 1, x, block, 1)),
        F.transform(numbers(near("above")), lambda x: tile(F.col("band"), block, x, 1)))
    alone = F.array(F.pmod(F.xxhash64("component"), small_tiles))
    return banded.join(blocks, ["component", "band"], "left").withColumn(
        "tiles", F.when(F.col("blocks").isNull(), alone).otherwise(pairs)).select("node", "size", "component", "tiles")


def link_tile(tile: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the sets of a tile, as far as they belong together.

    Bitmaps come from ``shingles``, or from their ``places`` alone. Then only bits decide: no link is missed, but
    some are none. Two sets are compared in bitmaps of the length that suits the smaller one.
    """
    tile = tile.sort_values(["component", "size", "node"])
    exact = "shingles" in tile
    sets = tile["shingles" if exact else "places"].tolist()
    size, node = tile["size"].to_numpy(), tile["node"].to_numpy()
    group, links = np.arange(len(tile)), []
    family_end = np.searchsorted(tile["component"].to_numpy(), tile["component"].to_numpy(), "right")
    length = bitmap_length(size)
    for bits in np.unique(length):
        least, largest = size[length == bits].min(), size[length == bits].max()
        rows = np.flatnonzero((size >= least) & (size <= 100 * largest // percent))
        maps = bitmaps([sets[row] for row in rows], bits)
        filled = np.bitwise_count(maps).sum(axis=1, dtype="int64")
        at = np.zeros(len(tile), "int64")
        at[rows] = np.arange(len(rows))
        for i in np.flatnonzero(length == bits):
            end = i + 1 + np.searchsorted(size[i + 1:family_end[i]], 100 * size[i] // percent, "right")
            others = np.flatnonzero(group[i + 1:end] != group[i]) + i + 1
            if not len(others):
                continue
            shared = np.bitwise_count(maps[at[i]] & maps[at[others]]).sum(axis=1, dtype="int64")
            most = np.minimum(size[i] - filled[at[i]], size[others] - filled[at[others]]) + shared
            for j in others[100 * most >= percent * (size[i] + size[others] - most)]:
                if group[i] != group[j] and (not exact or overlap_enough(sets[i], sets[j], percent)):
                    group[group == group[j]] = group[i]
                    links.append((node[i], node[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def bitmap_length(size: np.ndarray) -> np.ndarray:
    """Bits for sets of these sizes: a power of two, four to eight times the size within the bounds."""
    return np.clip(1 << np.ceil(np.log2(4 * np.maximum(size, 1))).astype("int64"), BITMAP_BITS, MOST_BITS)


def bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of ``bits`` per set, in 64-bit numbers."""
    maps = np.zeros((len(sets), bits // 8), "uint8")
    for row, numbers in enumerate(sets):
        filled = np.zeros(bits, bool)
        filled[numbers.astype("int64") & int(bits - 1)] = True
        maps[row] = np.packbits(filled)
    return maps.view("uint64")


def overlap_enough(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    same = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * same >= percent * (len(a) + len(b) - same)


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links.

    Two documents link when their shingle sets share at least ``percent`` % of
    their union. Null and empty texts link with nothing. Rows without a doc_id
    are left out of the comparison and get no component; repeated rows stay.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    shingled = texts.select("doc_id", "text_hash", shingle_set(F.col("text"), width).alias("shingles")).withColumn(
        "node", F.xxhash64("shingles"))
    known = saved(shingled.select("doc_id", "text_hash", "node", F.size("shingles").cast("long").alias("n_shingles")))
    first = saved(known.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("n_shingles").alias("size")
    ).select("node", "first.*", "size"))
    def linked_in_tiles(members: DataFrame, load: Column, sent: Column) -> DataFrame:
        """Components of ``members`` (node, component) by the links that their tiles find."""
        placed = tiles(saved(members.join(first, "node").select("node", "size", "component")), percent, load)
        rows = texts.join(broadcast_if_small(saved(placed.join(first.drop("size"), "node"))), ["doc_id", "text_hash"])
        sets = rows.select("node", "size", "component", "tiles", shingle_set(F.col("text"), width).alias("shingles"))
        compared = sets.select("node", "size", "component", "tiles", sent).withColumn("tile", F.explode("tiles")).drop("tiles")
        return components(compared.groupBy("tile").applyInPandas(lambda tile: link_tile(tile, percent), "a bigint, b bigint"))

    # The low 16 bits, with a sign that the bitmaps ignore
    places = F.transform("shingles", lambda s: F.shiftright(F.shiftleft(s, 48), 48).cast("smallint"))
    bitmap_load = F.greatest(F.lit(BITMAP_BITS // 64), F.ceil(F.col("size") / 8))
    likely = linked_in_tiles(families(shingled, percent), bitmap_load, places.alias("places"))
    groups = linked_in_tiles(likely, F.col("size"), F.col("shingles"))
    linked = saved(first.join(groups, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component")))
    lowest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = known.join(linked.join(lowest, "component").select("node", "component_id"), "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    unnamed = docs.where(F.col("doc_id").isNull()).select(
        "doc_id", F.size(shingle_set(F.col("text"), width)).cast("long").alias("n_shingles"), "doc_id")
    return grouped.union(unnamed)
