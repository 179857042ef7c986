"""Fuzzy line deduplication: of lines that say nearly the same, one stays.

Lines are compared by their letters and digits alone. Equal ones are one line to
begin with. Each distinct line gives a few of its runs of three words as keys, those
with the lowest hashes, so that similar lines nearly always share one. Runs that chance
alone would repeat come last. All lines that share a key are compared by edit similarity,
and connected groups keep their first occurrence.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from reelcraft.llm.graph import components
from reelcraft.llm.text import broadcast_if_small, let, saved

MIN_LENGTH = 9  # characters, with one blank between words
MIN_SIMILARITY = 0.9
TILE_LINES = 1000
GRAM_BINS = 1024
COUNTED = 1 << 18  # places in the table of word frequencies
LINE_KEYS = 8
RARE = 8  # a run is rare if chance makes fewer than one in 2 ** RARE of its kind
# Scripts without blanks between words: Thai to Tibetan, Burmese, Khmer, kana and Han.
UNSPACED = r"[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def line_content(line: Column) -> Column:
    """Letters and digits of a line in lower case, with one blank between words."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def line_units(content: Column) -> Column:
    """The words of a line; single characters where a script has no blanks, or the line is one word."""
    spaced = F.trim(F.regexp_replace(content, UNSPACED, " $0 "))
    words = F.when(F.instr(spaced, " ") > 0, F.split(spaced, " +")).otherwise(F.split(spaced, "(?!^)"))
    plain = (F.octet_length(content) == F.length(content)) & (F.instr(content, " ") > 0)
    return F.when(plain, F.split(content, " ")).otherwise(words)


def split_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, place, line, hashes) for all lines of at least MIN_LENGTH characters."""
    read = lambda place: lambda content: F.struct(
        place.alias("place"), F.xxhash64(content).alias("line"),
        F.when(F.length(content) >= MIN_LENGTH, F.transform(line_units(content), lambda w: F.xxhash64(w))).alias("hashes"))
    hashed = F.transform(F.split("text", "\n"), lambda line, place: let(line_content(line), read(place)))
    long_enough = F.filter(hashed, lambda line: line["hashes"].isNotNull())
    # The outer form keeps Spark from testing, and so computing, the array twice.
    return docs.select("doc_id", F.explode_outer(long_enough).alias("l")).where("l is not null").select("doc_id", "l.*")


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """Binary logarithm of how often words occur in all lines, by the low bits of their hash."""
    place = F.col("word").bitwiseAND(F.lit(COUNTED - 1)).alias("place")
    counted = split_lines(docs).select(F.explode("hashes").alias("word")).groupBy(place).count().toArrow().to_pandas()
    found = np.zeros(COUNTED, "uint8")
    found[counted["place"].to_numpy("int64")] = np.log2(counted["count"].to_numpy("float64") + 1)
    return found


def key_runs(hashes: list[np.ndarray], frequency: np.ndarray) -> list[np.ndarray]:
    """Per line LINE_KEYS of its runs of three words, with two blank words at both ends.

    They are the lowest in an order that all lines share, so two lines have one in
    common unless each of the lowest runs of both together was altered. That order is by
    hash, after how often words of these frequencies would meet by chance.
    """
    sizes = np.array([len(h) for h in hashes])
    number = np.repeat(np.arange(len(sizes)), sizes + 2)
    starts = np.cumsum(sizes + 4) - sizes - 4
    words = np.zeros((sizes + 4).sum(), "int64")
    inner = np.zeros(len(words), bool)
    inner[np.arange(sizes.sum()) + np.repeat(starts + 2 - np.cumsum(sizes) + sizes, sizes)] = True
    words[inner] = np.concatenate(hashes)
    total = np.log2(1 + (np.exp2(frequency.astype("float64")) - 1).sum())
    often = np.where(inner, frequency[words & COUNTED - 1], total - 4)
    at = np.arange(len(number)) + 2 * number  # first word of every run
    mixed = np.zeros(len(at), "int64")
    for step in range(3):
        mixed = (mixed ^ words[at + step]) * np.int64(-7046029254386353131)
        mixed ^= mixed >> 32
    chance = (often[at] + often[at + 1] + often[at + 2] - 2 * total + RARE).clip(0, 63).astype("uint64")
    keys = chance << np.uint64(48) | mixed.view("uint64") >> np.uint64(16)
    # 10 bits of line number, 6 of chance and 48 of hash
    ordered = np.unique(number.astype("uint64") << np.uint64(54) | keys)
    cuts = np.append(np.searchsorted(ordered, np.arange(len(sizes), dtype="uint64") << np.uint64(54)), len(ordered))
    taken = np.minimum(cuts[:-1] + LINE_KEYS, cuts[1:])
    ordered = (ordered & np.uint64((1 << 54) - 1)).view("int64")
    return [ordered[a:b] for a, b in zip(cuts, taken)]


def with_keys(frequency: np.ndarray):
    @F.pandas_udf(ArrayType(LongType()))
    def keys(hashes: pd.Series) -> pd.Series:
        parts = (hashes.iloc[at:at + 1000].tolist() for at in range(0, len(hashes), 1000))
        return pd.Series([k for part in parts for k in key_runs(part, frequency)], dtype=object)
    return keys


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance, with a whole column of the table in the bits of a number."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, last, found = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    more, less = full, 0
    for c in b:
        same = places.get(c, 0)
        level = ((same & more) + more ^ more) | same | less
        right, left = less | ~(level | more) & full, more & level
        found += bool(right & last) - bool(left & last)
        right, left = right << 1 | 1, left << 1
        more, less = (left | ~(level | right)) & full, right & level & full
    return found


def changed_words_within(a: str, b: str, most: int) -> bool:
    """Whether edits of single words, each at its place, turn ``a`` into ``b`` in at most ``most`` steps."""
    if a.count(" ") != b.count(" "):
        return False
    for x, y in zip(a.split(" "), b.split(" ")):
        if x != y:
            most -= edit_distance(x, y)
            if most < 0:
                return False
    return True


def similar(a: str, b: str) -> bool:
    most = int((1 - MIN_SIMILARITY) * max(len(a), len(b)) + 1e-6)
    if changed_words_within(a, b, most):
        return True
    shorter = min(len(a), len(b))
    start = next((i for i in range(shorter) if a[i] != b[i]), shorter)
    end = next((i for i in range(shorter - start) if a[-1 - i] != b[-1 - i]), shorter - start)
    return edit_distance(a[start:len(a) - end], b[start:len(b) - end]) <= most


def link_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the similar lines of every group in a tile.

    An edit alters four runs of four characters at most, which bounds the distance
    from below before it is computed. Lines that share several ``keys`` are
    compared at the lowest one only.
    """
    tile = tile.drop_duplicates(["key", "line"]).sort_values(["key", "line"])
    key, line, texts = tile["key"].to_numpy(), tile["line"].to_numpy(), tile["content"].tolist()
    keys = [set(k) for k in tile["keys"]]
    size = np.array([len(t) for t in texts])
    group, links = np.unique(line, return_inverse=True)[1], []
    group_end = np.searchsorted(key, key, "right")
    for first in np.flatnonzero(np.append(True, key[1:] != key[:-1])):
        end = group_end[first]
        grams = np.zeros((end - first, GRAM_BINS), "int32")
        for row, text in enumerate(texts[first:end]):
            codes = np.frombuffer(text.encode("utf-32-le"), "uint32").astype("int64")
            runs = ((codes[:-3] * 31 + codes[1:-2]) * 31 + codes[2:-1]) * 31 + codes[3:]
            grams[row] = np.bincount(runs % GRAM_BINS, minlength=GRAM_BINS)
        for i in range(first, end - 1):
            most = (1 - MIN_SIMILARITY) * np.maximum(size[i], size[i + 1:end]) + 1e-6
            near = (group[i + 1:end] != group[i]) & (np.abs(size[i + 1:end] - size[i]) <= most)
            others = np.flatnonzero(near)
            apart = np.abs(grams[others + i + 1 - first] - grams[i - first]).sum(axis=1)
            for j in others[apart <= 8 * most[others]] + i + 1:
                if group[i] != group[j] and min(keys[i] & keys[j]) == key[i] and similar(texts[i], texts[j]):
                    group[group == group[j]] = group[i]
                    links.append((line[i], line[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def shared_keys(placed: DataFrame) -> DataFrame:
    """(key, line, tile) for all distinct lines that share a key with another one.

    Of keys with the same lines one stays. Small groups share tiles; a large one
    is cut into blocks, and each pair of blocks is a tile.
    """
    keyed = placed.select("line", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high")
    members = saved(keyed.join(broadcast_if_small(saved(shared.select("key"))), "key").distinct())
    groups = members.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("line").alias("mix"), F.min("line").alias("low"))
    groups = saved(groups.groupBy("n", "mix", "low").agg(F.min("key").alias("key")).select("key", "n"))
    small_tiles = F.lit(1 + (groups.agg(F.sum("n")).first()[0] or 0) // TILE_LINES)
    blocks = F.ceil(F.col("n") / TILE_LINES).cast("int")
    block = F.pmod(F.xxhash64("line"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.xxhash64("key", F.least(x, block), F.greatest(x, block)))
    tiles = F.when(F.col("n") > TILE_LINES, pairs).otherwise(F.array(F.pmod(F.xxhash64("key"), small_tiles)))
    return members.join(broadcast_if_small(groups), "key").select("key", "line", F.explode(tiles).alias("tile"))


def similar_lines(docs: DataFrame, placed: DataFrame, lines: DataFrame) -> DataFrame:
    """(node, component) for distinct ``lines`` of ``docs`` with an edit similarity of MIN_SIMILARITY.

    ``first`` names the doc_id and place where each line is read.
    """
    members = saved(shared_keys(placed))
    keys = saved(members.groupBy("line").agg(F.collect_set("key").alias("keys")))
    wanted = keys.select("line").join(lines, "line")
    by_doc = saved(wanted.groupBy("first.doc_id").agg(F.collect_list(F.struct("line", "first.place")).alias("wanted")))
    texts = saved(
        docs.join(broadcast_if_small(by_doc), "doc_id").select(F.split("text", "\n").alias("lines"), "wanted")
        .select("lines", F.explode("wanted").alias("w"))
        .select("w.line", line_content(F.get(F.col("lines"), F.col("w.place"))).alias("content"))
        .where(F.xxhash64("content") == F.col("line")).dropDuplicates(["line"]))
    return components(members.join(texts.join(keys, "line"), "line").groupBy("tile").applyInPandas(link_tile, "a bigint, b bigint"))


def repeated_places(docs: DataFrame) -> DataFrame:
    """Per doc_id the places, from 0, of lines that repeat an earlier one, nearly or exactly.

    Lines come in the order of doc_id and place.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    keys = with_keys(word_frequencies(docs))
    placed = saved(split_lines(docs).select("doc_id", "place", "line", keys("hashes").alias("keys")))
    lines = saved(placed.groupBy("line").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("times")))
    similar = broadcast_if_small(saved(similar_lines(docs, placed, lines)))
    grouped = saved(lines.join(similar, F.col("line") == F.col("node"), "left").where(
        "times > 1 or node is not null").select("line", "first", F.coalesce("component", "line").alias("group")))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("kept"))
    kept = saved(grouped.join(firsts, "group").select("line", "kept"))
    return placed.join(broadcast_if_small(kept), "line").where(F.struct("doc_id", "place") != F.col("kept")).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("place")).alias("repeated"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines in ``text``; ``repeated`` lists the places of those dropped.

    Lines of fewer than MIN_LENGTH characters always stay, and so do null texts and
    rows without a doc_id. Rows that share a doc_id lose the same places.
    """
    docs = docs.drop("repeated")
    repeated = broadcast_if_small(saved(repeated_places(docs.select("doc_id", "text"))))
    places = F.coalesce("repeated", F.array().cast("array<int>"))
    lines = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("repeated", i))
    text = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return docs.join(repeated, "doc_id", "left").withColumns({"text": text, "repeated": places}).select(*docs.columns, "repeated")
