"""Alignment of two tokenizers: which of their tokens end at the same byte of a text.

Both tokenizers cut the same bytes, so their token ends are two sorted lists.
The lists of many texts stand one after another and are merged as one: binary
searches along the diagonals of the merge path cut the work into pieces of equal
size, wherever texts begin or end. Each piece finds the ends that both lists
share on its own; what a piece leaves open is stitched to the next one. Shared
ends close groups of tokens, and the last tokens of a group are linked.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelcraft.config import work_path
from reelcraft.llm.text import broadcast_if_small, saved

BYTE_FILE = "byte_bpe_50k"
PIECE_FILE = "piece_bpe_32k.model"
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 500_000
PIECE_TOKENS = 1 << 16
BATCH_CHARS = 1 << 19


class Vocabulary:
    """The bytes of every token id, and how an id is written in a listing of groups."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(token) for token in tokens], "int64")
        self.listed = np.array([f"{i}{mark}" for mark in ",|;" for i in range(len(tokens))], object)


class ByteTokenizer(Vocabulary):
    """Byte-level tokenizer; the strings of special tokens are ordinary text.

    Two libraries give the same ids. The faster one gives up on about a million
    blanks in a row, so long texts go through the other.
    """

    def __init__(self, folder: str):
        self.folder = folder
        with open(os.path.join(folder, f"{BYTE_FILE}.tiktoken"), "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        super().__init__(sorted(ranks, key=ranks.get))

    @cached_property
    def for_long_texts(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(os.path.join(self.folder, f"{BYTE_FILE}.json"))
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) if len(text) < LONG_TEXT
                else self.for_long_texts.encode(" " + text, add_special_tokens=False).ids for text in texts]


class PieceTokenizer(Vocabulary):
    """Tokenizer of word pieces, which puts a blank before every text itself."""

    def __init__(self, folder: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        ids = range(self.model.get_piece_size())
        super().__init__([
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.model.id_to_piece, ids))])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def tokenizers(folder: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Both tokenizers, loaded once per Python process."""
    return ByteTokenizer(folder), PieceTokenizer(folder)


def path_cut(a: np.ndarray, b: np.ndarray, diagonal: int) -> int:
    """How many of the first ``diagonal`` merged values come from ``a``, which goes first on ties."""
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[diagonal - 1 - middle]:
            low = middle + 1
        else:
            high = middle
    return low


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b``, both ascending, of the values that they share."""
    diagonals = [*range(0, len(a) + len(b), PIECE_TOKENS), len(a) + len(b)]
    cuts = [(i, diagonal - i) for diagonal in diagonals for i in [path_cut(a, b, diagonal)]]
    found = []
    for (a_from, b_from), (a_to, b_to) in zip(cuts, cuts[1:]):
        if a_from and b_from < len(b) and a[a_from - 1] == b[b_from]:
            a_from -= 1  # a shared value that the cut went through
        part = b[b_from:b_to]
        at = np.searchsorted(part, a[a_from:a_to])
        hits = np.flatnonzero(np.append(part, -1)[at] == a[a_from:a_to])
        found.append((hits + a_from, at[hits] + b_from))
    if not found:
        return np.empty(0, "int64"), np.empty(0, "int64")
    return tuple(map(np.concatenate, zip(*found)))


def align(texts: list[str | None], first: Vocabulary, second: Vocabulary) -> dict[str, pa.Array]:
    """Columns n_a, n_b, n_groups, groups_sha256 and links, with a row for every text.

    A link is the id of ``first`` times 2**32 plus that of ``second``.
    """
    ids, texts = [], [text or "" for text in texts]
    for text, *pair in zip(texts, first.encode(texts), second.encode(texts)):
        whole = text and all(b"".join(map(side.tokens.__getitem__, tokens)) == (" " + text).encode()
                             for side, tokens in zip((first, second), pair))
        ids.append(pair if whole else ([], []))
    counts = np.array([list(map(len, pair)) for pair in ids], "int64").reshape(-1, 2)
    a, b = (np.array([token for pair in ids for token in pair[side]], "int64") for side in (0, 1))
    at_a, at_b = shared_ends(np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b]))

    # Tokens in the order of the listing: the first side of a group, then the second.
    listing = np.empty(len(a) + len(b), object)
    group_a, group_b = (np.searchsorted(at, np.arange(len(side))) for at, side in ((at_a, a), (at_b, b)))
    last_a, last_b = (np.bincount(at, minlength=len(side)) for at, side in ((at_a, a), (at_b, b)))
    listing[np.arange(len(a)) + np.append(0, at_b + 1)[group_a]] = first.listed[a + last_a * len(first.tokens)]
    listing[np.arange(len(b)) + (at_a + 1)[group_b]] = second.listed[b + 2 * last_b * len(second.tokens)]

    ends = np.cumsum(counts, axis=0)
    groups = np.searchsorted(at_a, ends[:, 0])
    pieces = ["".join(part)[:-1] for part in np.split(listing, ends.sum(axis=1)[:-1])]
    links = pa.ListArray.from_arrays(pa.array(np.append(0, groups), "int32"), pa.array(a[at_a] << 32 | b[at_b]))
    return {
        "n_a": pa.array(counts[:, 0]), "n_b": pa.array(counts[:, 1]), "n_groups": pa.array(np.diff(groups, prepend=0)),
        "groups_sha256": pa.array([sha256(piece.encode()).hexdigest() if piece else "" for piece in pieces], "string"),
        "links": links}


def align_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups_sha256 and links of every document.

    A null or empty text has no tokens, nor has one that either tokenizer can't
    give back byte for byte. Executors look for the tokenizer files in
    ``folder``, or else in their TOKENIZER_DIR. A text is never cut.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizers(folder or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            sizes = np.array([len(text or "") for text in batch["text"].to_pylist()], "int64")
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_CHARS)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **align(part["text"].to_pylist(), *pair)})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without links, but with n_links, n_best and count_sum.

    A link counts as often as its pair of ids is linked anywhere. It is a best
    one if no other partner of the same second id is linked more often.
    """
    path = work_path(aligned.sparkSession, "token-links")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = aligned.sparkSession.read.parquet(path)
    links = rows.select("_row", F.explode("links").alias("pair"))
    counts = saved(links.groupBy("pair").count())
    second = F.col("pair").bitwiseAND((1 << 32) - 1).alias("second")
    highest = counts.groupBy(second).agg(F.max("count").alias("highest"))  # at most one row per id
    weights = saved(counts.withColumn("second", second).join(F.broadcast(highest), "second").select(
        "pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")))
    sums = links.join(broadcast_if_small(weights, 2_000_000), "pair").groupBy("_row").agg(
        F.count("*").alias("n_links"), F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))
    return rows.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])
