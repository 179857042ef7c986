"""Context-triggered piecewise hashes: text fingerprints that stay alike when parts of a text change.

A rolling hash over the last 7 bytes decides where chunks end, so an edit moves
only the boundaries next to it. Each chunk leaves a signature of two characters.
The expected length of a chunk, the block size, doubles with the length of the
text. A fingerprint holds the chunks of its block size and those of the next
one, and two fingerprints are compared at a block size that both have.
"""

from __future__ import annotations

from functools import lru_cache
from string import ascii_letters, digits

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 7
SMALLEST_BLOCK = 3
MOST_CHUNKS = 64
FACTOR = 0x9E3779B97F4A7C15
ROLLING = [np.uint32(pow(0x01000193, back, 1 << 32)) for back in range(1, WINDOW + 1)]
SIGNS = np.array([a + b for a in ascii_letters + digits + "+/" for b in ascii_letters + digits + "+/"], "S2")


@lru_cache
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    def first(base: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, "uint64"))

    return first(FACTOR), first(pow(FACTOR, -1, 1 << 64))


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """A mixed hash of the last WINDOW bytes up to every place of ``data``."""
    value = data * ROLLING[0]
    for back, factor in enumerate(ROLLING[1:len(data)], 1):
        value[back:] += data[:-back] * factor
    value ^= value >> np.uint32(15)
    value *= np.uint32(0x2C1B3C6D)
    return value >> np.uint32(4)


def signature(ends: np.ndarray, most: int, sums: np.ndarray, scale: np.ndarray) -> str:
    """Two characters per chunk of the first ``most``; the last one takes the rest of the text."""
    last = np.append(ends[:most - 1], len(sums)) - 1
    hashes = sums[last]
    hashes[1:] -= hashes[:-1].copy()
    return SIGNS[hashes * scale[last] >> np.uint64(52)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``block size:chunks:chunks of twice the block size``; a null text equals an empty one.

    Takes memory for some 50 times the text, whatever its length.
    """
    data = np.frombuffer((text or "").encode(), "uint8").astype("uint32")
    if not len(data):
        return f"{SMALLEST_BLOCK}::"
    doublings = max(0, -(-len(data) // (SMALLEST_BLOCK * MOST_CHUNKS)) - 1).bit_length()
    block = SMALLEST_BLOCK << doublings
    scale, inverse = powers(1 << (len(data) - 1).bit_length())
    sums = np.cumsum((data + np.uint32(1)) * inverse[:len(data)])
    rolling = rolling_hash(data)
    ends = np.flatnonzero(rolling[:-1] % np.uint32(block) == 0)
    wide = ends[rolling[ends] % np.uint32(2 * block) == 0]
    chunks = signature(ends + 1, MOST_CHUNKS, sums, scale), signature(wide + 1, MOST_CHUNKS // 2, sums, scale)
    return ":".join([str(block), *chunks])


def common_chunks(a: str, b: str) -> int:
    """Length of the longest common subsequence of two chunk lists, 64 places at once."""
    places: dict[str, int] = {}
    for at in range(0, len(a), 2):
        places[a[at:at + 2]] = places.get(a[at:at + 2], 0) | 1 << at // 2
    full = (1 << len(a) // 2) - 1
    open_places = full
    for at in range(0, len(b), 2):
        hit = open_places & places.get(b[at:at + 2], 0)
        open_places = (open_places + hit | open_places - hit) & full
    return (full & ~open_places).bit_count()


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, 0 for ones without a common chunk or block size.

    In between, it falls with the chunks to insert and delete between the two.
    """
    if a == b:
        return 1.0
    (block_a, *chunks_a), (block_b, *chunks_b) = a.split(":"), b.split(":")
    sizes_a = {int(block_a): chunks_a[0], 2 * int(block_a): chunks_a[1]}
    sizes_b = {int(block_b): chunks_b[0], 2 * int(block_b): chunks_b[1]}
    alike = [2 * common_chunks(sizes_a[size], sizes_b[size]) / max(1, (len(sizes_a[size]) + len(sizes_b[size])) // 2)
             for size in sizes_a.keys() & sizes_b.keys()]
    return max(alike, default=0.0)


def fingerprints_of(text: Column) -> Column:
    """The fingerprint of every text of a column."""
    @F.pandas_udf("string")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return find(text)


def likeness_of(a: Column, b: Column) -> Column:
    """How alike the texts behind two columns of fingerprints are, from 0 to 1."""
    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(*pair) for pair in zip(left, right)], dtype="float64")

    return compare(a, b)
