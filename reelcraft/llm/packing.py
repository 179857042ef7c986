"""Best-fit packing of pieces into sequences of a fixed capacity.

Pieces of one length are interchangeable, so the packing is worked out on the
number of pieces per length, at most ``capacity`` numbers for any corpus. Pieces
above a third of the capacity fit at most twice into a sequence; a greedy
matching pairs each with the longest partner that fits. Shorter pieces, longest
first, go to the tightest gap. Every piece then finds its place from its rank
among the pieces of its length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcraft.llm.text import broadcast_if_small, saved
from reelcraft.operators.ordering import number_within


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first_rank, per_sequence, first_sequence, offset), sorted.

    From ``first_rank`` on, pieces of that length fill sequences from
    ``first_sequence`` on, ``per_sequence`` in each, starting at ``offset``.
    """
    left, used, steps, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (first sequence, how many) by free room

    def place(length: int, pieces: int, per: int, first: int, offset: int) -> None:
        steps.append((length, used[length], per, first, offset))
        used[length] += pieces
        left[length] -= pieces

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for a in large:
        while left[a]:
            b = next((b for b in large if b <= capacity - a and left[b] >= 1 + (a == b)), None)
            many = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
            place(a, many, 1, sequences, 0)
            if b is not None:
                place(b, many, 1, sequences, a)
            gaps[capacity - a - (b or 0)].append((sequences, many))
            sequences += many

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        room = length
        while left[length]:
            while room <= capacity and not gaps[room]:
                room += 1
            if room > capacity:
                room, many = capacity, -(-left[length] // (capacity // length))
                gaps[room].append((sequences, many))
                sequences += many
            first, many = gaps[room].pop()
            per = min(room // length, left[length])
            filled = min(many, left[length] // per)
            place(length, filled * per, per, first, capacity - room)
            gaps[room - per * length].append((first, filled))
            if many > filled:
                gaps[room].append((first + filled, many - filled))
    return np.array(sorted(steps), "int64").reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, order: list[Column]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    ``length`` must be between 1 and ``capacity``. ``order`` ranks pieces of
    equal length, so reruns agree; rows that tie are interchangeable. All other
    columns stay where they are, token ids too: only lengths and ``order`` are
    sorted. An empty table stays empty.
    """
    columns = pieces.drop("sequence_id", "offset").columns
    pieces = saved(pieces.select(*columns, F.monotonically_increasing_id().alias("_row")))
    keys = [key.alias(f"_key{i}") for i, key in enumerate(order)]
    ranked = number_within(
        pieces.select("_row", "length", *keys), "length", [F.col(f"_key{i}") for i in range(len(order))], "_rank", start=0)
    counts = {row["length"]: row["count"] for row in ranked.groupBy("length").count().collect()}
    steps = plan_packing(counts, capacity)
    starts = steps[:, 0] << 48 | steps[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def locate(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, length.to_numpy() << 48 | rank.to_numpy(), "right") - 1
        _, first_rank, per, first, offset = steps[at].T
        turn = rank.to_numpy() - first_rank
        return pd.DataFrame({"sequence_id": first + turn // per, "offset": offset + turn % per * length.to_numpy()})

    places = saved(ranked.select("_row", locate("length", "_rank").alias("_place")))
    return pieces.join(broadcast_if_small(places), "_row").select(*columns, "_place.sequence_id", "_place.offset")
