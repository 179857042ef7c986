"""Text fingerprints: chunks against plain Python, and what edits do to likeness."""

import random

from pyspark.sql import functions as F

from reelcraft.llm import fingerprints as fp


def made_up_text(draw, words):
    return " ".join("".join(draw.choices("etaoinshrdlué漢", k=draw.randrange(2, 9))) for _ in range(words))


def common_subsequence(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        last = list(best)
        for j, y in enumerate(b):
            best[j + 1] = last[j] + 1 if x == y else max(best[j], last[j + 1])
    return best[-1]


def test_chunks_match_a_byte_by_byte_version():
    draw = random.Random(3)
    for words in (1, 2, 5, 30, 40, 400, 3000):
        text = made_up_text(draw, words)
        data, wrap = text.encode(), (1 << 64) - 1
        block = fp.SMALLEST_BLOCK
        while block * fp.MOST_CHUNKS < len(data):
            block *= 2

        def chunks(size, most):
            signs, value, scale = [], 0, 1
            for at, byte in enumerate(data):
                value = (value * fp.FACTOR + byte + 1) & wrap
                rolling = sum(b * int(f) for b, f in zip(reversed(data[max(0, at - 6):at + 1]), fp.ROLLING)) % 2**32
                rolling = (rolling ^ rolling >> 15) * 0x2C1B3C6D % 2**32 >> 4
                if at == len(data) - 1 or rolling % size == 0 and len(signs) < most - 1:
                    signs.append(fp.SIGNS[value >> 52].decode())
                    value = 0
            return "".join(signs)

        assert fp.fingerprint(text) == f"{block}:{chunks(block, 64)}:{chunks(2 * block, 32)}"


def test_common_chunks_match_a_full_table():
    draw = random.Random(5)
    for _ in range(200):
        a, b = ([draw.choice(["ab", "ba", "aa", "xy", "zz"]) for _ in range(draw.randrange(65))] for _ in range(2))
        assert fp.common_chunks("".join(a), "".join(b)) == common_subsequence(a, b)


def test_edited_texts_stay_alike_and_others_do_not(spark):
    draw = random.Random(8)
    texts = [made_up_text(draw, words) for words in (30, 100, 101, 900, 5000)]
    rows = [(text, text[:len(text) // 2] + other[:len(text) - len(text) // 2], other)
            for text, other in zip(texts, texts[1:] + texts[:1])]
    rows += [("", None, ""), (None, "", "a"), ("x " * 40_000, "x " * 40_000, "")]
    columns = [fp.fingerprints_of(F.col(name)).alias(name) for name in ("text", "edited", "other")]
    prints = spark.createDataFrame(rows, "text string, edited string, other string").coalesce(1).select(*columns)
    found = prints.select(fp.likeness_of(F.col("text"), F.col("edited")), fp.likeness_of(F.col("text"), F.col("other"))).collect()
    assert all(edited > 0.3 and other < 0.15 for edited, other in found[:5])
    assert [tuple(row) for row in found[5:]] == [(1, 1), (1, 0), (1, 0)]
    assert prints.limit(0).isEmpty()
