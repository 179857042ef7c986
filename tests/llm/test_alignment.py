"""Tokenizer alignment against a plain merge of token ends, on small and odd rows."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelcraft.llm import alignment

TEXTS = [
    None, "", " ", "one", "Don't stop believing, it's 2024!", "naïve café 漢字かな 😀👩‍👧", "a  b\t\tc\n\n  d ", "▁ is no blank",
    "<|endoftext|> </s> <0x41>", "x y　z\u0085", "word " * 500, "antidisestablishmentarianism " * 3,
]


@pytest.mark.parametrize("piece", [1, 2, 7, 1 << 16])
def test_pieces_of_any_size_find_all_shared_ends(monkeypatch, piece):
    monkeypatch.setattr(alignment, "PIECE_TOKENS", piece)
    draw = np.random.default_rng(piece)
    for a_share, b_share in [(0.5, 0.5), (0.9, 0.1), (0.02, 0.9), (1, 1), (0, 0.5), (0, 0)]:
        a, b = (np.flatnonzero(draw.random(300) < share) for share in (a_share, b_share))
        at_a, at_b = alignment.shared_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def expected_rows():
    """Groups and links of every text, from the two libraries and the token bytes they state."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    rows = []
    for text in TEXTS:
        a = [(i, bytes(map(byte_of.get, first.id_to_token(i)))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            a = b = []
        groups, links, at = [], [], [0, 0]
        ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), range(1, len(side) + 1))) for side in (a, b)]
        for end in sorted(ends[0].keys() & ends[1].keys()):
            upto = [ends[0][end], ends[1][end]]
            groups.append("|".join(",".join(str(i) for i, _ in side[x:y]) for side, x, y in zip((a, b), at, upto)))
            links.append((a[upto[0] - 1][0], b[upto[1] - 1][0]))
            at = upto
        rows.append((len(a), len(b), len(groups), sha256(";".join(groups).encode()).hexdigest() if groups else "", links))
    return rows


@pytest.mark.parametrize("long_text", [3, 500_000])
def test_alignment_matches_a_plain_merge(spark, monkeypatch, long_text):
    monkeypatch.setattr(alignment, "LONG_TEXT", long_text)
    monkeypatch.setattr(alignment, "BATCH_CHARS", 40)
    rows = [*enumerate(TEXTS), (None, "one"), (3, "one")]
    docs = spark.createDataFrame([(i, text, 7) for i, text in rows], "doc_id bigint, text string, n_a int")
    found = alignment.weigh_links(alignment.align_documents(docs)).collect()
    expected = expected_rows()
    expected = [expected[i if i is not None else 3] for i, _ in rows]
    often = Counter(link for row in expected for link in row[4])
    highest = {b: max(n for (_, other), n in often.items() if other == b) for _, b in often}
    key = lambda row: (row[0] is not None, row[0] or 0, row[1:])
    assert sorted((tuple(r[name] for name in (
        "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum")) for r in found), key=key) == sorted((
            (i, *row[:4], len(row[4]), sum(often[link] == highest[link[1]] for link in row[4]), sum(map(often.get, row[4])))
            for (i, _), row in zip(rows, expected)), key=key)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.weigh_links(alignment.align_documents(docs)).isEmpty()
