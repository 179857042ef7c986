"""Texts as token ids of a given tokenizer file, cut into pieces of bounded length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 1_000_000


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    For tokenizers that drop white space, so that no token spans a blank: texts
    are cut at blanks and line ends, and every distinct word is encoded once
    while the cache lasts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        new = list({word for words in split for word in words} - self.known.keys())
        for word, encoded in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            self.known[word] = np.array(encoded.ids, "<u4").tobytes()
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        return ids


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, so that later tasks on a worker find its words known."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, capacity: int, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Pieces of every document: doc_id, piece (from 0), start, length and token_ids.

    A document is its ids and then ``end_id``; only those longer than
    ``capacity`` are cut. A null text is an empty one and keeps its end id.
    Repeated rows give repeated pieces. ``token_ids`` holds little-endian
    unsigned 32-bit numbers. Executors look for the tokenizer file in
    ``folder``, or else in their TOKENIZER_DIR.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        encoder = word_encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        end = np.array([end_id], "<u4").tobytes()
        step = 4 * capacity
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = [
                    (doc_id, first // step, first // 4, len(ids[first:first + step]) // 4, ids[first:first + step])
                    for doc_id, text in zip(part["doc_id"], encoder(part["text"].tolist()))
                    for ids in [text + end] for first in range(0, len(ids), step)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "token_ids"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(
        encode, f"doc_id {kind}, piece int, start bigint, length bigint, token_ids binary")
