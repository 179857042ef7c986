"""Genre text -> tokens -> terms -> frequencies, rankings and word-cloud weights.

Token arrays are transformed with higher-order functions (``filter``,
``transform``, ``flatten``) so the whole chain is one JVM projection; the only
shuffle is the final ``(kind, term)`` count, which Spark pre-aggregates
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.functions.text import split_ws

# Placeholder ('NA') and format ('Short') words left out of genre counts.
GENRE_STOP_WORDS = ["na", "short"]
ASCII_PUNCT_RUN = r"\p{Punct}+"


def tokens_of(genre: Column) -> Column:
    """Lower-cased genre text split at white space, empty pieces removed."""
    return split_ws(F.lower(genre))


def drop_stop_words(tokens: Column, words: list[str] | None = None) -> Column:
    """Tokens without exact stop words; order and repeats are kept."""
    stop = F.array(*[F.lit(w) for w in (words if words is not None else GENRE_STOP_WORDS)])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def split_punctuation(tokens: Column) -> Column:
    """Split each token at runs of ASCII punctuation; keep pieces longer than one character."""
    pieces = F.flatten(F.transform(tokens, lambda t: F.split(t, ASCII_PUNCT_RUN)))
    return F.filter(pieces, lambda p: F.length(p) > 1)


def genre_terms(genre: Column, stop_words: list[str] | None = None) -> Column:
    """The full term pipeline for one genre string."""
    return split_punctuation(drop_stop_words(tokens_of(genre), stop_words))


def genre_tokens(titles: DataFrame) -> DataFrame:
    return titles.select("kind", "title_id", tokens_of(F.col("genre")).alias("tokens"))


def remove_genre_stop_words(titles: DataFrame) -> DataFrame:
    return titles.select("kind", "title_id",
                         drop_stop_words(tokens_of(F.col("genre"))).alias("kept"))


def split_punctuation_terms(titles: DataFrame) -> DataFrame:
    return titles.select("kind", "title_id", genre_terms(F.col("genre")).alias("terms"))


def term_frequencies(titles: DataFrame, lemmas: DataFrame | None = None) -> DataFrame:
    """Occurrences of each genre term per kind; repeats within a title count.

    Titles sharing a genre string are first collapsed with a count, so the
    string work runs once per distinct (kind, genre) instead of once per title.
    ``lemmas`` is an optional ``(word, lemma)`` table applied before counting.
    """
    per_genre = titles.groupBy("kind", "genre").agg(F.count(F.lit(1)).alias("n"))
    terms = per_genre.select("kind", "n", F.explode(genre_terms(F.col("genre"))).alias("term"))
    if lemmas is not None:
        terms = (
            terms.join(lemmas.select(F.col("word").alias("term"), "lemma"), "term", "left")
            .select("kind", "n", F.coalesce("lemma", "term").alias("term"))
        )
    return terms.groupBy("kind", "term").agg(F.sum("n").cast("bigint").alias("frequency"))


def _by_frequency(rank_name: str) -> Column:
    w = Window.partitionBy("kind").orderBy(F.col("frequency").desc(), F.col("term").asc())
    return F.row_number().over(w).alias(rank_name)


def top_terms(freq: DataFrame, k: int = 3, rank_name: str = "genre_rank") -> DataFrame:
    """The k most frequent terms per kind; ties broken by term.

    The frequency table holds one row per distinct term of a kind, so it is
    bounded by the vocabulary, and the rank filter lets Spark keep only the
    top k per partition before the window's shuffle.
    """
    ranked = freq.select("kind", "term", "frequency", _by_frequency(rank_name))
    return ranked.where(F.col(rank_name) <= k).select("kind", rank_name, "term", "frequency")


def term_weights(freq: DataFrame, max_words: int = 100) -> DataFrame:
    """Top terms per kind with weight = frequency / the kind's top frequency."""
    top = top_terms(freq, max_words, "word_rank")
    w = Window.partitionBy("kind")
    return top.select(
        "kind", "word_rank", "term", "frequency",
        (F.col("frequency") / F.max("frequency").over(w)).alias("weight"),
    )


def filter_genre(titles: DataFrame, term: str = "drama") -> DataFrame:
    """Titles whose lower-cased genre contains the lower-cased term anywhere."""
    return titles.where(F.lower(F.col("genre")).contains(term.lower()))
