"""Vote trends by year and genre, and the catalogue's headline rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.config import checkpoint_root
from reelcraft.operators.genres import genre_terms, top_terms
from reelcraft.operators.ordering import number_within, top_k_within


def yearly_average_votes(titles: DataFrame) -> DataFrame:
    """Per (kind, year) of titles with votes: how many and their mean votes.

    ``year`` is the release year, which for series is the start year.
    """
    return (
        titles.where(F.col("votes") > 0)
        .groupBy("kind", "year")
        .agg(F.count(F.lit(1)).alias("titles"), F.avg("votes").alias("avgvotes"))
    )


def _genre_profile(titles: DataFrame) -> DataFrame:
    """Titles collapsed to (kind, genre, year) with title counts and vote sums.

    Both the term ranking and the trend read this one aggregate. Its size is
    bounded by kinds x distinct genre strings x years, not by the number of
    titles, and it is checkpointed so the titles are scanned exactly once.
    """
    checkpoint_root(titles.sparkSession)
    voted = F.col("votes") > 0
    return titles.groupBy("kind", "genre", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(voted, F.col("votes").cast("bigint"))).alias("vote_sum"),
        F.count(F.when(voted, F.lit(1))).alias("voted"),
    ).checkpoint()


def genre_trends(titles: DataFrame, k: int = 3, cumulative: bool = True) -> DataFrame:
    """Average votes per year within each kind's top-k genre terms.

    With ``cumulative`` a title belongs to rank r when its lower-cased genre
    contains the terms of ranks 1..r; otherwise only the rank-r term. Terms
    match as substrings. The ranked terms (at most k per kind) are broadcast
    as one array per kind, and each profile row emits the ranks it satisfies.
    """
    profile = _genre_profile(titles)
    freq = (
        profile.select("kind", "n", F.explode(genre_terms(F.col("genre"))).alias("term"))
        .groupBy("kind", "term").agg(F.sum("n").alias("frequency"))
    )
    ranked = top_terms(freq, k)
    per_kind = ranked.groupBy("kind").agg(
        F.array_sort(F.collect_list(F.struct("genre_rank", "term"))).alias("ranks"))
    g = F.lower(F.col("genre"))
    if cumulative:
        def member(r):
            upto = F.filter(F.col("ranks"), lambda x: x["genre_rank"] <= r["genre_rank"])
            return F.forall(upto, lambda x: g.contains(x["term"]))
    else:
        def member(r):
            return g.contains(r["term"])
    hits = (
        profile.where(F.col("voted") > 0)
        .join(F.broadcast(per_kind), "kind")
        .select("kind", "year", "vote_sum", "voted",
                F.explode(F.filter(F.col("ranks"), member)).alias("r"))
    )
    return (
        hits.groupBy("kind", F.col("r.genre_rank").alias("genre_rank"),
                     F.col("r.term").alias("genre"), "year")
        .agg((F.sum("vote_sum") / F.sum("voted")).alias("avgvotes"))
        .select("kind", F.col("genre_rank").cast("int"), "genre",
                F.col("year").cast("int"), "avgvotes")
    )


def top_voted_titles(titles: DataFrame, kind: str = "movie", k: int = 10) -> DataFrame:
    """The k titles of a kind with the most votes (ties: lowest title id).

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows);
    numbering then runs over those k rows only.
    """
    order = [F.col("votes").desc(), F.col("title_id").asc(), F.col("title").asc()]
    top = titles.where(F.col("kind") == kind).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "title_id", "title", "year", "votes", "score",
    )


def year_score_order():
    """Year ascending, score descending, then title id and title as tie-breaks."""
    return [F.col("year").asc(), F.col("score").desc(), F.col("title_id").asc(),
            F.col("title").asc()]


def rank_titles_by_year_score(titles: DataFrame) -> DataFrame:
    """Every title numbered per kind by year ascending, score descending, title id."""
    slim = titles.select("kind", "title_id", "title", "year", "score")
    return number_within(slim, "kind", year_score_order()).select(
        "kind", "position", "title_id", "year", "score")


def cap_model_input(titles: DataFrame, n: int = 1000) -> DataFrame:
    """The first n titles per kind in year/score order: a bounded model input."""
    capped = top_k_within(titles.select("kind", "title_id", "title", "year", "score", "description"),
                          "kind", year_score_order(), n)
    return capped.select("kind", F.col("position").cast("bigint"), "title_id", "description")
