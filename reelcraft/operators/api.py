"""Cached answers of the title metadata API: status, enrichment fields and lookup planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcraft.operators.curate import keep_first, latest_first

PAYLOAD = T.StructType([T.StructField(n, T.StringType()) for n in
                        ["Response", "Error", "Title", "Year", "Genre", "Director", "Plot", "Awards"]])
NOT_FOUND_ERROR = "Error getting data."
RATE_LIMIT_ERROR = "Request limit reached!"
STATUS_ORDER = ["ok", "not_found", "rate_limited", "error"]


def parse_payload(responses: DataFrame) -> DataFrame:
    """Adds ``p``: the payload parsed as JSON, null unless it is one valid JSON object.

    Read as the only element of an array, so that text after the object is an error.
    """
    answers = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), T.ArrayType(PAYLOAD),
                          {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return responses.withColumn("_answers", answers).withColumn(
        "p", F.when(F.size("_answers") == 1, F.get("_answers", F.lit(0)))).drop("_answers")


def with_status(responses: DataFrame) -> DataFrame:
    """Adds ``status`` and ``final`` (an answer that needs no new request)."""
    p = F.col("p")
    status = (
        F.when(p["Response"] == "True", "ok")
        .when((p["Response"] == "False") & (p["Error"] == NOT_FOUND_ERROR), "not_found")
        .when(p["Error"] == RATE_LIMIT_ERROR, "rate_limited")
        .otherwise("error")
    )
    return parse_payload(responses).withColumn("status", status) \
        .withColumn("final", F.col("status").isin("ok", "not_found"))


def classify_responses(responses: DataFrame) -> DataFrame:
    return with_status(responses).select("title_id", "fetched_at", "status", "final")


def enrichment(responses: DataFrame) -> DataFrame:
    """Genre list, plot and awards of every successful answer."""
    ok = with_status(responses).where(F.col("status") == "ok")
    return ok.select(
        "title_id", "fetched_at",
        F.when(F.col("p.Genre").isNotNull(), F.split(F.col("p.Genre"), ", ")).alias("genres"),
        F.col("p.Plot").alias("plot"), F.col("p.Awards").alias("awards"),
    )


def status_rank() -> Column:
    """Position of ``status`` in the preference order ok, not_found, rate_limited, error."""
    rank = F.lit(len(STATUS_ORDER))
    for i, s in reversed(list(enumerate(STATUS_ORDER))):
        rank = F.when(F.col("status") == s, F.lit(i)).otherwise(rank)
    return rank


def reduce_status(rows: DataFrame) -> DataFrame:
    """Per title id, in one map-side-combined aggregation: the latest answer's status and
    time (ties by status preference) and whether any answer was final.

    ``rows`` has ``title_id, status, fetched_at`` and ``answered`` (a per-row
    final flag, or an already reduced one), so the same reduction merges new
    answers into a stored result.
    """
    win = F.min(F.struct(latest_first(F.col("fetched_at")).alias("t"), status_rank().alias("r"),
                         F.col("status"), F.col("fetched_at")))
    agg = rows.groupBy("title_id").agg(win.alias("w"), F.bool_or("answered").alias("answered"))
    return agg.select("title_id", F.col("w.status").alias("status"),
                      F.col("w.fetched_at").alias("fetched_at"), "answered")


def latest_status(responses: DataFrame) -> DataFrame:
    """Per title id: status and time of the latest answer, and whether any answer was final."""
    rows = with_status(responses).select("title_id", "status", "fetched_at",
                                         F.col("final").alias("answered"))
    return reduce_status(rows)


def status_summary(responses: DataFrame) -> DataFrame:
    rows = with_status(responses)
    return rows.groupBy("status").agg(F.count(F.lit(1)).alias("responses"),
                                      F.count_distinct("title_id").alias("titles"))


def pending_lookups(films: DataFrame, responses: DataFrame) -> DataFrame:
    """Film title ids with no final cached answer yet (rate-limited answers are not final)."""
    final = with_status(responses).where(F.col("final")).select("title_id")
    wanted = films.where(F.col("title_id").startswith("tt")).select("title_id").distinct()
    return wanted.join(final, "title_id", "left_anti")


def prioritize_lookups(films: DataFrame, responses: DataFrame, budget: int = 1000) -> DataFrame:
    """Spend ``budget`` requests on pending films with the richest records first.

    Richness is the length of the film's record serialised as JSON; ties go
    to the lower title id. The limit is a distributed top-k.
    """
    pending = pending_lookups(films, responses)
    sized = films.join(pending, "title_id").select(
        "title_id", "wikidata_id", F.length(F.to_json(F.struct(*films.columns))).alias("record_size"))
    best = keep_first(sized, ["title_id"], [-F.col("record_size"), F.col("wikidata_id")],
                      ["wikidata_id", "record_size"])
    top = best.orderBy(F.col("record_size").desc(), F.col("title_id")).limit(budget)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("record_size").desc(), F.col("title_id")))
        .cast("int").alias("priority"), "title_id", "wikidata_id", "record_size")


def enrich_films(films: DataFrame, responses: DataFrame) -> DataFrame:
    """Films with a successful answer, with its genres, plot and awards (latest answer wins)."""
    ok = enrichment(responses)
    latest = keep_first(ok, ["title_id"], [latest_first(F.col("fetched_at"))],
                        ["genres", "plot", "awards"])
    return films.select("title_id", "wikidata_id").join(latest, "title_id").select(
        "title_id", "wikidata_id", F.col("genres").alias("api_genres"),
        F.col("plot").alias("api_plot"), F.col("awards").alias("api_awards"))
