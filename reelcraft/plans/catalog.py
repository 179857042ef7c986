"""Jobs over the scraped title records: cleaning steps, curation, quality and trends.

Each public function takes ``(spark, tables_dir)`` — a folder holding the
input tables as Parquet — and returns a lazy DataFrame. Jobs whose purpose is
to produce stored tables (curation, the hold-out batch) write them under the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.config import work_path
from reelcraft.functions.text import null_to_na, strip_ws
from reelcraft.functions.titles import count_value, end_year, kind_of, release_year, runtime_minutes
from reelcraft.operators import curate, genres, trends
from reelcraft.schemas import TABLE_SCHEMAS
from reelcraft.sources.tables import read_table


def raw_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_titles")


def titles(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The curated titles of ``raw_titles`` (lazy; nothing is written).

    Jobs name the ``columns`` they use, so that plots and images stay unread
    where nobody looks at them; without names the table is whole.
    """
    return curate.curate_titles(raw_titles(spark, tables_dir), list(columns) or None)


# ---------------------------------------------------------------- cleaning steps

def strip_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["title_id", "title", "year", "genre", "runtime", "description"]
    return curate.strip_text_columns(raw_titles(spark, tables_dir).select(*cols), cols)


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = curate.strip_text_columns(raw_titles(spark, tables_dir), ["title_id", "year"])
    return raw.select("title_id", F.col("year").alias("year_label"),
                      F.coalesce(kind_of(F.col("year")), F.lit("unknown")).alias("kind"))


def classify_title_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labelled(spark, tables_dir)


def normalize_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _labelled(spark, tables_dir)
    return df.select("title_id", "year_label", "kind",
                     release_year(F.col("year_label")).alias("year"),
                     end_year(F.col("year_label"), F.col("kind")).alias("end_year"))


def normalize_runtimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_titles(spark, tables_dir)
    runtime = strip_ws(F.col("runtime"))
    return raw.select(strip_ws(F.col("title_id")).alias("title_id"), runtime.alias("runtime"),
                      runtime_minutes(runtime).alias("runtime_mins"))


def normalize_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_titles(spark, tables_dir)
    return raw.select(
        strip_ws(F.col("title_id")).alias("title_id"),
        count_value(strip_ws(F.col("votes"))).alias("votes_int"),
        F.coalesce(F.col("meta_score"), F.lit(0)).alias("meta_score_int"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("score_filled"),
    )


def fill_missing_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_titles(spark, tables_dir)
    return raw.select(strip_ws(F.col("title_id")).alias("title_id"),
                      *[null_to_na(F.col(c)).alias(c)
                        for c in ["country", "language", "genre", "director", "stars"]])


def mask_plot_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_titles(spark, tables_dir)
    return raw.select(strip_ws(F.col("title_id")).alias("title_id"),
                      curate.mask_placeholder(strip_ws(F.col("description"))).alias("description_out"))


# ---------------------------------------------------------------- curation

def run_curation(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Curate one raw input into stored tables with a single scan of the raw rows.

    The raw rows are cleaned, classified and typed once and staged as Parquet
    partitioned by outcome (a kind, or ``rejected``). The titles table is the
    deduplicated non-rejected stage, written partitioned by kind; the
    quarantine is the rejected partition with its reasons; the validation
    report sits beside them. Every later step reads the stage, never the raw
    input, and the stage doubles as a lineage cut.
    """
    spark = raw.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("stage", "titles", "quarantine", "validation")}
    typed = curate.classify_and_type(raw, keep_raw=True).withColumn(
        "outcome", F.coalesce(F.when(F.col("reason").isNull(), F.col("kind")), F.lit("rejected")))
    typed.write.mode("errorifexists").partitionBy("outcome").parquet(paths["stage"])
    stage = spark.read.schema(typed.schema).parquet(paths["stage"])
    accepted = stage.where(F.col("outcome") != "rejected")
    curate.dedup_accepted(accepted).write.mode("errorifexists").partitionBy("kind").parquet(paths["titles"])
    (stage.where(F.col("outcome") == "rejected")
     .select("title_id", "title", "year_label", "reason", "fetched_at", "batch")
     .write.mode("errorifexists").parquet(paths["quarantine"]))
    curate.validation_report_from_typed(stage).coalesce(1).write.mode("errorifexists").parquet(paths["validation"])
    return paths


def stored_titles(spark: SparkSession, path: str) -> DataFrame:
    """A titles table written by ``run_curation``; one without any title is empty."""
    schema = curate.curate_titles(spark.createDataFrame([], TABLE_SCHEMAS["raw_titles"])).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def curate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate ``raw_titles`` into stored tables and return the titles table."""
    return stored_titles(spark, run_curation(raw_titles(spark, tables_dir), work_path(spark, "curation"))["titles"])


def curate_holdout_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the hold-out batch on its own and store its movie rows."""
    holdout = read_table(spark, tables_dir, "holdout_titles")
    movies = curate.curate_titles(holdout).where(F.col("kind") == "movie").drop("kind", "end_year")
    path = work_path(spark, "holdout-movies")
    movies.write.mode("errorifexists").parquet(path)
    return spark.read.schema(movies.schema).parquet(path)


def title_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.title_rejects(raw_titles(spark, tables_dir))


def title_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.quality_report(raw_titles(spark, tables_dir))


def dedup_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.dedup_summary(raw_titles(spark, tables_dir)).select(
        "kind", "title", "title_id", "fetched_at", "copies")


def conform_legacy_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.conform_legacy_titles(read_table(spark, tables_dir, "legacy_titles"))


def curate_legacy_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.curate_legacy_titles(read_table(spark, tables_dir, "legacy_titles"))


def match_legacy_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.match_legacy_titles(read_table(spark, tables_dir, "legacy_titles"), raw_titles(spark, tables_dir))


def validate_raw_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.validation_report(raw_titles(spark, tables_dir))


def filter_genre_term(spark: SparkSession, tables_dir: str, term: str = "drama") -> DataFrame:
    return genres.filter_genre(titles(spark, tables_dir, "kind", "title_id", "title", "genre"), term).select("title_id", "kind", "title", "genre")


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.complete_cases(titles(spark, tables_dir, *curate.CASE_COLUMNS))


def title_vote_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.vote_history(raw_titles(spark, tables_dir))


# ---------------------------------------------------------------- genre words and trends

def genre_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_tokens(titles(spark, tables_dir, "kind", "title_id", "genre"))


def remove_genre_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.remove_genre_stop_words(titles(spark, tables_dir, "kind", "title_id", "genre"))


def split_punctuation_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.split_punctuation_terms(titles(spark, tables_dir, "kind", "title_id", "genre"))


def genre_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.term_frequencies(titles(spark, tables_dir, "kind", "genre"))


def lemmatize_terms(spark: SparkSession, tables_dir: str, lemmas: DataFrame | None = None) -> DataFrame:
    """Genre term counts after mapping words to lemmas.

    Without a lemma table, the table is derived from the data itself: every
    counted term ending in 's' maps to the same word without it.
    """
    t = titles(spark, tables_dir, "kind", "genre")
    if lemmas is None:
        freq = genres.term_frequencies(t)
        lemmas = (freq.where(F.col("term").endswith("s")).select("term").distinct()
                  .select(F.col("term").alias("word"),
                          F.expr("substring(term, 1, length(term) - 1)").alias("lemma")))
    return genres.term_frequencies(t, lemmas)


def top_genre_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.top_terms(genres.term_frequencies(titles(spark, tables_dir, "kind", "genre")), 3)


def genre_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.term_weights(genres.term_frequencies(titles(spark, tables_dir, "kind", "genre")), 100)


def yearly_average_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.yearly_average_votes(titles(spark, tables_dir, "kind", "year", "votes"))


def genre_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.genre_trends(titles(spark, tables_dir, "kind", "genre", "year", "votes"), 3, cumulative=True)


def genre_trends_separate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.genre_trends(titles(spark, tables_dir, "kind", "genre", "year", "votes"), 3, cumulative=False)


def top_voted_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.top_voted_titles(titles(spark, tables_dir, "kind", "title_id", "title", "year", "votes", "score"), "movie", 10)


def rank_titles_by_year_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rank_titles_by_year_score(titles(spark, tables_dir, "kind", "title_id", "title", "year", "score"))


def cap_model_input(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    return trends.cap_model_input(titles(spark, tables_dir, "kind", "title_id", "title", "year", "score", "description"), n)


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct title ids per kind (unknown included), by HyperLogLog++."""
    df = _labelled(spark, tables_dir)
    return df.groupBy("kind").agg(
        F.approx_count_distinct("title_id", rsd=0.01).cast("bigint").alias("distinct_ids"))


def approx_vote_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile votes per kind from a mergeable quantile sketch."""
    voted = titles(spark, tables_dir, "kind", "votes").where(F.col("votes") > 0)
    return voted.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("votes", 0.5, 10000).cast("int").alias("p50"),
        F.percentile_approx("votes", 0.9, 10000).cast("int").alias("p90"),
    )
