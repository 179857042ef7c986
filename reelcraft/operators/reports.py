"""Tables for analysts: genres by kind, changes between scrapes, people, labelled films, filled gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcraft.functions.text import repair_dash, strip_ws
from reelcraft.functions.titles import count_value
from reelcraft.operators.curate import keep_first, latest_first
from reelcraft.operators.genres import genre_terms

LABELLED_ARRAYS = ["genre", "main_subject", "filming_location", "director", "cast_member"]
LABELLED_VALUES = ["series", "based_on", "country_of_origin", "original_language"]


def _mean_above_zero(name: str) -> Column:
    return F.avg(F.when(F.col(name) > 0, F.col(name)))


def kind_genre_crosstab(titles: DataFrame) -> DataFrame:
    """Titles, mean votes and mean score per kind and genre term; zeros count as unknown in the means."""
    terms = titles.select("kind", "votes", "score", F.explode(F.array_distinct(genre_terms(F.col("genre")))).alias("term"))
    return terms.groupBy("kind", "term").agg(
        F.count(F.lit(1)).alias("titles"), _mean_above_zero("votes").alias("avg_votes"), _mean_above_zero("score").alias("avg_score"))


def changes_between_scrapes(raw: DataFrame) -> DataFrame:
    """Per title id, which fields differ between its earliest and its latest fetch.

    Of several values at one time the greatest counts, null being the lowest.
    """
    fields = {
        "title": strip_ws("title"), "year": strip_ws(F.replace(repair_dash("year"), F.lit("–"), F.lit("-"))),
        "genre": strip_ws("genre"), "votes": count_value(strip_ws("votes"))}
    at_time = raw.groupBy(strip_ws("title_id").alias("title_id"), "fetched_at").agg(
        *[F.max(value).alias(name) for name, value in fields.items()])
    record = F.struct("fetched_at", *fields)
    ends = at_time.groupBy("title_id").agg(F.min(record).alias("first"), F.max(record).alias("last"))
    changed = [(~F.col(f"first.{name}").eqNullSafe(F.col(f"last.{name}"))).alias(f"{name}_changed") for name in fields]
    return ends.select("title_id", F.col("first.fetched_at").alias("first_at"), F.col("last.fetched_at").alias("last_at"), *changed)


def person_credit_stats(titles: DataFrame) -> DataFrame:
    """Titles, active years, votes and mean score of every credited name, apart by role."""
    names = lambda column: F.array_except(F.transform(F.split(column, ","), strip_ws), F.array(F.lit(""), F.lit("NA")))
    credits = F.explode(F.map_from_arrays(
        F.array(F.lit("director"), F.lit("star")), F.array(names("director"), names("stars")))).alias("role", "people")
    return (
        titles.select("year", "votes", "score", credits).withColumn("person", F.explode("people"))
        .groupBy("role", "person").agg(
            F.count(F.lit(1)).alias("titles"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
            F.sum("votes").alias("votes"), _mean_above_zero("score").alias("avg_score")))


def label_films(films: DataFrame, labels: DataFrame) -> DataFrame:
    """``films`` with the English labels of the entities they name; ids without a label stay.

    Each film takes along just the labels of its own ids, so the label table is joined once and never broadcast.
    """
    ids = F.array_distinct(F.concat(
        *[F.coalesce(F.col(name), F.array().cast("array<string>")) for name in LABELLED_ARRAYS],
        F.array(*LABELLED_VALUES)))
    one_label = labels.groupBy(F.col("wikidata_id").alias("id")).agg(F.min("label").alias("name"))
    known = films.select("wikidata_id", F.explode(ids).alias("id")).join(one_label, "id").groupBy("wikidata_id").agg(
        F.map_from_entries(F.collect_list(F.struct("id", "name"))).alias("names"))
    name_of = lambda value: F.coalesce(F.try_element_at("names", value), value)
    return films.join(known, "wikidata_id", "left").withColumns({
        **{name: F.transform(name, name_of) for name in LABELLED_ARRAYS},
        **{name: name_of(F.col(name)) for name in LABELLED_VALUES}}).select(*films.columns)


def fill_title_gaps(titles: DataFrame, answers: DataFrame, details: DataFrame) -> DataFrame:
    """``titles`` with unknown texts filled from the latest source row that knows them.

    Genre and plot come from API ``answers``, country and language from ``details`` pages;
    ``filled`` names what was taken.
    """
    unknown = lambda text: F.coalesce(strip_ws(text), F.lit("")).isin("", "NA", "N/A")
    sources = {
        "genre": (answers, F.array_join("genres", ", "), []), "description": (answers, F.col("plot"), []),
        "country": (details, F.col("country"), [-F.col("page_id")]), "language": (details, F.col("language"), [-F.col("page_id")])}
    found, filled = titles.select("kind", "title", "title_id", *sources), []
    for name, (rows, value, ties) in sources.items():
        known = rows.withColumn("found", strip_ws(value)).where(~unknown(F.col("found")))
        latest = keep_first(known, ["title_id"], [latest_first(F.col("fetched_at")), *ties, F.col("found")], ["found"])
        found = found.join(latest.withColumnRenamed("found", f"{name}_found"), "title_id", "left")
        filled.append(F.when(unknown(F.col(name)) & F.col(f"{name}_found").isNotNull(), F.lit(name)))
    texts = [F.when(unknown(F.col(name)), F.coalesce(f"{name}_found", F.lit("NA"))).otherwise(F.col(name)).alias(name)
             for name in sources]
    return found.select("kind", "title", "title_id", *texts, F.array_compact(F.array(*filled)).alias("filled"))
