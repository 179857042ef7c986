"""Jobs that build tables for analysts from the curated titles and their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.config import stored, work_path
from reelcraft.operators import api, curate, entities, pages, reports
from reelcraft.plans.catalog import raw_titles, titles
from reelcraft.plans.entities import dump, stored_entities
from reelcraft.plans.lookups import responses
from reelcraft.plans.pages import web_pages
from reelcraft.schemas import TABLE_SCHEMAS
from reelcraft.sources.files import read_csv, write_csv
from reelcraft.sources.tables import read_table


def kind_genre_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kind_genre_crosstab(titles(spark, tables_dir, "kind", "title", "genre", "votes", "score"))


def title_changes_between_scrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.changes_between_scrapes(raw_titles(spark, tables_dir))


def person_credit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.person_credit_stats(
        titles(spark, tables_dir, "kind", "title", "year", "votes", "score", "director", "stars"))


def label_film_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film facts with labels instead of entity ids, from one parse of the dump."""
    known = stored_entities(dump(spark, tables_dir), work_path(spark, "entities"))
    return reports.label_films(entities.film_facts(entities.select_films(known)), entities.label_map(known))


def fill_title_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    wanted = titles(spark, tables_dir, "kind", "title", "title_id", "genre", "description", "country", "language")
    return reports.fill_title_gaps(
        wanted, api.enrichment(responses(spark, tables_dir)), pages.detail_attributes(web_pages(spark, tables_dir)))


def merge_legacy_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current titles and those that only the older scrape's CSV files have, as one stored table."""
    path, schema = work_path(spark, "legacy-csv"), TABLE_SCHEMAS["legacy_titles"]
    write_csv(read_table(spark, tables_dir, "legacy_titles").select(*schema.names), path, header=True)
    legacy = curate.curate_legacy_titles(read_csv(spark, path, schema, header=True))
    values = ["year", "end_year", "genre", "runtime_mins", "score", "meta_score", "votes", "description"]
    current = stored(titles(spark, tables_dir, "kind", "title", "title_id", *values), "current-titles")
    parts = [
        current.withColumns({"source": F.lit("current"), "legacy_id": F.lit(None).cast("long")}),
        legacy.join(current.select("kind", "title"), ["kind", "title"], "left_anti").withColumns(
            {"source": F.lit("legacy"), "title_id": F.lit(None).cast("string")})]
    return stored(parts[0].unionByName(parts[1]).select("kind", "title", "source", "title_id", "legacy_id", *values), "merged-titles")
