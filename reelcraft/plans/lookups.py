"""Jobs over cached metadata-API answers: status, enrichment and lookup planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcraft.config import work_path
from reelcraft.operators import api
from reelcraft.plans.entities import films
from reelcraft.sources.files import read_json_lines, write_json_lines
from reelcraft.sources.tables import read_table


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def classify_api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.classify_responses(responses(spark, tables_dir))


def extract_api_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.enrichment(responses(spark, tables_dir))


def latest_lookup_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.latest_status(responses(spark, tables_dir))


def lookup_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.status_summary(responses(spark, tables_dir))


def pending_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.pending_lookups(films(spark, tables_dir), responses(spark, tables_dir))


def prioritize_lookups(spark: SparkSession, tables_dir: str, budget: int = 1000) -> DataFrame:
    return api.prioritize_lookups(films(spark, tables_dir), responses(spark, tables_dir), budget)


def enrich_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched films, written as gzip JSON lines and read back."""
    out = work_path(spark, "enriched-films")
    df = api.enrich_films(films(spark, tables_dir), responses(spark, tables_dir))
    write_json_lines(df, out)
    return read_json_lines(spark, out, "title_id string, wikidata_id string, api_genres array<string>, "
                                       "api_plot string, api_awards string")
