"""Jobs over the knowledge-graph dump: parsing, flattening, film facts and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.config import work_path
from reelcraft.operators import entities as ent
from reelcraft.sources.files import data_files, read_json_lines, write_json_lines
from reelcraft.sources.tables import read_table


def dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "entity_dump")


def parsed_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.entities(dump(spark, tables_dir))


def parse_entity_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.parse_dump(dump(spark, tables_dir)).select("line_no", "entity_id", "valid")


def entity_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.headers(parsed_entities(spark, tables_dir))


def flatten_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened claims, written as the Parquet entity table, then read back."""
    return stored_entities(dump(spark, tables_dir), work_path(spark, "entities")).drop(
        "label", "enwiki_title", "skipped_values")


def select_film_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    films = ent.select_films(ent.flatten_claims(parsed_entities(spark, tables_dir)))
    return films.select("entity_id", F.get(F.col("title_id"), 0).alias("title_id"))


def earliest_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = ent.flatten_claims(parsed_entities(spark, tables_dir))
    return flat.where(F.col("publication_date").isNotNull()).select(
        "entity_id", ent.earliest_date(F.col("publication_date")).alias("publication_date"))


def flag_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = ent.flatten_claims(parsed_entities(spark, tables_dir))
    return flat.select("entity_id", ent.made_profit(F.col("box_office"), F.col("cost")).alias("made_profit"))


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film facts of the dump (lazy; nothing is written)."""
    return ent.film_facts(ent.select_films(ent.flatten_claims(parsed_entities(spark, tables_dir))))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.label_map(entity_headers(spark, tables_dir))


def stored_entities(raw_dump: DataFrame, path: str) -> DataFrame:
    """The flattened entities of a dump, written once to ``path`` and read from there."""
    flat = ent.flatten_claims(ent.entities(raw_dump))
    flat.write.mode("errorifexists").parquet(path)
    return raw_dump.sparkSession.read.schema(flat.schema).parquet(path)


def run_entity_build(spark: SparkSession, raw_dump: DataFrame, out_dir: str) -> dict[str, str]:
    """Flatten a dump into stored tables.

    The parsed, flattened entities are written once as Parquet; film facts
    (gzip JSON lines, one file), the label map (ten files) and the genre map
    (one file) are all derived from that table, so the dump text is parsed
    exactly once. Returns the output paths and the count of skipped values.
    """
    paths = {n: f"{out_dir}/{n}" for n in ("entities", "films", "labels", "genres")}
    stored = stored_entities(raw_dump, paths["entities"])
    write_json_lines(ent.film_facts(ent.select_films(stored)), paths["films"], files=1)
    lab = ent.label_map(stored)
    write_json_lines(lab, paths["labels"], files=10)
    write_json_lines(ent.genre_map(stored, lab), paths["genres"], files=1)
    return paths


def build_film_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = run_entity_build(spark, dump(spark, tables_dir), work_path(spark, "film-build"))
    return read_json_lines(spark, paths["films"], FILM_FACTS_SCHEMA)


def build_label_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_path(spark, "labels")
    write_json_lines(labels(spark, tables_dir), path, files=10)
    return read_json_lines(spark, path, "wikidata_id string, label string")


def build_genre_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = stored_entities(dump(spark, tables_dir), work_path(spark, "entities"))
    gm = ent.genre_map(stored, ent.label_map(stored))
    path = work_path(spark, "genres")
    write_json_lines(gm, path, files=1)
    return read_json_lines(spark, path, "wikidata_id string, genre_label string")


def distinct_genre_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ent.distinct_genre_ids(ent.flatten_claims(parsed_entities(spark, tables_dir)))


def film_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films and profitable films per genre label, from one stored entity table."""
    stored = stored_entities(dump(spark, tables_dir), work_path(spark, "entities"))
    facts = ent.film_facts(ent.select_films(stored))
    return ent.film_genre_counts(facts, ent.genre_map(stored, ent.label_map(stored)))


FILM_FACTS_SCHEMA = (
    "wikidata_id string, label string, title_id string, critic_site_id string, review_site_id string, "
    "enwiki_title string, genre array<string>, main_subject array<string>, "
    "filming_location array<string>, director array<string>, cast_member array<string>, "
    "series string, publication_date date, based_on string, country_of_origin string, "
    "original_language string, made_profit boolean"
)


def row_digest(df: DataFrame) -> tuple[int, int | None]:
    """Row count and order-free sum of row hashes; equal tables agree in both."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first())


def export_film_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write films (one gzip file) and labels (ten), read them back and report counts.

    Rows are compared by count and by the sum of their hashes. A read-back that
    differs from its source table raises, so the reported counts are only
    produced for a lossless round trip.
    """
    out = work_path(spark, "film-json")
    stored = stored_entities(dump(spark, tables_dir), f"{out}/entities")
    facts = ent.film_facts(ent.select_films(stored))
    lab = ent.label_map(stored)
    write_json_lines(facts, f"{out}/films", files=1)
    write_json_lines(lab, f"{out}/labels", files=10)
    back_f = read_json_lines(spark, f"{out}/films", FILM_FACTS_SCHEMA)
    back_l = read_json_lines(spark, f"{out}/labels", "wikidata_id string, label string")
    rows = []
    for name, source, back in (("films", facts, back_f), ("labels", lab, back_l)):
        found = row_digest(back)
        if found != row_digest(source):
            raise ValueError(f"JSON round trip changed rows of {name}")
        rows.append((name, len(data_files(spark, f"{out}/{name}")), found[0]))
    return spark.createDataFrame(rows, "output string, files int, rows bigint")
