"""Curation of scraped title records into the typed, deduplicated titles table.

The whole curation is one declarative plan: a projection that cleans and
classifies every raw row, a filter that splits off rejects, and one
aggregation on ``(kind, title)`` that keeps the winning record per title.
The aggregation takes the minimum of a struct whose leading fields are the
tie-break keys, so Spark combines rows map-side before the shuffle and a
title repeated millions of times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcraft.functions.text import WS_CLASS, null_to_na, repair_dash, strip_ws
from reelcraft.functions.titles import (
    count_value, end_year, kind_of, release_year, runtime_minutes,
)
from reelcraft.schemas import KIND_LAYOUTS, TITLE_COLUMNS

RAW_TEXT_COLUMNS = [
    "title_id", "title", "year", "genre", "runtime", "country", "language",
    "votes", "director", "stars", "description", "image",
]
PLACEHOLDER_PLOT = "Add a Plot"


def strip_text_columns(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip outer Unicode white space from text columns; repair the year label's dash."""
    cols = [c for c in (columns or RAW_TEXT_COLUMNS) if c in raw.columns]
    out = {c: strip_ws(F.col(c)) for c in cols}
    if "year" in out:
        out["year"] = strip_ws(repair_dash(F.col("year")))
    return raw.withColumns(out)


def reject_reason(title: Column, kind: Column, year: Column) -> Column:
    """Why curation refuses a cleaned row, or null when it is accepted."""
    return (
        F.when(title.isNull() | (title == ""), "no_title")
        .when(kind.isNull(), "unknown_kind")
        .when(year.isNull(), "no_year")
    )


def mask_placeholder(description: Column) -> Column:
    """'NA' for a missing plot or the site's 'Add a Plot' placeholder."""
    return F.when(description.isNull() | description.contains(PLACEHOLDER_PLOT), F.lit("NA")) \
        .otherwise(description)


def classify_and_type(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Clean, classify and type every raw row, keeping it whether accepted or not.

    Adds ``year_label`` (the cleaned label), ``kind`` and ``reason`` and
    replaces the raw text fields by their typed, sentinel-filled values.
    Extra input columns (``fetched_at``, ``batch``, ids) pass through. With
    ``keep_raw`` the stripped raw score, votes and runtime are kept as
    ``raw_score``, ``raw_votes`` and ``raw_runtime`` for validation.
    """
    clean = strip_text_columns(raw)
    if keep_raw:
        clean = clean.withColumns({"raw_score": F.col("score"), "raw_votes": F.col("votes"),
                                   "raw_runtime": F.col("runtime")})
    label = F.col("year")
    kind = kind_of(label)
    year = release_year(label)
    typed = clean.select(
        "*",
        label.alias("year_label"),
        kind.alias("kind"),
        year.alias("year_int"),
        end_year(label, kind).alias("end_year"),
        runtime_minutes(F.col("runtime")).alias("runtime_mins"),
        count_value(F.col("votes")).alias("votes_int"),
        F.coalesce(F.col("meta_score"), F.lit(0)).alias("meta_score_int"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("score_filled"),
    )
    return (
        typed.withColumn("reason", reject_reason(F.col("title"), F.col("kind"), F.col("year_int")))
        .drop("year", "votes", "meta_score", "score", "runtime")
        .withColumnsRenamed({
            "year_int": "year", "votes_int": "votes",
            "meta_score_int": "meta_score", "score_filled": "score",
        })
        .withColumns({
            "genre": null_to_na(F.col("genre")),
            "country": null_to_na(F.col("country")),
            "language": null_to_na(F.col("language")),
            "director": null_to_na(F.col("director")),
            "stars": null_to_na(F.col("stars")),
            "image": null_to_na(F.col("image")),
            "description": mask_placeholder(F.col("description")),
        })
    )


def keep_first(rows: DataFrame, keys: list[str], order: list[Column], payload: list[str],
               count_as: str | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` values are smallest.

    Implemented as ``min(struct(order..., payload...))`` so Spark can combine
    partial results map-side; hot keys shrink to one row per input partition
    before the shuffle.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in payload])
    aggs = [F.min(packed).alias("_win")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = rows.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_win.{c}").alias(c) for c in payload]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def latest_first(ts: Column) -> Column:
    """Sort key that puts the latest timestamp first in ascending order."""
    return -F.unix_micros(ts)


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Rows of ``classify_and_type`` that curation accepts."""
    return classify_and_type(raw).where(F.col("reason").isNull())


def dedup_accepted(accepted: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Accepted rows -> one row per (kind, title), with ``columns`` or the whole record.

    The winner of a (kind, title) group has the lowest title id, then the
    latest ``fetched_at``; remaining ties are broken by the values of the
    columns asked for, so the result never depends on partitioning. Columns
    not asked for are neither read nor shuffled.
    """
    wanted = [c for c in TITLE_COLUMNS if columns is None or c in columns]
    payload = [c for c in wanted if c not in ("kind", "title", "title_id")]
    order = [F.col("title_id"), latest_first(F.col("fetched_at"))]
    return keep_first(accepted, ["kind", "title"], order, ["title_id", *payload]).select(*wanted)


def curate_titles(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw scraped records -> the clean titles table, one row per (kind, title)."""
    return dedup_accepted(accepted_rows(raw), columns)


def title_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows curation refuses, with the first reason that applies."""
    return (
        classify_and_type(raw).where(F.col("reason").isNotNull())
        .select("title_id", "year_label", "reason")
    )


def dedup_summary(raw: DataFrame) -> DataFrame:
    """Per (kind, title): the winning title id, its latest fetch and the group's row count."""
    order = [F.col("title_id"), latest_first(F.col("fetched_at"))]
    return keep_first(accepted_rows(raw), ["kind", "title"], order,
                      ["title_id", "fetched_at"], count_as="copies")


def quality_report(raw: DataFrame) -> DataFrame:
    """Per kind: raw rows, rows kept, rejected and dropped as duplicates.

    A single aggregation per kind: accepted rows count toward their kind,
    rejected rows toward the pseudo-kind 'rejected'; ``kept`` is the number
    of distinct titles, found by a second, map-side-combined aggregation.
    """
    rows = classify_and_type(raw).select(
        F.when(F.col("reason").isNull(), F.col("kind")).otherwise(F.lit("rejected")).alias("kind"),
        F.col("title"), F.col("reason"),
    )
    per_title = rows.groupBy("kind", "title").agg(F.count(F.lit(1)).alias("n"))
    report = per_title.groupBy("kind").agg(
        F.sum("n").alias("input_rows"),
        F.count(F.lit(1)).alias("titles"),
    )
    rejected = F.col("kind") == "rejected"
    return report.select(
        "kind",
        F.col("input_rows").cast("bigint").alias("input_rows"),
        F.when(rejected, F.lit(0)).otherwise(F.col("titles")).cast("bigint").alias("kept"),
        F.when(rejected, F.col("input_rows")).otherwise(F.lit(0)).cast("bigint").alias("rejected"),
        F.when(rejected, F.lit(0)).otherwise(F.col("input_rows") - F.col("titles"))
        .cast("bigint").alias("duplicates"),
    )


def project_kind(titles: DataFrame, kind: str) -> DataFrame:
    """One kind's rows in that kind's storage layout."""
    layout = KIND_LAYOUTS[kind]
    renames = {"start_year": F.col("year")}
    cols = [(renames.get(f.name, F.col(f.name))).cast(f.dataType).alias(f.name) for f in layout.fields]
    return titles.where(F.col("kind") == kind).select(*cols)


def conform_legacy_titles(legacy: DataFrame) -> DataFrame:
    """Map the older scrape layout onto the current raw layout, unchanged otherwise."""
    return legacy.select(
        F.col("legacy_id").alias("source_id"),
        F.lit(None).cast("string").alias("title_id"),
        F.col("movie").alias("title"),
        "year", "genre", "runtime",
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("language"),
        "score",
        F.col("meta_score").cast("int").alias("meta_score"),
        F.col("votes").cast("string").alias("votes"),
        "director", "stars", "description", "image",
    )


def curate_legacy_titles(legacy: DataFrame) -> DataFrame:
    """Legacy rows curated with the current rules; lowest legacy id wins per (kind, title)."""
    rows = accepted_rows(conform_legacy_titles(legacy))
    payload = ["source_id", "year", "end_year", "genre", "runtime_mins", "score",
               "meta_score", "votes", "description"]
    won = keep_first(rows, ["kind", "title"], [F.col("source_id")], payload)
    return won.select(
        F.col("source_id").alias("legacy_id"), "kind", "title", "year", "end_year", "genre",
        "runtime_mins", "score", "meta_score", "votes", "description",
    )


def same_title(title: Column) -> Column:
    """Equal for titles that differ only in case and in runs of white space."""
    return F.lower(F.regexp_replace(title, f"[{WS_CLASS}]+", " "))


def match_legacy_titles(legacy: DataFrame, raw: DataFrame) -> DataFrame:
    """The current title id of each accepted legacy row, where just one fits.

    Candidates have the same kind, year and title. Their number tells a title
    without any from one that could be several; a wrong id is worse than none.
    """
    key = ["kind", "year", "same_title"]
    keyed = lambda rows: accepted_rows(rows).withColumn("same_title", same_title(F.col("title")))
    ids = keyed(raw).where(F.col("title_id").isNotNull()).select(*key, "title_id").distinct().groupBy(*key).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("title_id").alias("title_id"))
    rows = keyed(conform_legacy_titles(legacy)).select(F.col("source_id").alias("legacy_id"), "title", *key)
    return rows.join(ids, key, "left").select(
        "legacy_id", "kind", "title", "year", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("title_id")).alias("title_id"))


VALIDATION_CHECKS = ["bad_id", "bad_score", "bad_votes", "bad_runtime", "bad_year"]
ID_PATTERN = r"^tt\d{7,}$"
RUNTIME_PATTERN = r"^[0-9][0-9,]* min$"


def validation_flags(typed: DataFrame) -> DataFrame:
    """One boolean per field check, over rows typed with ``keep_raw=True``."""
    no = F.lit(False)
    votes = F.replace(F.col("raw_votes"), F.lit(","), F.lit(""))
    runtime = F.col("raw_runtime")
    return typed.select(
        (~F.coalesce(F.col("title_id").rlike(ID_PATTERN), no)).alias("bad_id"),
        F.coalesce((F.col("raw_score") < 0) | (F.col("raw_score") > 10), no).alias("bad_score"),
        F.coalesce(~votes.rlike(r"^[0-9]+$"), no).alias("bad_votes"),
        F.coalesce((runtime != "NA") & ~runtime.rlike(RUNTIME_PATTERN), no).alias("bad_runtime"),
        F.col("reason").isNotNull().alias("bad_year"),
    )


def validation_report_from_typed(typed: DataFrame) -> DataFrame:
    """Rows failing each check, and all rows, as one row per check."""
    flags = validation_flags(typed)
    sums = flags.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count(F.when(F.col(c), F.lit(1))).alias(c) for c in VALIDATION_CHECKS])
    stack = ", ".join(f"'{c}', {c}" for c in VALIDATION_CHECKS)
    return sums.selectExpr(f"stack({len(VALIDATION_CHECKS)}, {stack}) as (check, failed)", "rows")


def validation_report(raw: DataFrame) -> DataFrame:
    """The ingest validation report of a raw batch."""
    return validation_report_from_typed(classify_and_type(raw, keep_raw=True))


CASE_COLUMNS = ["kind", "title_id", "title", "year", "runtime_mins", "meta_score", "votes", "score"]


def complete_cases(titles: DataFrame) -> DataFrame:
    """Movies whose score, runtime, critic score and votes are all known and non-zero."""
    measures = ["score", "runtime_mins", "meta_score", "votes"]
    cond = F.col("kind") == "movie"
    for c in measures:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != 0)
    return titles.where(cond).select(*CASE_COLUMNS[1:])


def vote_history(raw: DataFrame) -> DataFrame:
    """Per title id: fetch count, first and latest fetch, and the votes at each.

    ``min``/``max`` of (time, votes) structs find the first and last fetch in
    one map-side-combined aggregation; at one time the highest votes win.
    """
    rows = accepted_rows(raw).select("title_id", "fetched_at", "votes")
    agg = rows.groupBy("title_id").agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.min(F.struct(F.col("fetched_at"), (-F.col("votes")).alias("nv"))).alias("first"),
        F.max(F.struct("fetched_at", "votes")).alias("last"),
    )
    first_votes = (-F.col("first.nv")).cast("int")
    return agg.select(
        "title_id", "fetches",
        F.col("first.fetched_at").alias("first_at"), F.col("last.fetched_at").alias("last_at"),
        first_votes.alias("first_votes"), F.col("last.votes").alias("last_votes"),
        (F.col("last.votes") - first_votes).alias("change"),
    )
