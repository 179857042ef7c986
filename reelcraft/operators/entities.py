"""Knowledge-graph dump -> entities -> film facts, label and genre lookups.

Each dump line is parsed once into a VARIANT (``try_parse_json``), which
makes bad lines countable (null) instead of fatal. Claims are read as a map
from property id to statements whose value stays a VARIANT, so the
polymorphic values (plain strings, ids, texts, times, amounts) are told apart
with ``schema_of_variant`` and ``try_variant_get`` inside higher-order
functions — no Python, no explode/collect round trip, and statement order is
preserved because values never leave their arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 28 film properties read from the dump: output column and property id.
FILM_PROPERTIES = [
    ("instance_of", "P31"),
    ("subclass_of", "P279"),
    ("title", "P1476"),
    ("main_subject", "P921"),
    ("genre", "P136"),
    ("country_of_origin", "P495"),
    ("publication_date", "P577"),
    ("director", "P57"),
    ("screenwriter", "P58"),
    ("cast_member", "P161"),
    ("box_office", "P2142"),
    ("cost", "P2130"),
    ("title_id", "P345"),
    ("critic_site_id", "P1258"),
    ("review_site_id", "P1712"),
    ("api_title_id", "P3302"),
    ("based_on", "P144"),
    ("original_language", "P364"),
    ("narrative_location", "P840"),
    ("director_of_photography", "P344"),
    ("film_editor", "P1040"),
    ("filming_location", "P915"),
    ("series", "P179"),
    ("voice_actor", "P725"),
    ("executive_producer", "P1431"),
    ("composer", "P86"),
    ("production_company", "P272"),
    ("distributor", "P750"),
]
MONEY_PROPERTIES = {"cost", "box_office"}
CLAIMS_TYPE = "map<string, array<struct<mainsnak: struct<datavalue: struct<value: variant>>>>>"
MONEY_TYPE = "struct<amount: decimal(38,4), unit: string>"


def parse_dump(dump: DataFrame) -> DataFrame:
    """Dump lines -> one row per entity line with its parsed VARIANT.

    Lines of length at most one (the array brackets) are dropped and one
    trailing comma is removed. ``v`` is null when the line is not valid JSON;
    ``entity_id`` is null when it is invalid or has no id. Of a key that an
    object repeats, the last value counts; Spark takes that choice from the
    session, so it is set there.
    """
    dump.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    lines = dump.where(F.length("line") > 1)
    # Read as the only element of an array, so that text after the value is an error.
    only = F.try_parse_json(F.concat(F.lit("["), F.regexp_replace(F.col("line"), r",\z", ""), F.lit("]")))
    parsed = lines.select("line_no", only.alias("only")).select("line_no", F.when(
        F.try_variant_get("only", "$[1]", "variant").isNull(), F.try_variant_get("only", "$[0]", "variant")).alias("v"))
    is_object = F.startswith(F.schema_of_variant(F.col("v")), F.lit("OBJECT"))
    return parsed.select(
        "line_no", "v",
        F.try_variant_get(F.col("v"), "$.id", "string").alias("entity_id"),
        (F.col("v").isNotNull() & F.coalesce(is_object, F.lit(False))).alias("valid"),
    )


def entities(dump: DataFrame) -> DataFrame:
    """Valid entity lines with an id."""
    return parse_dump(dump).where(F.col("valid") & F.col("entity_id").isNotNull())


def header_columns() -> list[Column]:
    v = F.col("v")
    return [
        F.try_variant_get(v, "$.labels.en.value", "string").alias("label"),
        F.try_variant_get(v, "$.sitelinks.enwiki.title", "string").alias("enwiki_title"),
    ]


def headers(ents: DataFrame) -> DataFrame:
    """English label and article title of every entity."""
    return ents.select("entity_id", *header_columns())


def _plain(val: Column) -> Column:
    return F.when(F.schema_of_variant(val) == "STRING", F.try_variant_get(val, "$", "string"))


def _text_value(val: Column) -> Column:
    return F.coalesce(
        _plain(val),
        F.try_variant_get(val, "$.id", "string"),
        F.try_variant_get(val, "$.text", "string"),
        F.try_variant_get(val, "$.time", "string"),
    )


def _money_value(val: Column) -> Column:
    amount = F.try_variant_get(val, "$.amount", "string").try_cast("decimal(38,4)")
    unit = F.substring_index(F.try_variant_get(val, "$.unit", "string"), "/", -1)
    return F.when(amount.isNotNull(), F.struct(amount.alias("amount"), unit.alias("unit")))


def _values(statements: Column, money: bool) -> tuple[Column, Column]:
    """Ordered values of one property, and how many present values had an unknown shape."""
    present = F.filter(
        F.transform(statements, lambda s: s["mainsnak"]["datavalue"]["value"]),
        lambda x: x.isNotNull() & ~F.coalesce(F.is_variant_null(x), F.lit(False)))
    shaped = F.transform(present, _money_value if money else _text_value)
    kept = F.filter(shaped, lambda x: x.isNotNull())
    arr = F.when(F.size(kept) > 0, kept)
    unknown = F.coalesce(F.size(present) - F.size(kept), F.lit(0))
    return arr, unknown


def flatten_claims(ents: DataFrame, properties: list[tuple[str, str]] | None = None) -> DataFrame:
    """Headers, one ordered value array per listed property, and ``skipped_values``.

    Statements without a datavalue are skipped; a property with no values is
    null (never an empty array). Claims given as an empty list mean no claims.
    ``skipped_values`` counts values of an unexpected shape.
    """
    props = properties or FILM_PROPERTIES
    claims = F.try_variant_get(F.col("v"), "$.claims", CLAIMS_TYPE)
    base = ents.select("entity_id", *header_columns(), claims.alias("claims"))
    cols, skipped = [], []
    for name, pid in props:
        arr, unknown = _values(F.col("claims").getItem(pid), name in MONEY_PROPERTIES)
        cols.append(arr.alias(name))
        skipped.append(unknown)
    total = skipped[0]
    for s in skipped[1:]:
        total = total + s
    return base.select("entity_id", "label", "enwiki_title", *cols, total.alias("skipped_values"))


def select_films(flat: DataFrame) -> DataFrame:
    """Entities that are films with enough data; only the first title id counts."""
    first_id = F.get(F.col("title_id"), 0)
    return flat.where(
        F.coalesce(first_id.startswith("tt"), F.lit(False))
        & F.col("genre").isNotNull() & F.col("enwiki_title").isNotNull()
        & F.col("critic_site_id").isNotNull()
    )


def _repaired_date(value: Column) -> Column:
    """'+YYYY-MM-DDT..' -> a date; zero or invalid day then month repaired to 01; else null."""
    m = r"^\+(\d{4})-(\d{2})-(\d{2})T"
    y, mo, d = (F.regexp_extract(value, m, i) for i in (1, 2, 3))
    ok = value.rlike(m) & (y.try_cast("int") >= 1)

    def as_date(mm, dd):
        return F.try_to_date(F.concat_ws("-", y, mm, dd), "yyyy-MM-dd")
    return F.when(ok, F.coalesce(as_date(mo, d), as_date(mo, F.lit("01")),
                                  as_date(F.lit("01"), F.lit("01"))))


def earliest_date(dates: Column) -> Column:
    """Earliest valid repaired date of an array of time strings (null when none)."""
    return F.array_min(F.filter(F.transform(dates, _repaired_date), lambda x: x.isNotNull()))


def made_profit(box_office: Column, cost: Column) -> Column:
    """First box-office amount above first cost, compared as decimals; null if either is missing."""
    return (F.get(box_office, 0)["amount"] - F.get(cost, 0)["amount"]) > 0


def film_facts(films: DataFrame) -> DataFrame:
    """The film table: ids, label, article title, arrays, first values, date and profit flag."""
    def first(c):
        return F.get(F.col(c), 0).alias(c)
    return films.select(
        F.col("entity_id").alias("wikidata_id"), "label",
        first("title_id"), first("critic_site_id"), first("review_site_id"), "enwiki_title",
        "genre", "main_subject", "filming_location", "director", "cast_member",
        first("series"),
        earliest_date(F.col("publication_date")).alias("publication_date"),
        first("based_on"), first("country_of_origin"), first("original_language"),
        made_profit(F.col("box_office"), F.col("cost")).alias("made_profit"),
    )


def label_map(head: DataFrame) -> DataFrame:
    return head.where(F.col("label").isNotNull()).select(
        F.col("entity_id").alias("wikidata_id"), "label")


def distinct_genre_ids(flat: DataFrame) -> DataFrame:
    """Each genre id used by any entity, with the number of entities using it."""
    ids = flat.select("entity_id", F.explode(F.array_distinct("genre")).alias("wikidata_id"))
    return ids.groupBy("wikidata_id").agg(F.count(F.lit(1)).alias("entities"))


def genre_map(flat: DataFrame, labels: DataFrame) -> DataFrame:
    """Used genre ids that have an English label.

    The join is left to Catalyst and AQE: the used-id side is small, but the
    label side grows with the whole dump and is never broadcast on a hint.
    """
    used = distinct_genre_ids(flat).select("wikidata_id")
    return used.join(labels, "wikidata_id").select("wikidata_id", F.col("label").alias("genre_label"))


def film_genre_counts(facts: DataFrame, genres: DataFrame) -> DataFrame:
    """Films per labelled genre, and how many of them made a profit."""
    pairs = facts.select("wikidata_id", "made_profit",
                         F.explode(F.array_distinct("genre")).alias("genre_id"))
    labelled = pairs.join(genres.withColumnRenamed("wikidata_id", "genre_id"), "genre_id")
    return labelled.groupBy("genre_label").agg(
        F.count_distinct("wikidata_id").alias("films"),
        F.count_distinct(F.when(F.col("made_profit"), F.col("wikidata_id"))).alias("films_with_profit"),
    )
