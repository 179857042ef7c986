"""Dump parsing, claim flattening, dates, profit and API answer status on invented lines."""

import datetime as dt
import decimal

from reelcraft.operators import api, entities
from reelcraft.schemas import API_RESPONSES, ENTITY_DUMP

T0 = dt.datetime(2020, 1, 1)


def stmt(value):
    return '{"mainsnak":{"datavalue":{"value":%s}}}' % value


FILM = ('{"id":"Q1","labels":{"en":{"value":"Film \\u00e9"}},"sitelinks":{"enwiki":{"title":"Film"}},'
        '"claims":{"P345":[%s,%s],"P1258":[%s],"P136":[%s,{"mainsnak":{}},%s,%s],'
        '"P577":[%s,%s,%s,%s],"P2142":[%s],"P2130":[%s],"P18":[%s]}},') % (
    stmt('"tt0000001"'), stmt('"tt0000002"'), stmt('"m/film"'),
    stmt('{"id":"Q9"}'), stmt('{"id":"Q8"}'), stmt('{"foo":1}'),
    stmt('{"time":"+2000-05-00T00:00:00Z"}'), stmt('{"time":"+1999-00-15T00:00:00Z"}'),
    stmt('{"time":"+2001-02-30T00:00:00Z"}'), stmt('{"time":"-0500-01-01T00:00:00Z"}'),
    stmt('{"amount":"+16777217","unit":"https://kg.example/entity/Q4"}'),
    stmt('{"amount":"+16777216","unit":"1"}'), stmt('"poster.jpg"'))
LINES = [
    "[",
    FILM,
    '{"id":"Q2","labels":{},"claims":[],"sitelinks":{}},',
    '{"id":"Q3","claims":{"P345":[%s,%s]},"sitelinks":{"enwiki":{"title":"x"}}},' % (
        stmt('"nm0000001"'), stmt('"tt0000003"')),
    '{"id":"Q9","labels":{"en":{"value":"drama film"}}},',
    '{"id":"Q7","labels":{"en":{"value":"unused genre"}}},',
    '{"id":"Q4", "claims":{',
    '{"id":"Q5"}',
    "]",
]


def dump(spark):
    return spark.createDataFrame(list(enumerate(LINES, 1)), ENTITY_DUMP)


def test_parse_counts_bad_lines(spark):
    got = {r["line_no"]: (r["entity_id"], r["valid"]) for r in
           entities.parse_dump(dump(spark)).select("line_no", "entity_id", "valid").collect()}
    assert len(got) == len(LINES) - 2
    assert got[7] == (None, False) and got[8] == ("Q5", True)


def test_flatten_claims_values_in_order(spark):
    flat = {r["entity_id"]: r for r in entities.flatten_claims(entities.entities(dump(spark))).collect()}
    f = flat["Q1"]
    assert f["title_id"] == ["tt0000001", "tt0000002"]
    assert f["genre"] == ["Q9", "Q8"] and f["skipped_values"] == 1
    assert f["box_office"][0]["amount"] == decimal.Decimal("16777217") and f["box_office"][0]["unit"] == "Q4"
    assert list(f.asDict())[3:-1] == [name for name, _ in entities.FILM_PROPERTIES] and len(entities.FILM_PROPERTIES) == 28
    assert flat["Q2"]["genre"] is None and flat["Q5"]["title_id"] is None
    heads = {r["entity_id"]: r for r in entities.headers(entities.entities(dump(spark))).collect()}
    assert heads["Q1"]["label"] == "Film é" and heads["Q2"]["label"] is None


def test_dump_lines_hold_one_json_value(spark):
    lines = ['{"id":"Q0","id":"Q1"},', '{"id":"Q2"} x', '{"id":"Q3"},{"id":"Q4"}', "[1]", "{", "{{"]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    found = {r["line_no"]: (r["entity_id"], r["valid"]) for r in entities.parse_dump(rows).collect()}
    assert found == {0: ("Q1", True), 1: (None, False), 2: (None, False), 3: (None, False), 5: (None, False)}


def test_dates_profit_and_film_selection(spark):
    ents = entities.entities(dump(spark))
    flat = entities.flatten_claims(ents)
    facts = entities.film_facts(entities.select_films(flat)).collect()
    assert [r["wikidata_id"] for r in facts] == ["Q1"]
    assert facts[0]["publication_date"] == dt.date(1999, 1, 1)
    assert facts[0]["made_profit"] is True and facts[0]["title_id"] == "tt0000001"
    from pyspark.sql import functions as F
    dates = flat.where("entity_id = 'Q1'").select(
        F.transform("publication_date", entities._repaired_date).alias("d")).collect()[0]["d"]
    assert dates == [dt.date(2000, 5, 1), dt.date(1999, 1, 1), dt.date(2001, 2, 1), None]
    gm = {r["wikidata_id"]: r["genre_label"] for r in
          entities.genre_map(flat, entities.label_map(flat)).collect()}
    assert gm == {"Q9": "drama film"}


def test_api_status_and_enrichment(spark):
    rows = [("tt1", T0, '{"Response": "True", "Genre": "Drama, Comedy", "Plot": "Caf\\u00e9", "Awards": "N/A"}'),
            ("tt2", T0, '{"Response": "False", "Error": "Error getting data."}'),
            ("tt3", T0, '{"Response": "False", "Error": "Request limit reached!"}'),
            ("tt4", T0, '{"Response": "False", "Error": "Something else"}'),
            ("tt5", T0, '{"Response": "True", "Genre": '),
            ("tt6", T0, '{"Response": "True", "Plot": "Café"}')]
    df = spark.createDataFrame(rows, API_RESPONSES)
    st = {r["title_id"]: (r["status"], r["final"]) for r in api.classify_responses(df).collect()}
    assert st == {"tt1": ("ok", True), "tt2": ("not_found", True), "tt3": ("rate_limited", False),
                  "tt4": ("error", False), "tt5": ("error", False), "tt6": ("ok", True)}
    en = {r["title_id"]: (r["genres"], r["plot"], r["awards"]) for r in api.enrichment(df).collect()}
    assert en == {"tt1": (["Drama", "Comedy"], "Café", "N/A"), "tt6": (None, "Café", None)}
    films = spark.createDataFrame([("tt1", "Q1"), ("tt3", "Q3"), ("tt2", "Q2"), ("nm1", "Q4")],
                                  "title_id string, wikidata_id string")
    assert sorted(r[0] for r in api.pending_lookups(films, df).collect()) == ["tt3"]
