"""Jobs that bring several sources together, on small invented rows."""

import datetime as dt

import pytest

from reelcraft.plans import catalog, profiles
from reelcraft.sources.tables import read_stored
from tests.tables import write_tables


def day(n):
    return dt.datetime(2020, 1, n)


def film(title_id, title, fetched=1, year="(2001)", **more):
    return {"title_id": title_id, "title": title, "year": year, "fetched_at": day(fetched), "batch": f"b{fetched}", **more}


def test_legacy_titles_take_an_id_only_when_one_fits(spark, tmp_path):
    raw = [film(" tt1 ", "The  Film"), film("tt1", "the film", 2), film("tt2", "Twice"), film("tt3", "TWICE "),
           film("tt4", "Series", year="(2001– )"), film("tt5", "Later", year="(2002)"), film("tt6", "No Year", year=None)]
    legacy = [("THE FILM", "(2001)"), ("Twice", "(2001)"), ("Series", "(2001)"), ("Series", "(2001–2004)"),
              ("Later", "(2001)"), ("Thé Film", "(2001)"), (None, "(2001)"), ("The Film", "(2001)")]
    folder = write_tables(spark, tmp_path, raw_titles=raw, legacy_titles=[
        {"legacy_id": i, "movie": title, "year": year} for i, (title, year) in enumerate(legacy)])
    found = {r.legacy_id: (r.candidates, r.title_id) for r in catalog.match_legacy_titles(spark, folder).collect()}
    assert found == {0: (1, "tt1"), 1: (2, None), 2: (0, None), 3: (1, "tt4"), 4: (0, None), 5: (0, None), 7: (1, "tt1")}


def test_profiles_keep_every_title_once(spark, tmp_path):
    raw = [film("tt0007", "A"), film("tt0007", "B"), film("tt8", "C"), film("tt0008", "D")]
    critics = [("tt0007", "x", 4.0, 1), ("tt0007", "x", 8.0, 2), ("tt0007", "x", 6.0, 2), ("tt0007", "y", 5.0, 1),
               ("tt0007", "z", None, 1), (None, "x", 1.0, 3)]
    votes = [(1, 7, 2.0, 1), (1, 7, 4.0, 2), (2, 7, 5.0, 1), (1, 8, 1.0, 1)]
    claims = '"claims":{"P345":[%s],"P136":[%s],"P1258":[%s]}' % tuple(
        '{"mainsnak":{"datavalue":{"value":"%s"}}}' % value for value in ("tt0007", "Q5", "m/a"))
    dump = ['{"id":"Q%d","sitelinks":{"enwiki":{"title":"A"}},%s},' % (number, claims) for number in (9, 10)]
    answers = [(1, '{"Response":"True","Awards":"old"}'), (2, '{"Response":"True"}'), (2, '{"Response":"True","Awards":"b"}'),
               (2, '{"Response":"True","Awards":"a"}'), (3, '{"Response":"False","Error":"x"}')]
    folder = write_tables(
        spark, tmp_path, raw_titles=raw, entity_dump=[{"line_no": i, "line": line} for i, line in enumerate(dump)],
        critic_ratings=[{"title_id": t, "critic_site_id": s, "critic_average": a, "updated_at": day(d)} for t, s, a, d in critics],
        user_ratings=[{"user_id": u, "movie_id": m, "rating": r, "rated_at": day(d)} for u, m, r, d in votes],
        api_responses=[{"title_id": "tt0007", "fetched_at": day(d), "payload": payload} for d, payload in answers])
    found = {r.title: tuple(r)[6:] for r in profiles.build_title_profiles(spark, folder).collect()}
    known = (3, 6.5, 2, 4.5, "Q10", "a")
    assert found == {"A": known, "B": known, "C": (0, None, 1, 1.0, None, None), "D": (0, None, 1, 1.0, None, None)}


def test_options_reach_the_source_unchanged(spark, tmp_path):
    (tmp_path / "t").write_text("a|1\nb|2\n")
    found = read_stored(spark, "t", "csv", {"sep": "|"}, str(tmp_path), "k string, n int")
    assert sorted(map(tuple, found.collect())) == [("a", 1), ("b", 2)]
