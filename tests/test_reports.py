"""Tables for analysts, on small invented rows."""

from reelcraft.plans import reports
from tests.tables import write_tables
from tests.test_joined_sources import day, film


def test_genres_people_and_changes(spark, tmp_path):
    raw = [
        film("tt1", "A", 1, genre="Sci-Fi, Drama, drama", votes="1,000", score=8.0, director="Ann,Bo,Ann", stars=" Bo ,NA,"),
        film("tt2", "B", 1, "(1999)", genre="Drama, Short", votes="0", score=0.0, director="Ann", stars=None),
        film("tt1", "A", 2, genre="Drama", votes="1000", score=8.0), film("tt1", "A ", 3, "(2001) ", genre=None, votes="2000"),
        film("tt2", "b", 1, "(1999)", genre="Drama, Short", votes="0"), film("tt3", None, 1, "(2001‚Äì2002)"), film("tt3", None, 2, "(2001–2002)")]
    folder = write_tables(spark, tmp_path, raw_titles=raw[:2])
    found = {(r.kind, r.term): tuple(r)[2:] for r in reports.kind_genre_crosstab(spark, folder).collect()}
    assert found == {("movie", "sci"): (1, 1000.0, 8.0), ("movie", "fi"): (1, 1000.0, 8.0), ("movie", "drama"): (2, 1000.0, 8.0)}
    people = {(r.role, r.person): tuple(r)[2:] for r in reports.person_credit_stats(spark, folder).collect()}
    assert people == {("director", "Ann"): (2, 1999, 2001, 1000, 8.0), ("director", "Bo"): (1, 2001, 2001, 1000, 8.0),
                      ("star", "Bo"): (1, 2001, 2001, 1000, 8.0)}
    folder = write_tables(spark, tmp_path / "all", raw_titles=raw)
    changes = {r.title_id: tuple(r)[1:] for r in reports.title_changes_between_scrapes(spark, folder).collect()}
    assert changes == {"tt1": (day(1), day(3), False, False, True, True), "tt2": (day(1), day(1), *[False] * 4),
                       "tt3": (day(1), day(2), *[False] * 4)}


def test_films_take_labels(spark, tmp_path):
    value = lambda text: '{"mainsnak":{"datavalue":{"value":"%s"}}}' % text
    claims = '"P345":[%s],"P1258":[%s],"P136":[%s],"P179":[%s]' % (
        value("tt1"), value("m"), ",".join(map(value, ["Q2", "Q3", "Q2", "Q4"])), value("Q4"))
    lines = ['{"id":"Q1","sitelinks":{"enwiki":{"title":"A"}},"claims":{%s}},' % claims,
             '{"id":"Q2","labels":{"en":{"value":"drama"}}},', '{"id":"Q3"},', '{"id":"Q4","labels":{"en":{"value":" The Saga"}}}']
    folder = write_tables(spark, tmp_path, entity_dump=[{"line_no": i, "line": line} for i, line in enumerate(lines)])
    row, = reports.label_film_facts(spark, folder).collect()
    assert (row.wikidata_id, row.title_id, row.genre, row.series, row.director, row.based_on) == (
        "Q1", "tt1", ["drama", "Q3", "drama", " The Saga"], " The Saga", None, None)


def test_gaps_are_filled_from_the_latest_source_that_knows(spark, tmp_path):
    answer = lambda d, text: {"title_id": "tt1", "fetched_at": day(d), "payload": '{"Response":"True",%s}' % text}
    page = ('<div id="titleDetails"><div class="txt-block">Country <a href="/c">Aland</a></div></div>')
    folder = write_tables(
        spark, tmp_path, raw_titles=[film("tt1", "A", description="Add a Plot", language="Own"), film("tt2", "B", genre=" N/A ")],
        api_responses=[answer(1, '"Genre":"Old","Plot":"b"'), answer(2, '"Genre":"New, Drama","Plot":"N/A"'), answer(1, '"Plot":" a "')],
        web_pages=[{"page_id": i, "url": "https://s/title/tt1/", "fetched_at": day(i), "html": html} for i, html in [(1, page), (2, "<html>")]])
    found = {r.title_id: tuple(r)[3:] for r in reports.fill_title_gaps(spark, folder).collect()}
    assert found == {"tt1": ("New, Drama", "a", "Aland", "Own", ["genre", "description", "country"]), "tt2": ("NA", "NA", "NA", "NA", [])}


def test_legacy_titles_join_the_current_ones(spark, tmp_path):
    legacy = [(1, "A", None), (2, 'Only "here",\\\n', ""), (3, 'Only "here",\\\n', "later"), (4, None, "x")]
    folder = write_tables(spark, tmp_path, raw_titles=[film("tt1", "A", description="current")], legacy_titles=[
        {"legacy_id": i, "movie": title, "year": "(2001)", "description": plot} for i, title, plot in legacy])
    found = {r.title: (r.source, r.title_id, r.legacy_id, r.description) for r in reports.merge_legacy_csv(spark, folder).collect()}
    assert found == {"A": ("current", "tt1", None, "current"), 'Only "here",\\': ("legacy", None, 2, "")}
