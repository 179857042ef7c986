"""Year labels, runtimes, counts and dedup rules on small invented raw rows."""

import datetime as dt

from pyspark.sql import functions as F

from reelcraft.operators import curate
from reelcraft.schemas import RAW_TITLES

T0 = dt.datetime(2020, 1, 1)


def raw_row(title_id, title, year, **kw):
    row = dict.fromkeys(RAW_TITLES.fieldNames())
    row.update(title_id=title_id, title=title, year=year, batch="b", fetched_at=T0)
    row.update(kw)
    return tuple(row[c] for c in RAW_TITLES.fieldNames())


LABELS = [
    ("(2008)", "movie", 2008, None),
    ("(I) (2014)", "movie", 2014, None),
    ("(2019)", "movie", 2019, None),
    ("(1895)", "movie", 1895, None),
    ("(2008–2013)", "tv_series", 2008, 2013),
    ("(2016– )", "tv_series", 2016, 0),
    ("(1994-1998)", "tv_series", 1994, 1998),
    ("(2011‚Äì2019)", "tv_series", 2011, 2019),
    ("(I) (2015–2017)", "tv_series", 2015, 2017),
    ("(2013 Video Game)", "video_game", 2013, None),
    ("(2006 TV Movie)", "tv_movie", 2006, None),
    ("(2004 Video)", "video", 2004, None),
    ("(2010 TV Special)", "tv_special", 2010, None),
    ("(2007 TV Short)", "tv_short", 2007, None),
]


def test_year_labels_give_kind_and_years(spark):
    rows = [raw_row(f"tt{i:07d}", f"T{i}", f"  {label}\n") for i, (label, *_rest) in enumerate(LABELS)]
    got = {r["title"]: (r["kind"], r["year"], r["end_year"])
           for r in curate.curate_titles(spark.createDataFrame(rows, RAW_TITLES)).collect()}
    for i, (_label, kind, year, end) in enumerate(LABELS):
        assert got[f"T{i}"] == (kind, year, end)


def test_rejects_carry_the_first_reason(spark):
    rows = [raw_row("tt1", None, "(2008)"), raw_row("tt2", " \t", "(2008)"),
            raw_row("tt3", "A", "(I)"), raw_row("tt4", "B", None), raw_row("tt5", "C", "(TV Series)"),
            raw_row("tt6", "D", "(TV Movie)"), raw_row("tt7", "E", "(Video Game)"), raw_row("tt8", "F", "")]
    got = sorted((r["title_id"], r["reason"]) for r in
                 curate.title_rejects(spark.createDataFrame(rows, RAW_TITLES)).collect())
    assert got == [("tt1", "no_title"), ("tt2", "no_title"), ("tt3", "unknown_kind"),
                   ("tt4", "unknown_kind"), ("tt5", "unknown_kind"), ("tt6", "no_year"),
                   ("tt7", "no_year"), ("tt8", "unknown_kind")]


def test_runtime_counts_and_placeholders(spark):
    rows = [raw_row("tt1", "A", "(2001)", runtime="142 min", votes="1,234", description="Add a Plot »"),
            raw_row("tt2", "B", "(2001)", runtime="1,020 min", votes=None, description="add a plot"),
            raw_row("tt3", "C", "(2001)", runtime="NA", votes="x", description=None),
            raw_row("tt4", "D", "(2001)", runtime=None, votes="87", meta_score=None, score=None)]
    got = {r["title_id"]: r for r in curate.curate_titles(spark.createDataFrame(rows, RAW_TITLES)).collect()}
    assert [got[t]["runtime_mins"] for t in ("tt1", "tt2", "tt3", "tt4")] == [142, 1020, 0, 0]
    assert [got[t]["votes"] for t in ("tt1", "tt2", "tt3", "tt4")] == [1234, 0, 0, 87]
    assert [got[t]["description"] for t in ("tt1", "tt2", "tt3")] == ["NA", "add a plot", "NA"]
    assert (got["tt4"]["meta_score"], got["tt4"]["score"], got["tt4"]["country"]) == (0, 0.0, "NA")


def test_dedup_keeps_lowest_id_then_latest_fetch_and_counts_copies(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [raw_row("tt2", "Same", "(2001)", votes="1"), raw_row("tt1", "Same", "(2001)", votes="2"),
            raw_row("tt1", "Same", "(2001)", votes="3", fetched_at=later),
            raw_row("tt1", "Same", "(2001)", votes="3", fetched_at=later),
            raw_row("tt3", "Same", "(2013 Video Game)", votes="4")]
    df = spark.createDataFrame(rows, RAW_TITLES)
    got = {(r["kind"], r["title_id"]): r["votes"] for r in curate.curate_titles(df).collect()}
    assert got == {("movie", "tt1"): 3, ("video_game", "tt3"): 4}
    summary = {r["kind"]: (r["title_id"], r["fetched_at"], r["copies"])
               for r in curate.dedup_summary(df).collect()}
    assert summary["movie"] == ("tt1", later, 4)
    report = {r["kind"]: tuple(r)[1:] for r in curate.quality_report(df).collect()}
    assert report["movie"] == (4, 1, 0, 3)


def test_curation_of_a_table_without_an_accepted_row(spark, tmp_path):
    from reelcraft.plans import catalog
    from reelcraft.schemas import TABLE_SCHEMAS

    spark.createDataFrame([], TABLE_SCHEMAS["raw_titles"]).write.parquet(str(tmp_path / "raw_titles.parquet"))
    assert catalog.curate_titles(spark, str(tmp_path)).isEmpty()


def test_api_answers_must_be_one_valid_json_object(spark):
    from reelcraft.operators import api

    payloads = ['{"Response": "True"}', "{'Response': 'True'}", '{"Response": "True"} x', '{"Response": "Tr']
    rows = spark.createDataFrame([(str(i), p) for i, p in enumerate(payloads)], "title_id string, payload string")
    found = api.with_status(rows).orderBy("title_id").select("status").collect()
    assert [r.status for r in found] == ["ok", "error", "error", "error"]
