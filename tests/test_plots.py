"""Plot words, their weights, similar plots and topics on a few invented plots."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from reelcraft.operators import corpus, similar
from reelcraft.plans import topics
from reelcraft.schemas import TABLE_SCHEMAS

WORDS = ["ship", "storm", "island", "captain", "robot", "planet", "signal", "queen", "castle", "dragon", "knight", "river"]


@pytest.fixture(scope="module")
def plots():
    """Made-up plots by (kind, title): repeated ones, short ones and one without any known word."""
    draw = random.Random(2)
    found = {("movie", f"Film {i}"): " ".join(draw.choices(WORDS, k=draw.randrange(1, 12))) for i in range(40)}
    found |= {("tv_series", f"Show {i}"): " ".join(draw.choices(WORDS[:6], k=4)) for i in range(15)}
    found |= {("movie", f"Remake {i}"): found["movie", "Film 3"] for i in range(12)}
    return found | {("movie", "Silent"): "and the of"}


@pytest.fixture(scope="module")
def tables(spark, plots, tmp_path_factory):
    """A folder with the plots as scraped records; two titles of a kind share an id."""
    path = tmp_path_factory.mktemp("plots")
    columns = TABLE_SCHEMAS["raw_titles"].names
    rows = []
    for at, ((kind, title), plot) in enumerate(plots.items()):
        row = dict.fromkeys(columns) | {
            "title_id": f"tt{max(at, 1):07d}", "title": title, "year": "(2001)" if kind == "movie" else "(2001– )",
            "description": plot, "batch": "b", "fetched_at": dt.datetime(2019, 1, 1)}
        rows.append(tuple(row[c] for c in columns))
    spark.createDataFrame(rows, TABLE_SCHEMAS["raw_titles"]).write.parquet(f"{path}/raw_titles.parquet")
    return str(path)


def expected_weights(plots, min_df):
    words = {key: [w for w in plot.split() if len(w) > 3] for key, plot in plots.items()}
    size = Counter(kind for kind, _ in words)
    often = Counter((kind, w) for (kind, _), ws in words.items() for w in set(ws))
    return {key: {w: n * math.log((size[key[0]] + 1) / (often[key[0], w] + 1))
                  for w, n in Counter(ws).items() if often[key[0], w] >= min_df} for key, ws in words.items()}


def test_weights_count_titles_that_share_an_id(spark, tables, plots):
    found = topics.tf_idf(spark, tables).collect()
    expected = expected_weights(plots, topics.MIN_DF)
    ids = {key: f"tt{max(at, 1):07d}" for at, key in enumerate(plots)}
    sums = Counter()
    for key, weights in expected.items():
        for word, weight in weights.items():
            sums[key[0], ids[key], word] += weight
    assert {(r.kind, r.title_id, r.term): pytest.approx(r.weight) for r in found} == dict(sums)


@pytest.mark.parametrize("block", [7, 20_000])
def test_similar_plots_match_all_pairs(spark, tables, plots, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK_DOCUMENTS", block)
    vectors = expected_weights(plots, topics.MIN_DF)
    norms = {key: math.sqrt(sum(w * w for w in v.values())) for key, v in vectors.items()}
    expected = set()
    for a in vectors:
        alike = []
        for b in vectors:
            if a != b and a[0] == b[0] and norms[a] and norms[b]:
                dot = sum(w * vectors[b].get(word, 0) for word, w in vectors[a].items()) / norms[a] / norms[b]
                if dot > 0:
                    alike.append((-round(dot, 9), b[1]))
        expected |= {(*a, title, at, -s) for at, (s, title) in enumerate(sorted(alike)[:10], 1)}
    found = topics.similar_plots(spark, tables).collect()
    assert {(r.kind, r.title, r.similar_title, r.similar_rank, round(r.similarity, 9)) for r in found} == expected
    assert all(0 < r.similarity <= 1 for r in found) and len(found) == len(expected)


def test_topics_hold_known_words_in_order(spark, tables):
    found = topics.plot_topics(spark, tables, k=2, max_iter=5).collect()
    known = {(r.kind, r.term) for r in topics.build_vocabulary(spark, tables).collect()}
    assert {(r.kind, r.topic) for r in found} == {(kind, t) for kind, _ in known for t in (0, 1)}
    for kind, topic in {(r.kind, r.topic) for r in found}:
        ranked = sorted((r.word_rank, r.term, r.weight) for r in found if (r.kind, r.topic) == (kind, topic))
        size = min(5, len([k for k, _ in known if k == kind]))
        assert [rank for rank, _, _ in ranked] == list(range(1, size + 1))
        assert len({term for _, term, _ in ranked}) == size and {(kind, term) for _, term, _ in ranked} <= known
        weights = [weight for _, _, weight in ranked]
        assert weights == sorted(weights, reverse=True) and 0 < weights[-1] <= weights[0] <= 1


def test_long_words_only(spark):
    titles = spark.createDataFrame(
        [("movie", "tt1", "A", 2001, 1.0, "\n The Big storm, STORM über x1y2z 漢字漢字 and\n"), ("movie", "tt2", "B", 2001, 1.0, "NA")],
        "kind string, title_id string, title string, year int, score double, description string")
    assert [r.words for r in corpus.plot_corpus(titles, corpus.SHORT_STOP_WORDS).collect()] == [["storm", "über", "漢字漢字"], []]
