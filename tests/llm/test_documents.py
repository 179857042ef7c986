"""Operators that judge each document by itself, against plain Python on small and odd rows."""

import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from reelcraft.llm import licenses, mixing, quality, secret_rules, toxicity

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# Made-up texts, among them invented credentials.
TEXTS = [
    None, "", " \t\n ", "one", "a b c d e f g h a b c d e f g h", "x " * 3000, "same line\nsame line\n\n\nother",
    'password = "abcdefgh12" token:short', "AKIA" + "Q7" * 8 + " " + "0f" * 20, "é AKIAB token=é " + "ab" * 16,
    "Released under the MIT License. Under the\nMIT license; CC BY-NC", "Apache License, Version 2.0",
    "token=token:abcdefgh1 | # $", "licensed under the GNU fine General Public License version 3",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"extra {i}") for i, text in enumerate(TEXTS)] + [(3, "one", "extra 3"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string")


def test_quality_measures_match_plain_python(docs):
    rows = quality.quality_rules(docs, [0.0] * 8).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.kept == (not row.base_failed)


def test_quality_ratio_prefers_trusted_words(spark):
    good, bad = "plain words read well " * 50, "BUY!! NOW!! CHEAP!! PILLS!! " * 50
    texts = spark.createDataFrame([(i, good if i % 2 else bad) for i in range(40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id bigint, quality int")
    ratios = quality.likelihood_ratios(texts, quality.trusted_sample(labels), buckets=64)
    means = {r.doc_id % 2: r.ratio for r in quality.quality_rules(texts, ratios).collect()}
    assert means[1] > 0 > means[0]
    assert set(quality.likelihood_ratios(texts, quality.trusted_sample(labels.limit(0)), buckets=64)) == {0.0}


def test_license_phrases_and_notices(docs):
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(rows) == len(TEXTS) + 1
    assert (rows[10].n_base, rows[10].first_word, rows[10].last_word, rows[10].labels) == (3, 1, 9, "cc-by-nc,mit")
    assert (rows[11].base_labels, rows[11].n_words) == ("apache-2", 5)
    assert (rows[13].n_base, rows[13].labels) == (0, "gpl-3")
    assert rows[0].labels == "" and rows[0].score == 0 and rows[0].first_word is None


@pytest.mark.parametrize("label, name, version", [
    ("gpl-2", "GNU General Public License", "2"), ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"), ("lgpl-3", "GNU Lesser General Public License", "3"),
    ("agpl-3", "GNU Affero General Public License", "3")])
def test_published_gnu_notices(spark, label, name, version):
    notice = (f"This program is free software: you can redistribute it and/or modify\nit under the terms of the {name} as"
              f" published by\nthe Free Software Foundation, either version {version} of the License, or\n"
              "(at your option) any later version.")
    row = licenses.scan_licenses(spark.createDataFrame([(1, notice)], "doc_id bigint, text string")).first()
    assert (row.labels, row.base_labels) == (label, "")


@pytest.mark.parametrize("labels, text", [
    ("gpl-2", "Licensed under the GNU General Public License, version 2"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-sa", "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("", "Licensed under the Apache License, Version 1.1"), ("apache-2", "Licensed under the Apache License, Version 2.0")])
def test_notices_are_told_apart(spark, labels, text):
    assert licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first().labels == labels


def test_texts_with_many_secrets(spark):
    text = "é token=abcdefgh1 " * 5000  # made-up credentials
    docs = spark.createDataFrame([(1, text, "x", 3)], "doc_id bigint, text string, kinds string, candidate_id int")
    row = secret_rules.find_secrets(docs).first()
    assert [s.start for s in row.secrets] == list(range(2, len(text), 18)) and row.kinds == "x" and row.candidate_id == 3


def test_secret_spans_match_a_full_search(docs):
    rules = {r.kind: (order, r) for order, r in enumerate(secret_rules.RULES)}
    for row in secret_rules.find_secrets(docs).collect():
        expected = sorted(
            (m.start(), order, m.end(), kind) for kind, (order, rule) in rules.items()
            for m in re.finditer(rule.pattern, row.text or "") if len(m[rule.value]) >= rule.min_length)
        assert [tuple(s) for s in row.secrets] == expected


@pytest.mark.parametrize("pattern, query", [
    ("abcd", [{"abc", "bcd"}]), ("(?i)KEY|token", [{"key"}, {"tok", "oke", "ken"}]),
    ("ab?cde", [{"cde"}]), ("[a-z]+", []), ("abc|x", []),
])
def test_trigram_queries(pattern, query):
    assert secret_rules.trigram_query(pattern) == query


def test_mix_shares_by_weight_and_never_passes_the_limit(spark):
    rows = [(i, "a" if i % 3 else None if i % 2 else "b", i % 50) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = mixing.mix_sources(docs)
    found = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"),
                                        F.max("target").alias("target")).collect()
    sizes = {r.source: r.size for r in found}
    level = (sum(sizes.values()) - 3 * sizes["b"]) / 6 if 2 * sum(sizes.values()) / 8 > 3 * sizes["b"] else sum(sizes.values()) / 8
    for row in found:
        weight = {"a": 5, "b": 2, None: 1}[row.source]
        assert row.target == pytest.approx(min(3 * row.size, level * weight))
        assert abs(row.taken - row.target) < 1
    assert mixed.where("taken > 3 * size").isEmpty()
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_toxicity_is_learned_from_positives_and_unlabelled_text(spark):
    word = lambda i: "".join(chr(97 + (i * k) % 26) for k in (3, 5, 7, 11))
    # "grrr" stands for an insult.
    rows = [(i, " ".join(word(i * 31 + k) for k in range(30)) + (" Grrr!" if i % 5 == 0 else "")) for i in range(1000)]
    docs = spark.createDataFrame([*rows, (1001, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "doc_id bigint, toxic int")
    scored = toxicity.score(docs, toxicity.learn(docs.where("doc_id < 500"), labels)).where("doc_id >= 500").collect()
    right = [r.predicted == (r.doc_id % 5 == 0) for r in scored if r.doc_id < 1000]
    assert sum(right) >= 0.95 * len(right)
    assert toxicity.learn(docs, labels.limit(0)) is None
    assert {r.score for r in toxicity.score(docs, None).collect()} == {0.0}
