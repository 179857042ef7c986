"""License scans: find license phrases and notices by voting on diagonals.

All rolling three-word hashes of a text are joined to the places where the same
three words stand in a small set of templates. Hits whose distance between text
place and template place agrees lie on one diagonal. A diagonal that holds every
gram of a phrase is a verbatim occurrence. For longer notices neighbouring
diagonals are merged, so that an inserted or missing word does not break a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcraft.llm.text import let, lower_ascii, split_words

GRAM = 3
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license; they count where their words stand consecutively.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Sentences of common license notices, of which most is enough. The runs of three words after them tell a license
# from others with nearly the same notice, so a text must hold these as they are.
NOTICES, NAMING = [], {}
for label, notice, *naming in [
    ("apache-2", "licensed under the apache license version 2 0", "the apache license", "license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are"
            " permitted provided that the following conditions are met", "source and binary"),
    ("gpl-2", "licensed under the gnu general public license version 2", "general public license", "license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "general public license", "license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or"
            " without fee is hereby granted", "or without fee"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this"
            " software and associated documentation files the software to deal in the software"
            " without restriction", "free of charge"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license", "license v 2"),
    *[(label, f"under the terms of the {name} public license as published by the free software foundation"
       f" either version {version} of the license", *naming) for label, name, version, *naming in [
          ("agpl-3", "gnu affero general", "3", "gnu affero general", "version 3 of"),
          ("gpl-2", "gnu general", "2", "gnu general public", "version 2 of"),
          ("gpl-3", "gnu general", "3", "gnu general public", "version 3 of"),
          ("lgpl-2.1", "gnu lesser general", "2 1", "gnu lesser general", "version 2 1"),
          ("lgpl-3", "gnu lesser general", "3", "gnu lesser general", "version 3 of")]],
    *[(label, f"this work is licensed under a creative commons {name} 4 0 international license", *naming)
      for label, name, *naming in [
          ("cc-by", "attribution", "commons attribution 4"),
          ("cc-by-nc", "attribution noncommercial", "attribution noncommercial 4"),
          ("cc-by-nc-nd", "attribution noncommercial noderivatives", "noncommercial noderivatives 4"),
          ("cc-by-nc-sa", "attribution noncommercial sharealike", "noncommercial sharealike 4"),
          ("cc-by-nd", "attribution noderivatives", "attribution noderivatives 4"),
          ("cc-by-sa", "attribution sharealike", "attribution sharealike 4")]],
]:
    NOTICES.append((label, notice))
    NAMING[notice] = naming


def grams(words: Column) -> Column:
    """Hashes of all rolling windows of three words."""
    rolling = lambda hashes: F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (GRAM - 1)), lambda i: F.xxhash64(F.slice(hashes, i, GRAM)))
    return F.when(F.size(words) >= GRAM, let(F.transform(words, lambda w: F.xxhash64(w)), rolling))


def template_grams(spark: SparkSession, phrases: list[tuple[str, str]],
                   notices: list[tuple[str, str]]) -> DataFrame:
    """One row per gram place of every template; as small as the template texts."""
    naming = lambda text: [text[:text.index(words)].count(" ") for words in NAMING.get(text, [])]
    rows = [(i, label, text, i < len(phrases), naming(text)) for i, (label, text) in enumerate([*phrases, *notices])]
    templates = spark.createDataFrame(
        rows, "template int, label string, text string, is_phrase boolean, naming array<int>")
    placed = templates.withColumn("grams", grams(split_words(F.col("text"), SEPARATORS)))
    return placed.select("template", "label", "is_phrase", "naming", F.size("grams").alias("template_grams"),
                         F.posexplode("grams").alias("template_place", "gram"))


def license_spans(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES, slack: int = 2,
                  min_cover: float = 0.6) -> DataFrame:
    """Found spans: doc_id, label, is_phrase, first_word, last_word (both from 0) and cover.

    ``cover`` is the share of the template's grams that the span holds. Phrases
    need all of them on one diagonal; notices need ``min_cover`` over diagonals
    at most ``slack`` words apart, and all grams that name the license.
    """
    spark = docs.sparkSession
    words = split_words(lower_ascii(F.col("text")), SEPARATORS)
    hits = (
        docs.select("doc_id", F.posexplode(grams(words)).alias("place", "gram"))
        .join(F.broadcast(template_grams(spark, phrases, notices)), "gram")
    )
    template = ["doc_id", "template", "label", "is_phrase", "template_grams", "naming"]
    names = F.array_contains("naming", F.col("template_place"))
    diagonals = (
        hits.groupBy(*template, (F.col("place") - F.col("template_place")).alias("diagonal"))
        .agg(F.count("*").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"),
             F.collect_set(F.when(names, F.col("template_place"))).alias("named"))
        .where(~F.col("is_phrase") | (F.col("votes") == F.col("template_grams")))
    )
    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(in_order) > slack)
    merged = (
        diagonals.withColumn("starts", apart.cast("int"))
        .withColumn("span", F.sum("starts").over(in_order))
        .groupBy(*template, "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first_word"), F.max("last").alias("last_gram"),
             F.flatten(F.collect_list("named")).alias("named"))
        .where(F.size(F.array_except("naming", "named")) == 0)
    )
    length = F.col("last_gram") - F.col("first_word") + 1
    return merged.select(
        "doc_id", "label", "is_phrase", "first_word", (F.col("last_gram") + (GRAM - 1)).alias("last_word"),
        F.least(F.col("votes") / F.greatest("template_grams", length), F.lit(1.0)).alias("cover"),
    ).where(F.col("cover") >= min_cover)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per doc_id: word count, phrase places and the licenses that its text names.

    A null or empty text has no words and no license. Rows that share a doc_id,
    or have none, are read as parts of one document and come back as one row.
    Other columns are ignored.
    """
    text = F.col("text")
    counted = docs.select("doc_id", F.size(split_words(lower_ascii(text), SEPARATORS)).alias("n"))
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    phrase = F.col("is_phrase")
    found = license_spans(docs.select("doc_id", "text")).groupBy("doc_id").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("cover").alias("score"),
    ).withColumnRenamed("doc_id", "found_id")
    totals = counted.groupBy("doc_id").agg(F.sum("n").cast("long").alias("n_words"))
    return (
        totals.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").drop("found_id")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )
