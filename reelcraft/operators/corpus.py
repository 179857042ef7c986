"""Plot descriptions -> word lists -> vocabulary -> counts -> TF-IDF -> topics.

Everything up to TF-IDF is long-form DataFrame work (explode, groupBy,
joins); the vocabulary is bounded by its size parameter per kind, which is
what makes broadcasting it safe. Topic models are MLlib LDA fits, one per
kind, each a distributed job.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, CountVectorizerModel, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.functions.text import strip_ws
from reelcraft.operators.ordering import number_within

# A short English stop-word list: the commonest function words of plot text.
SHORT_STOP_WORDS = ["the", "a", "of", "and", "to", "in", "his", "her", "with", "is", "on", "an",
                    "who", "their", "when", "for", "from", "after", "must", "two", "by", "as"]


def english_stop_words() -> list[str]:
    """Spark's standard English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def plot_corpus(titles: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Per title: lower-cased words of its plot, split at single spaces, kept when
    made only of letters, longer than 3 characters and not a stop word."""
    stop = stop_words if stop_words is not None else english_stop_words()
    stop_arr = F.array(*[F.lit(w.lower()) for w in stop]) if stop else F.array().cast("array<string>")
    pieces = F.split(F.lower(strip_ws(F.col("description"))), " ")
    words = F.filter(pieces, lambda w: w.rlike(r"\A\p{L}{4,}\z") & ~F.array_contains(stop_arr, w))
    return titles.select("kind", "title_id", words.alias("words"), "year", "score", "title")


def index_documents(corpus: DataFrame) -> DataFrame:
    """Consecutive 0-based document numbers per kind, by year, score (desc), title id."""
    order = [F.col("year").asc(), F.col("score").desc(), F.col("title_id").asc(), F.col("title").asc()]
    slim = corpus.select("kind", "title_id", "year", "score", "title")
    return number_within(slim, "kind", order, name="doc_index", start=0) \
        .select("kind", "doc_index", "title_id")


def term_stats(corpus: DataFrame) -> DataFrame:
    """Per (kind, term): total occurrences and number of documents containing it."""
    per_doc = (corpus.select("kind", "title_id", "title", F.explode("words").alias("term"))
               .groupBy("kind", "title_id", "title", "term").agg(F.count(F.lit(1)).alias("n")))
    return per_doc.groupBy("kind", "term").agg(
        F.sum("n").alias("term_count"), F.count(F.lit(1)).alias("doc_count"))


def vocabulary(corpus: DataFrame, size: int = 5000, min_df: int = 10) -> DataFrame:
    """Each kind's most frequent terms among those found in at least ``min_df`` documents."""
    cands = term_stats(corpus).where(F.col("doc_count") >= min_df)
    w = Window.partitionBy("kind").orderBy(F.col("term_count").desc(), F.col("term").asc())
    ranked = cands.withColumn("term_rank", F.row_number().over(w)).where(F.col("term_rank") <= size)
    return ranked.select("kind", F.col("term_rank").cast("int"), "term",
                         F.col("term_count").cast("bigint"), F.col("doc_count").cast("bigint"))


def count_vectors(corpus: DataFrame, vocab: DataFrame, document: str = "title_id") -> DataFrame:
    """Long-form counts of vocabulary words per document (only counts above zero)."""
    words = corpus.select("kind", document, F.explode("words").alias("term"))
    inv = F.broadcast(vocab.select("kind", "term"))
    return words.join(inv, ["kind", "term"]).groupBy("kind", document, "term") \
        .agg(F.count(F.lit(1)).alias("count"))


def tf_idf(corpus: DataFrame, vocab: DataFrame, document: str = "title_id") -> DataFrame:
    """count x ln((N + 1) / (df + 1)), N counting every document of the kind, empty ones too.

    df comes with the vocabulary, which is small, so that no count is shuffled
    to a term that many documents share.
    """
    n_docs = corpus.groupBy("kind").agg(F.count(F.lit(1)).alias("N"))
    idf = vocab.join(F.broadcast(n_docs), "kind").select(
        "kind", "term", F.log((F.col("N") + 1) / (F.col("doc_count") + 1)).alias("idf"))
    return count_vectors(corpus, vocab, document).join(F.broadcast(idf), ["kind", "term"]).select(
        "kind", document, "term", (F.col("count") * F.col("idf")).alias("weight"))


def fit_topics(corpus: DataFrame, vocab_terms: list[str], k: int = 10, max_iter: int = 100,
               seed: int = 7, n_words: int = 5) -> DataFrame:
    """LDA on TF-IDF vectors of one kind's documents; the n strongest words of each topic.

    ``vocab_terms`` is the kind's vocabulary in rank order (bounded by the
    vocabulary size). Returns ``topic, word_rank, term, weight``.
    """
    cv = CountVectorizerModel.from_vocabulary(vocab_terms, inputCol="words", outputCol="tf")
    tf = cv.transform(corpus)
    tfidf = IDF(inputCol="tf", outputCol="features").fit(tf).transform(tf)
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="em", featuresCol="features")
    model = lda.fit(tfidf.select("features"))
    topics = model.describeTopics(min(n_words, len(vocab_terms)))
    vocab_arr = F.array(*[F.lit(t) for t in vocab_terms])
    z = topics.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"))
    return z.select(
        F.col("topic").cast("int"), (F.col("pos") + 1).cast("int").alias("word_rank"),
        F.element_at(vocab_arr, F.col("tw.termIndices") + 1).alias("term"),
        F.col("tw.termWeights").cast("double").alias("weight"),
    )
