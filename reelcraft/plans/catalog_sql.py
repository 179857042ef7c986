"""Reference SQL (DuckDB dialect) stating what the catalogue jobs return.

Each constant is an independent statement of one job's result over the raw
tables registered as views under their own names. Tests run them in DuckDB
and compare with the Spark jobs row for row.
"""

from __future__ import annotations

from reelcraft.functions.text import MISDECODED_DASH, UNICODE_WHITESPACE


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_WS = _lit(UNICODE_WHITESPACE)


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


_LABEL = f"{_strip(f'replace(year, {_lit(MISDECODED_DASH)}, {_lit(chr(45))})')}"

_KIND = r"""CASE
  WHEN contains(year_label, 'Video Game') THEN 'video_game'
  WHEN contains(year_label, 'TV Movie') THEN 'tv_movie'
  WHEN contains(year_label, 'Video)') THEN 'video'
  WHEN contains(year_label, 'TV Special') THEN 'tv_special'
  WHEN contains(year_label, 'TV Short') THEN 'tv_short'
  WHEN regexp_matches(year_label, '^(\([^ ]*\) )?\([0-9]{4}\)') THEN 'movie'
  WHEN regexp_matches(year_label, '^(\([^ ]*\) )?\([0-9]{4}.*[0-9]{4}\)')
    OR regexp_matches(year_label, '^(\([^ ]*\) )?\([0-9]{4}[^a-zA-Z]* \)') THEN 'tv_series'
END"""

_YEAR = r"try_cast(nullif(regexp_extract(year_label, '\(([0-9]{4})', 1), '') AS INTEGER)"
_END = (r"CASE WHEN kind = 'tv_series' THEN coalesce(try_cast(nullif(regexp_extract("
        r"year_label, '\([0-9]{4}[^0-9)]*([0-9]{4})', 1), '') AS INTEGER), 0) END")


def _runtime(x: str) -> str:
    return (f"CASE WHEN contains({x}, 'min') THEN coalesce(try_cast(regexp_replace({x}, "
            f"'min|,|[' || {_WS} || ']', '', 'g') AS INTEGER), 0) ELSE 0 END")


def _count(x: str) -> str:
    return f"coalesce(try_cast(replace({x}, ',', '') AS INTEGER), 0)"


def _na(x: str) -> str:
    return f"coalesce({x}, 'NA')"


# Every raw row cleaned, classified and typed, with its reject reason.
TYPED_RAW = f"""
SELECT *,
  CASE WHEN title IS NULL OR title = '' THEN 'no_title'
       WHEN kind IS NULL THEN 'unknown_kind'
       WHEN year IS NULL THEN 'no_year' END AS reason
FROM (
  SELECT *, {_YEAR} AS year, {_END} AS end_year FROM (
    SELECT *, {_KIND} AS kind FROM (
      SELECT {_strip('title_id')} AS title_id, {_strip('title')} AS title,
        {_LABEL} AS year_label,
        {_na(_strip('genre'))} AS genre,
        {_runtime(_strip('runtime'))} AS runtime_mins,
        {_na(_strip('country'))} AS country, {_na(_strip('language'))} AS language,
        coalesce(score, 0) AS score, coalesce(meta_score, 0) AS meta_score,
        {_count(_strip('votes'))} AS votes,
        {_na(_strip('director'))} AS director, {_na(_strip('stars'))} AS stars,
        CASE WHEN description IS NULL OR contains(description, 'Add a Plot') THEN 'NA'
             ELSE {_strip('description')} END AS description,
        {_na(_strip('image'))} AS image,
        fetched_at
      FROM {{source}}
    ) a
  ) b
) c
"""

_TIE = ("year, end_year NULLS FIRST, genre, runtime_mins, country, language, score, meta_score, "
        "votes, director, stars, description, image")

CURATED_TITLES = f"""
SELECT title_id, kind, title, year, end_year, genre, runtime_mins, country, language, score,
       meta_score, votes, director, stars, description, image
FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, title
                               ORDER BY title_id, fetched_at DESC, {_TIE}) AS rn
  FROM ({TYPED_RAW.replace('{source}', 'raw_titles')}) t WHERE reason IS NULL
) WHERE rn = 1
"""


def curated_from(source: str) -> str:
    return CURATED_TITLES.replace("FROM raw_titles", f"FROM {source}")


TITLE_REJECTS = f"""
SELECT title_id, year_label, reason FROM ({TYPED_RAW.replace('{source}', 'raw_titles')}) t
WHERE reason IS NOT NULL
"""

DEDUP_TITLES = f"""
WITH acc AS (SELECT * FROM ({TYPED_RAW.replace('{source}', 'raw_titles')}) t WHERE reason IS NULL),
win AS (SELECT kind, title, min(title_id) AS title_id, count(*) AS copies FROM acc GROUP BY kind, title)
SELECT w.kind, w.title, w.title_id, max(a.fetched_at) AS fetched_at, w.copies
FROM win w JOIN acc a ON a.kind = w.kind AND a.title = w.title AND a.title_id = w.title_id
GROUP BY w.kind, w.title, w.title_id, w.copies
"""

TITLE_QUALITY_REPORT = f"""
WITH t AS (SELECT coalesce(CASE WHEN reason IS NULL THEN kind END, 'rejected') AS kind, title
           FROM ({TYPED_RAW.replace('{source}', 'raw_titles')}) x)
SELECT kind, count(*) AS input_rows,
  CASE WHEN kind = 'rejected' THEN 0 ELSE count(DISTINCT title) END AS kept,
  CASE WHEN kind = 'rejected' THEN count(*) ELSE 0 END AS rejected,
  CASE WHEN kind = 'rejected' THEN 0 ELSE count(*) - count(DISTINCT title) END AS duplicates
FROM t GROUP BY kind
"""

CLASSIFY_TITLE_KINDS = f"""
SELECT title_id, year_label, coalesce({_KIND}, 'unknown') AS kind FROM (
  SELECT {_strip('title_id')} AS title_id, {_LABEL} AS year_label FROM raw_titles)
"""

NORMALIZE_YEARS = f"""
SELECT title_id, year_label, kind, {_YEAR} AS year, {_END} AS end_year
FROM ({CLASSIFY_TITLE_KINDS})
"""

NORMALIZE_RUNTIMES = f"""
SELECT {_strip('title_id')} AS title_id, {_strip('runtime')} AS runtime,
       {_runtime(_strip('runtime'))} AS runtime_mins FROM raw_titles
"""

NORMALIZE_COUNTS = f"""
SELECT {_strip('title_id')} AS title_id, {_count(_strip('votes'))} AS votes_int,
       coalesce(meta_score, 0) AS meta_score_int, coalesce(score, 0) AS score_filled FROM raw_titles
"""

FILL_MISSING_TEXT = f"""
SELECT {_strip('title_id')} AS title_id, {_na('country')} AS country, {_na('language')} AS language,
       {_na('genre')} AS genre, {_na('director')} AS director, {_na('stars')} AS stars FROM raw_titles
"""

MASK_PLOT_PLACEHOLDERS = f"""
SELECT {_strip('title_id')} AS title_id,
  CASE WHEN description IS NULL OR contains(description, 'Add a Plot') THEN 'NA'
       ELSE {_strip('description')} END AS description_out FROM raw_titles
"""

STRIP_TEXT_COLUMNS = f"""
SELECT {_strip('title_id')} AS title_id, {_strip('title')} AS title, {_LABEL} AS year,
       {_strip('genre')} AS genre, {_strip('runtime')} AS runtime,
       {_strip('description')} AS description FROM raw_titles
"""

FILTER_GENRE_TERM = f"""
SELECT title_id, kind, title, genre FROM ({CURATED_TITLES}) WHERE contains(lower(genre), 'drama')
"""

COMPLETE_CASES = f"""
SELECT title_id, title, year, runtime_mins, meta_score, votes, score FROM ({CURATED_TITLES})
WHERE kind = 'movie' AND score <> 0 AND runtime_mins <> 0 AND meta_score <> 0 AND votes <> 0
"""

# Genre text -> terms, in DuckDB: split at white space, drop stop words, split at punctuation.
_TERMS = f"""
SELECT kind, title_id, t2 AS term FROM (
  SELECT kind, title_id, unnest(regexp_split_to_array(t1, '[[:punct:]]+')) AS t2 FROM (
    SELECT kind, title_id, unnest(regexp_split_to_array(lower(genre), '[' || {_WS} || ']')) AS t1
    FROM ({CURATED_TITLES})
  ) WHERE t1 <> '' AND t1 NOT IN ('na', 'short')
) WHERE length(t2) > 1
"""

GENRE_TERM_FREQUENCIES = f"""
SELECT kind, term, count(*) AS frequency FROM ({_TERMS}) GROUP BY kind, term
"""

TOP_GENRE_TERMS = f"""
SELECT kind, genre_rank, term, frequency FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY kind ORDER BY frequency DESC, term) AS INTEGER)
         AS genre_rank FROM ({GENRE_TERM_FREQUENCIES})
) WHERE genre_rank <= 3
"""

GENRE_WORD_WEIGHTS = f"""
SELECT kind, word_rank, term, frequency, frequency / max(frequency) OVER (PARTITION BY kind) AS weight
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY kind ORDER BY frequency DESC, term) AS INTEGER)
         AS word_rank FROM ({GENRE_TERM_FREQUENCIES})
) WHERE word_rank <= 100
"""

LEMMATIZE_TERMS = f"""
WITH f AS ({GENRE_TERM_FREQUENCIES}),
lem AS (SELECT DISTINCT term AS word, left(term, length(term) - 1) AS lemma FROM f WHERE suffix(term, 's'))
SELECT kind, coalesce(lemma, term) AS term, sum(frequency) AS frequency
FROM f LEFT JOIN lem ON f.term = lem.word GROUP BY kind, coalesce(lemma, term)
"""

YEARLY_AVERAGE_VOTES = f"""
SELECT kind, year, count(*) AS titles, avg(votes) AS avgvotes FROM ({CURATED_TITLES})
WHERE votes > 0 GROUP BY kind, year
"""

_TRENDS = f"""
WITH t AS ({CURATED_TITLES}), top AS ({TOP_GENRE_TERMS})
SELECT t.kind, r.genre_rank, r.term AS genre, t.year, avg(t.votes) AS avgvotes
FROM t JOIN top r ON r.kind = t.kind
WHERE t.votes > 0 AND {{membership}}
GROUP BY t.kind, r.genre_rank, r.term, t.year
"""

GENRE_TRENDS = _TRENDS.replace("{membership}", (
    "NOT EXISTS (SELECT 1 FROM top q WHERE q.kind = t.kind AND q.genre_rank <= r.genre_rank "
    "AND NOT contains(lower(t.genre), q.term))"))

GENRE_TRENDS_SEPARATE = _TRENDS.replace("{membership}", "contains(lower(t.genre), r.term)")

TOP_VOTED_TITLES = f"""
SELECT CAST(row_number() OVER (ORDER BY votes DESC, title_id, title) AS INTEGER) AS position,
       title_id, title, year, votes, score
FROM ({CURATED_TITLES}) WHERE kind = 'movie' ORDER BY votes DESC, title_id, title LIMIT 10
"""

RANK_TITLES_BY_YEAR_SCORE = f"""
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY year, score DESC, title_id, title) AS position,
       title_id, year, score FROM ({CURATED_TITLES})
"""

CAP_MODEL_INPUT = f"""
SELECT kind, position, title_id, description FROM (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY year, score DESC, title_id, title) AS position
  FROM ({CURATED_TITLES})) WHERE position <= 1000
"""

TITLE_VOTE_HISTORY = f"""
WITH r AS (SELECT DISTINCT title_id, fetched_at, votes FROM ({TYPED_RAW.replace('{source}', 'raw_titles')}) x
           WHERE reason IS NULL),
f AS (SELECT title_id, count(DISTINCT fetched_at) AS fetches, min(fetched_at) AS first_at,
             max(fetched_at) AS last_at FROM r GROUP BY title_id)
SELECT *, last_votes - first_votes AS change FROM (
  SELECT f.title_id, f.fetches, f.first_at, f.last_at,
    (SELECT max(votes) FROM r WHERE r.title_id = f.title_id AND r.fetched_at = f.first_at) AS first_votes,
    (SELECT max(votes) FROM r WHERE r.title_id = f.title_id AND r.fetched_at = f.last_at) AS last_votes
  FROM f)
"""

CURATE_HOLDOUT_TITLES = f"""
SELECT title_id, title, year, genre, runtime_mins, country, language, score, meta_score, votes,
       director, stars, description, image FROM ({curated_from('holdout_titles')}) WHERE kind = 'movie'
"""

CONFORM_LEGACY_TITLES = """
SELECT legacy_id AS source_id, CAST(NULL AS VARCHAR) AS title_id, movie AS title, year, genre, runtime,
  CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS language, score,
  CAST(trunc(meta_score) AS INTEGER) AS meta_score, votes, director, stars, description, image
FROM legacy_titles
"""

CURATE_LEGACY_TITLES = f"""
WITH typed AS ({TYPED_RAW.replace('fetched_at', 'source_id').replace(
    '{source}', '(' + CONFORM_LEGACY_TITLES + ')')})
SELECT source_id AS legacy_id, kind, title, year, end_year, genre, runtime_mins, score, meta_score,
       votes, description FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, title ORDER BY source_id) AS rn
  FROM typed WHERE reason IS NULL) WHERE rn = 1
"""

VALIDATE_RAW_TITLES = f"""
WITH r AS (
  SELECT {_strip('title_id')} AS tid, score, {_strip('votes')} AS v, {_strip('runtime')} AS rt
  FROM raw_titles),
flags AS (
  SELECT NOT coalesce(regexp_matches(tid, '^tt[0-9]{{7,}}$'), false) AS bad_id,
    coalesce(score < 0 OR score > 10, false) AS bad_score,
    coalesce(NOT regexp_matches(replace(v, ',', ''), '^[0-9]+$'), false) AS bad_votes,
    coalesce(rt <> 'NA' AND NOT regexp_matches(rt, '^[0-9][0-9,]* min$'), false) AS bad_runtime
  FROM r),
rej AS (SELECT count(*) AS n FROM ({TYPED_RAW.replace('{source}', 'raw_titles')}) x WHERE reason IS NOT NULL),
tot AS (SELECT count(*) AS rows, count(*) FILTER (bad_id) AS bad_id, count(*) FILTER (bad_score) AS bad_score,
               count(*) FILTER (bad_votes) AS bad_votes, count(*) FILTER (bad_runtime) AS bad_runtime
        FROM flags)
SELECT 'bad_id' AS "check", bad_id AS failed, rows FROM tot
UNION ALL SELECT 'bad_score', bad_score, rows FROM tot
UNION ALL SELECT 'bad_votes', bad_votes, rows FROM tot
UNION ALL SELECT 'bad_runtime', bad_runtime, rows FROM tot
UNION ALL SELECT 'bad_year', (SELECT n FROM rej), rows FROM tot
"""

ORACLES = {
    "strip_text_columns": STRIP_TEXT_COLUMNS,
    "classify_title_kinds": CLASSIFY_TITLE_KINDS,
    "normalize_years": NORMALIZE_YEARS,
    "normalize_runtimes": NORMALIZE_RUNTIMES,
    "normalize_counts": NORMALIZE_COUNTS,
    "fill_missing_text": FILL_MISSING_TEXT,
    "mask_plot_placeholders": MASK_PLOT_PLACEHOLDERS,
    "curate_titles": CURATED_TITLES,
    "curate_holdout_titles": CURATE_HOLDOUT_TITLES,
    "title_rejects": TITLE_REJECTS,
    "title_quality_report": TITLE_QUALITY_REPORT,
    "dedup_titles": DEDUP_TITLES,
    "conform_legacy_titles": CONFORM_LEGACY_TITLES,
    "curate_legacy_titles": CURATE_LEGACY_TITLES,
    "validate_raw_titles": VALIDATE_RAW_TITLES,
    "filter_genre_term": FILTER_GENRE_TERM,
    "complete_cases": COMPLETE_CASES,
    "title_vote_history": TITLE_VOTE_HISTORY,
    "genre_term_frequencies": GENRE_TERM_FREQUENCIES,
    "lemmatize_terms": LEMMATIZE_TERMS,
    "top_genre_terms": TOP_GENRE_TERMS,
    "genre_word_weights": GENRE_WORD_WEIGHTS,
    "yearly_average_votes": YEARLY_AVERAGE_VOTES,
    "genre_trends": GENRE_TRENDS,
    "genre_trends_separate": GENRE_TRENDS_SEPARATE,
    "top_voted_titles": TOP_VOTED_TITLES,
    "rank_titles_by_year_score": RANK_TITLES_BY_YEAR_SCORE,
    "cap_model_input": CAP_MODEL_INPUT,
}
