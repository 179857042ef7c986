"""Reference SQL (DuckDB dialect) for the rating, critic-feed, API-cache and dump-header jobs.

Each statement reads the input tables registered as views under their own
names and states what the matching job returns.
"""

from __future__ import annotations

from reelcraft.plans.catalog_sql import CURATED_TITLES

LATEST_USER_RATINGS = """
WITH d AS (SELECT DISTINCT user_id, movie_id, rated_at, rating FROM user_ratings WHERE rating IS NOT NULL)
SELECT user_id, movie_id, rating, rated_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS versions FROM d)
WHERE rn = 1
"""

MOVIE_RATING_STATS = f"""
SELECT movie_id, count(*) AS raters, avg(rating) AS avg_rating, min(rating) AS min_rating,
       max(rating) AS max_rating FROM ({LATEST_USER_RATINGS}) GROUP BY movie_id
"""

MOST_RATED_MOVIES = f"""
SELECT CAST(row_number() OVER (ORDER BY raters DESC, movie_id) AS INTEGER) AS position, movie_id, raters,
       avg_rating FROM ({MOVIE_RATING_STATS}) ORDER BY raters DESC, movie_id LIMIT 20
"""

MONTHLY_RATING_ACTIVITY = """
WITH d AS (SELECT DISTINCT user_id, movie_id, rated_at, rating FROM user_ratings WHERE rating IS NOT NULL)
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS events,
       count(DISTINCT user_id) AS users, avg(rating) AS avg_rating FROM d GROUP BY 1
"""

USER_RATING_PROFILE = f"""
SELECT user_id, count(*) AS movies, avg(rating) AS avg_rating, stddev_samp(rating) AS stddev_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at FROM ({LATEST_USER_RATINGS}) GROUP BY user_id
"""

KIND_RATING_STATS = f"""
WITH t AS (SELECT kind, try_cast(nullif(regexp_extract(title_id, '^tt([0-9]+)$', 1), '') AS BIGINT) AS movie_id
           FROM ({CURATED_TITLES}))
SELECT t.kind, count(*) AS ratings, count(DISTINCT r.movie_id) AS movies, avg(r.rating) AS avg_rating
FROM ({LATEST_USER_RATINGS}) r JOIN t ON t.movie_id = r.movie_id GROUP BY t.kind
"""

_MEASURES = "audience_average, audience_percent, audience_ratings, critic_average, critic_percent"

LOAD_CRITIC_RATINGS = f"""
SELECT title_id, critic_site_id, {_MEASURES}, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY title_id, critic_site_id ORDER BY updated_at DESC,
    audience_average NULLS FIRST, audience_percent NULLS FIRST, audience_ratings NULLS FIRST,
    critic_average NULLS FIRST, critic_percent NULLS FIRST) AS rn
  FROM critic_ratings WHERE title_id IS NOT NULL AND critic_site_id IS NOT NULL)
WHERE rn = 1
"""

CRITIC_VS_USER_SCORES = f"""
WITH p AS (SELECT t.kind, t.score, c.critic_average FROM ({CURATED_TITLES}) t
           JOIN ({LOAD_CRITIC_RATINGS}) c ON c.title_id = t.title_id
           WHERE t.score > 0 AND c.critic_average IS NOT NULL)
SELECT kind, count(*) AS pairs, avg(score) AS avg_score, avg(critic_average) AS avg_critic,
  CASE WHEN count(*) >= 2 AND var_samp(score) > 0 AND var_samp(critic_average) > 0
       THEN corr(score, critic_average) END AS correlation
FROM p GROUP BY kind
"""

_STATUS = """
SELECT title_id, fetched_at,
  CASE WHEN resp = 'True' THEN 'ok'
       WHEN resp = 'False' AND err = 'Error getting data.' THEN 'not_found'
       WHEN err = 'Request limit reached!' THEN 'rate_limited'
       ELSE 'error' END AS status, genre, plot, awards
FROM (
  SELECT title_id, fetched_at,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.Response') END AS resp,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.Error') END AS err,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.Genre') END AS genre,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.Plot') END AS plot,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.Awards') END AS awards
  FROM api_responses)
"""

CLASSIFY_API_RESPONSES = f"""
SELECT title_id, fetched_at, status, status IN ('ok', 'not_found') AS final FROM ({_STATUS})
"""

EXTRACT_API_ENRICHMENT = f"""
SELECT title_id, fetched_at, string_split(genre, ', ') AS genres, plot, awards FROM ({_STATUS})
WHERE status = 'ok'
"""

LATEST_LOOKUP_STATUS = f"""
WITH s AS ({_STATUS})
SELECT title_id, status, fetched_at, answered FROM (
  SELECT title_id, status, fetched_at,
    row_number() OVER (PARTITION BY title_id ORDER BY fetched_at DESC,
      CASE status WHEN 'ok' THEN 0 WHEN 'not_found' THEN 1 WHEN 'rate_limited' THEN 2 ELSE 3 END) AS rn,
    bool_or(status IN ('ok', 'not_found')) OVER (PARTITION BY title_id) AS answered
  FROM s)
WHERE rn = 1
"""

LOOKUP_STATUS_SUMMARY = f"""
SELECT status, count(*) AS responses, count(DISTINCT title_id) AS titles FROM ({_STATUS}) GROUP BY status
"""

LATEST_PAGE_FETCHES = """
WITH best AS (
  SELECT url, page_id, fetched_at FROM (
    SELECT url, page_id, fetched_at,
      row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM web_pages WHERE html IS NOT NULL) WHERE rn = 1),
n AS (SELECT url, count(*) AS fetches FROM web_pages GROUP BY url)
SELECT n.url, n.fetches, best.page_id, best.fetched_at FROM n LEFT JOIN best ON best.url = n.url
"""

_ENTITY_LINES = """
SELECT line_no, x, json_valid(x) AND json_type(x) = 'OBJECT' AS valid FROM (
  SELECT line_no, regexp_replace(line, ',$', '') AS x FROM entity_dump WHERE length(line) > 1)
"""

PARSE_ENTITY_DUMP = f"""
SELECT line_no, CASE WHEN valid THEN json_extract_string(x, '$.id') END AS entity_id, valid
FROM ({_ENTITY_LINES})
"""

ENTITY_HEADERS = f"""
SELECT json_extract_string(x, '$.id') AS entity_id,
       json_extract_string(x, '$.labels.en.value') AS label,
       json_extract_string(x, '$.sitelinks.enwiki.title') AS enwiki_title
FROM ({_ENTITY_LINES}) WHERE valid AND json_extract_string(x, '$.id') IS NOT NULL
"""

BUILD_LABEL_MAP = f"""
SELECT entity_id AS wikidata_id, label FROM ({ENTITY_HEADERS}) WHERE label IS NOT NULL
"""

ORACLES = {
    "latest_user_ratings": LATEST_USER_RATINGS,
    "movie_rating_stats": MOVIE_RATING_STATS,
    "most_rated_movies": MOST_RATED_MOVIES,
    "monthly_rating_activity": MONTHLY_RATING_ACTIVITY,
    "user_rating_profile": USER_RATING_PROFILE,
    "kind_rating_stats": KIND_RATING_STATS,
    "load_critic_ratings": LOAD_CRITIC_RATINGS,
    "critic_vs_user_scores": CRITIC_VS_USER_SCORES,
    "classify_api_responses": CLASSIFY_API_RESPONSES,
    "extract_api_enrichment": EXTRACT_API_ENRICHMENT,
    "latest_lookup_status": LATEST_LOOKUP_STATUS,
    "lookup_status_summary": LOOKUP_STATUS_SUMMARY,
    "parse_entity_dump": PARSE_ENTITY_DUMP,
    "entity_headers": ENTITY_HEADERS,
    "build_label_map": BUILD_LABEL_MAP,
}
