"""Declared schemas of every input table and of the per-kind catalogue layouts.

Every reader in the library binds these schemas explicitly instead of inferring
them, so a malformed file fails loudly or degrades to nulls instead of
silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
N = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The crawler's 14 raw columns, in batch-file order.
RAW_TITLE_COLUMNS = [
    ("title_id", S), ("title", S), ("year", S), ("genre", S), ("runtime", S),
    ("country", S), ("language", S), ("score", D), ("meta_score", N), ("votes", S),
    ("director", S), ("stars", S), ("description", S), ("image", S),
]
RAW_TITLE_CSV = _struct(*RAW_TITLE_COLUMNS)
RAW_TITLES = _struct(*RAW_TITLE_COLUMNS, ("batch", S), ("fetched_at", TS))

LEGACY_TITLES = _struct(
    ("legacy_id", L), ("movie", S), ("year", S), ("genre", S), ("runtime", S),
    ("score", D), ("meta_score", D), ("votes", S), ("director", S), ("stars", S),
    ("description", S), ("image", S),
)

WEB_PAGES = _struct(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S))
POSTER_STORE = _struct(("url", S), ("image_b64", S), ("fetched_at", TS))
PAGE_REDIRECTS = _struct(("redirect_id", L), ("url", S), ("target_url", S), ("fetched_at", TS))
CRITIC_RATINGS = _struct(
    ("title_id", S), ("critic_site_id", S), ("audience_average", D),
    ("audience_percent", D), ("audience_ratings", D), ("critic_average", D),
    ("critic_percent", D), ("updated_at", TS),
)
API_RESPONSES = _struct(("title_id", S), ("fetched_at", TS), ("payload", S))
ENTITY_DUMP = _struct(("line_no", L), ("line", S))
USER_RATINGS = _struct(("user_id", L), ("movie_id", L), ("rating", D), ("rated_at", TS))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "raw_titles": RAW_TITLES,
    "holdout_titles": RAW_TITLES,
    "legacy_titles": LEGACY_TITLES,
    "web_pages": WEB_PAGES,
    "poster_store": POSTER_STORE,
    "page_redirects": PAGE_REDIRECTS,
    "critic_ratings": CRITIC_RATINGS,
    "api_responses": API_RESPONSES,
    "entity_dump": ENTITY_DUMP,
    "user_ratings": USER_RATINGS,
}

# The curated titles table: one row per (kind, title).
TITLE_COLUMNS = [
    "title_id", "kind", "title", "year", "end_year", "genre", "runtime_mins",
    "country", "language", "score", "meta_score", "votes", "director", "stars",
    "description", "image",
]
TITLES = _struct(
    ("title_id", S), ("kind", S), ("title", S), ("year", N), ("end_year", N),
    ("genre", S), ("runtime_mins", N), ("country", S), ("language", S),
    ("score", D), ("meta_score", N), ("votes", N), ("director", S), ("stars", S),
    ("description", S), ("image", S),
)

KINDS = ["movie", "tv_series", "video_game", "tv_movie", "video", "tv_special", "tv_short"]

# Per-kind storage layouts of the keyed catalogue: the movie layout carries every
# column; series swap year for start/end years and drop the critic score; games
# have neither critic score nor runtime; the four minor kinds drop the critic score.
_MOVIE_LAYOUT = [
    ("title_id", S), ("title", S), ("year", N), ("genre", S), ("country", S),
    ("language", S), ("score", D), ("meta_score", N), ("votes", N), ("director", S),
    ("stars", S), ("description", S), ("image", S), ("runtime_mins", N),
]
_SERIES_LAYOUT = [
    ("title_id", S), ("title", S), ("genre", S), ("country", S), ("language", S),
    ("score", D), ("votes", N), ("director", S), ("stars", S), ("description", S),
    ("image", S), ("runtime_mins", N), ("start_year", N), ("end_year", N),
]
_GAME_LAYOUT = [
    ("title_id", S), ("title", S), ("year", N), ("genre", S), ("country", S),
    ("language", S), ("score", D), ("votes", N), ("director", S), ("stars", S),
    ("description", S), ("image", S),
]
_MINOR_LAYOUT = [c for c in _MOVIE_LAYOUT if c[0] != "meta_score"]

KIND_LAYOUTS: dict[str, T.StructType] = {
    "movie": _struct(*_MOVIE_LAYOUT),
    "tv_series": _struct(*_SERIES_LAYOUT),
    "video_game": _struct(*_GAME_LAYOUT),
    "tv_movie": _struct(*_MINOR_LAYOUT),
    "video": _struct(*_MINOR_LAYOUT),
    "tv_special": _struct(*_MINOR_LAYOUT),
    "tv_short": _struct(*_MINOR_LAYOUT),
}

# Keys of the catalogue tables (the hold-out movies share the movie layout).
TABLE_KEYS: dict[str, list[str]] = {
    **{k: ["title_id"] for k in KINDS},
    "holdout_movie": ["title_id"],
    "critic_ratings": ["title_id", "critic_site_id"],
}
