"""Column expressions that read kind, years, runtime and counts out of raw title text.

All of them are built-in expressions (``contains``, ``rlike``,
``regexp_extract``, ``try_cast``) so that curation stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcraft.functions.text import WS_CLASS

# Optional leading disambiguation token such as "(I) " or "(II) ".
_PREFIX = r"^(\(\S*\) )?"
MOVIE_PATTERN = _PREFIX + r"\(\d{4}\)"
SERIES_RANGE_PATTERN = _PREFIX + r"\(\d{4}.*\d{4}\)"
SERIES_OPEN_PATTERN = _PREFIX + r"\(\d{4}[^a-zA-Z]* \)"
YEAR_PATTERN = r"\((\d{4})"
END_YEAR_PATTERN = r"\(\d{4}[^0-9)]*(\d{4})"

# Text markers of the five minor kinds, in the order they are tested.
KIND_MARKERS = [
    ("Video Game", "video_game"),
    ("TV Movie", "tv_movie"),
    ("Video)", "video"),
    ("TV Special", "tv_special"),
    ("TV Short", "tv_short"),
]


def kind_of(label: Column) -> Column:
    """Exactly one kind per year label, first match wins; null when none matches."""
    expr = None
    for marker, kind in KIND_MARKERS:
        cond = label.contains(marker)
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return (
        expr.when(label.rlike(MOVIE_PATTERN), "movie")
        .when(label.rlike(SERIES_RANGE_PATTERN) | label.rlike(SERIES_OPEN_PATTERN), "tv_series")
    )


def release_year(label: Column) -> Column:
    """The first four digits that directly follow a '('; null when there are none."""
    digits = F.regexp_extract(label, YEAR_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def end_year(label: Column, kind: Column) -> Column:
    """Second year of a series range, 0 for an open range, null for other kinds."""
    digits = F.regexp_extract(label, END_YEAR_PATTERN, 1)
    return F.when(kind == "tv_series",
                  F.when(digits != "", digits.try_cast("int")).otherwise(F.lit(0)))


def runtime_minutes(runtime: Column) -> Column:
    """'1,020 min' -> 1020; text without 'min' or not a whole number -> 0."""
    bare = F.regexp_replace(runtime, f"min|,|[{WS_CLASS}]", "")
    return F.when(runtime.contains("min"), F.coalesce(bare.try_cast("int"), F.lit(0))).otherwise(F.lit(0))


def count_value(text: Column) -> Column:
    """Thousands separators removed and read as an integer; missing or bad -> 0."""
    return F.coalesce(F.replace(text, F.lit(","), F.lit("")).try_cast("int"), F.lit(0))
