"""Column helpers for whole texts: words, ASCII lower case and values computed once per row."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.config import checkpoint_root, table_path

BLANKS = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Later steps neither repeat the work behind ``df`` nor depend on the
    executors that did it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An array that a higher-order function reads at many positions would
    otherwise be built anew for every position.
    """
    return F.transform(F.array(value), body)[0]


def sums_before(values: Column, width: int = 64) -> Column:
    """For every number of an array, the sum of those before it.

    Sums of blocks come first, so that a long array isn't added up anew for every place.
    """
    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda a, b: a + b)

    def sums(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(width))
        blocks = lambda found: F.transform(found, lambda _, i: total(F.slice(found, 1, i)))
        block = lambda i: F.floor(i / width).cast("int")
        return let(let(F.transform(starts, lambda at: total(F.slice(numbers, at, width))), blocks), lambda before: F.transform(
            numbers, lambda _, i: before[block(i)] + total(F.slice(numbers, block(i) * width + 1, i % width))))

    return let(values, sums)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separators: str = BLANKS) -> Column:
    """The non-empty pieces between ``separators``; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def broadcast_if_small(rows: DataFrame, limit: int = 500_000) -> DataFrame:
    """A broadcast hint for saved, narrow ``rows`` if there are at most ``limit``; else Spark shuffles."""
    return F.broadcast(rows) if rows.count() <= limit else rows
