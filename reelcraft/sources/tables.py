"""Readers of the catalogue's input tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelcraft.config import table_path
from reelcraft.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet input table, binding its declared schema.

    Binding the schema (instead of trusting the file footer) keeps column
    types stable across batches and lets Catalyst prune columns and push
    filters straight into the Parquet scan.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def write_stored(df: DataFrame, name: str, source: str, options: dict[str, str | None], folder: str) -> None:
    """Store a table by name in a file format, as a new subfolder of ``folder``."""
    df.write.format(source).options(**options).mode("errorifexists").save(f"{folder}/{name}")


def read_stored(spark: SparkSession, name: str, source: str, options: dict[str, str | None],
                folder: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """A stored table by name, through any source format; ``options`` go to the source unchanged.

    File formats find the table as a subfolder of ``folder``. Without a folder,
    the source gets the name as its ``table`` option. Formats that don't keep
    column types need a ``schema``.
    """
    reader = spark.read.format(source).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{folder}/{name}") if folder else reader.option("table", name).load()


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a Parquet folder or file, optionally under a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
