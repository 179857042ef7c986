"""Small input tables that tests write, with nulls in all columns that they don't name."""

from __future__ import annotations

from reelcraft.schemas import TABLE_SCHEMAS


def write_tables(spark, folder, **tables: list[dict]) -> str:
    """Write each table, given as rows of named values, to ``folder``; returns the folder's path."""
    for name, rows in tables.items():
        schema = TABLE_SCHEMAS[name]
        values = [tuple(row.get(column) for column in schema.names) for row in rows]
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
