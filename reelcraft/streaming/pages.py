"""Streaming card extraction from stored pages as they land.

Extraction is a stateless projection of each page, so the append-only
Parquet file sink with a checkpoint gives every (page_id, position) exactly
once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcraft.operators import pages
from reelcraft.schemas import WEB_PAGES
from reelcraft.streaming.common import file_stream, run_until_drained

CARD_COLUMNS = ["page_id", "position", "title_id", "title", "year_label", "votes"]


def run_card_stream(spark: SparkSession, landing: str, out_dir: str, max_files: int | None = None) -> None:
    stream = file_stream(spark, landing, WEB_PAGES, max_files)
    cards = pages.extract_listing_cards(stream).select(*CARD_COLUMNS)
    run_until_drained(cards.writeStream.format("parquet").option("path", f"{out_dir}/cards")
                      .option("checkpointLocation", f"{out_dir}/_checkpoints/cards").outputMode("append"))


def streamed_cards(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/cards").select(*CARD_COLUMNS)
