"""Readers for the landed raw files, the pending feeds and their JSON bodies.

The landed data comes as tables with one document per row: ``raw_game_files``
and ``raw_play_files`` (``path``, ``body``), and the two pending feeds
``scoreboard_feed`` (``feed_date``, ``fetched_at``, ``body``) and
``summary_feed`` (``game_id``, ``fetched_at``, ``body``). A source directory
holds each table as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.parse import path_stamp
from huddle.sources.schemas import RAW_GAMES_DDL, RAW_PLAYS_DDL, SCOREBOARD_RESPONSE_DDL

RAW_GAME_FILES = "raw_game_files"
RAW_PLAY_FILES = "raw_play_files"
SCOREBOARD_FEED = "scoreboard_feed"
SUMMARY_FEED = "summary_feed"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def raw_game_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, RAW_GAME_FILES)


def raw_play_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, RAW_PLAY_FILES)


def scoreboard_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SCOREBOARD_FEED)


def summary_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SUMMARY_FEED)


def json_document(body: Column | str, fields: str) -> Column:
    """A body as one JSON object with these fields, or NULL if it is anything else.

    The parser alone would accept text behind an object. Read as the first of two
    items of an array, of which the second is a mark, any other text fails: it
    gives more items, or closes the array before the mark.
    """
    items = F.from_json(F.concat(F.lit("["), body, F.lit(',{"~end":"1"}]')), f"ARRAY<STRUCT<{fields}, `~end`: STRING>>")
    end = lambda found, at: F.get(found, at).getField("~end")
    whole = lambda found: (F.size(found) == 2) & end(found, 0).isNull() & (end(found, 1) == "1")
    # The filter names the parsed items once, so that each body is parsed once.
    return F.get(F.get(F.filter(F.array(items), whole), 0), 0)


def parse_game_documents(files: DataFrame) -> DataFrame:
    """Landed scoreboard files → (path, stamp, doc) with ``doc`` parsed by the envelope schema.

    ``stamp`` is the landing time: the last file stamp in the path, as a UTC
    timestamp. Anything but one JSON object gives a NULL ``doc``.
    """
    return files.select(
        "path",
        path_stamp("path").alias("stamp"),
        json_document("body", RAW_GAMES_DDL).alias("doc"),
    )


def parse_play_documents(files: DataFrame) -> DataFrame:
    """Landed summary files → (path, stamp, doc) parsed by the summary schema."""
    return files.select(
        "path",
        path_stamp("path").alias("stamp"),
        json_document("body", RAW_PLAYS_DDL).alias("doc"),
    )


def parse_scoreboard_responses(feed: DataFrame) -> DataFrame:
    """Pending scoreboard responses → the envelope layout of landed scoreboards.

    A response lists its events at the top level; wrapping its ``events`` as
    ``scoreboard_response.events`` lets the landed-file curation rules apply.
    The stamp of a response is its ``fetched_at`` time.
    """
    parsed = json_document("body", SCOREBOARD_RESPONSE_DDL)
    return feed.select(
        F.lit(None).cast("string").alias("path"),
        F.col("fetched_at").alias("stamp"),
        F.struct(
            F.lit(None).cast("string").alias("requested_date_range"),
            F.lit(None).cast("string").alias("max_games_requested"),
            F.struct(parsed.getField("events").alias("events")).alias("scoreboard_response"),
        ).alias("doc"),
    )


def parse_summary_responses(feed: DataFrame) -> DataFrame:
    """Pending summary responses → (path, stamp, doc), stamped by fetch time."""
    return feed.select(
        F.lit(None).cast("string").alias("path"),
        F.col("fetched_at").alias("stamp"),
        json_document("body", RAW_PLAYS_DDL).alias("doc"),
    )
