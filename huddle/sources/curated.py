"""Writers and readers of the curated games and plays datasets.

Writes replace the whole dataset (static overwrite), as a refresh does.
Before writing, rows are rebalanced on the partition columns: adaptive
execution then sizes the write tasks (splitting a large day, merging small
ones) while keeping each partition folder to few files.

Reads always declare the schema: partition values such as game id '007'
stay text, and NULL partition values come back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.sources.schemas import GAME_COLUMNS, GAMES_SCHEMA, PLAY_COLUMNS, PLAYS_SCHEMA
from huddle.sources.storage import CURATED_GAMES, CURATED_PLAYS, MANY_FILES, join, mounted, write_folders

PLAY_PARTITIONS: tuple[str, ...] = ("dt", "game_id")


def write_games(games: DataFrame, root: str) -> str:
    path = join(root, CURATED_GAMES)
    (
        games.select(*GAME_COLUMNS)
        .hint("rebalance", "dt")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="static", **MANY_FILES)
        .partitionBy("dt")
        .parquet(path)
    )
    return path


def write_plays(plays: DataFrame, root: str, partitions: tuple[str, ...] = PLAY_PARTITIONS) -> str:
    path = join(root, CURATED_PLAYS)
    if "game_id" in partitions and mounted(plays.sparkSession, root):
        write_folders(plays.select(*PLAY_COLUMNS), path, partitions)
        return path
    (
        plays.select(*PLAY_COLUMNS)
        .hint("rebalance", *partitions)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="static", **MANY_FILES)
        .partitionBy(*partitions)
        .parquet(path)
    )
    return path


def read_games(spark: SparkSession, root: str) -> DataFrame:
    path = join(root, CURATED_GAMES)
    return spark.read.schema(GAMES_SCHEMA).parquet(path).select(*GAME_COLUMNS)


def read_plays(spark: SparkSession, root: str) -> DataFrame:
    path = join(root, CURATED_PLAYS)
    return spark.read.schema(PLAYS_SCHEMA).parquet(path).select(*PLAY_COLUMNS)


def empty_games(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], GAMES_SCHEMA)


def empty_plays(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PLAYS_SCHEMA)
