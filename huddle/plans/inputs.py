"""Inputs shared by the jobs: the curated games and plays of a source directory.

These build the curation plans lazily; nothing is computed until a job acts.
Analyses over them therefore fuse with curation into one Spark plan, so
Catalyst prunes the curated columns an analysis does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.operators.curate import curate_games, curate_plays, game_candidates, play_candidates
from huddle.session import configure
from huddle.sources.tables import (
    parse_game_documents,
    parse_play_documents,
    raw_game_files,
    raw_play_files,
)


def curated_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated games of the landed scoreboard files in ``source_dir``."""
    configure(spark)
    return curate_games(parse_game_documents(raw_game_files(spark, source_dir)))


def curated_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated plays of the landed summary files in ``source_dir``."""
    configure(spark)
    return curate_plays(parse_play_documents(raw_play_files(spark, source_dir)))


def landed_game_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All game candidates (before dedup) of the landed scoreboard files."""
    configure(spark)
    return game_candidates(parse_game_documents(raw_game_files(spark, source_dir)))


def landed_play_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All play candidates (before dedup) of the landed summary files."""
    configure(spark)
    return play_candidates(parse_play_documents(raw_play_files(spark, source_dir)))
