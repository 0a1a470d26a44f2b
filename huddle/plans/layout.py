"""Storage layout maintenance: day-range backfills and re-layout of the plays.

``backfill_game_days`` recomputes the games of a range of days and replaces
exactly those ``dt`` partitions with dynamic partition overwrite; all other
partitions keep their files. ``relayout_plays`` rewrites the curated plays
partitioned by day only, range-partitioned on (dt, game_id) so that a busy day
is split over several balanced files, each sorted by game and sequence.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.curate import CURATED_GAMES_SQL, CURATED_PLAYS_SQL, curate_games
from huddle.plans.curation import build_curated_root
from huddle.session import configure
from huddle.sources.curated import read_games, read_plays
from huddle.sources.schemas import GAMES_SCHEMA, PLAY_COLUMNS, PLAYS_SCHEMA
from huddle.sources.storage import CURATED_GAMES, CURATED_PLAYS, delete, join
from huddle.sources.tables import parse_game_documents, raw_game_files


def backfill_game_days(spark: SparkSession, root: str, recomputed: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Replace the dt partitions in [lo, hi] of the games table with recomputed rows."""
    configure(spark)
    path = join(root, CURATED_GAMES)
    existing_days = {
        r.dt for r in read_games(spark, root).where(F.col("dt").between(lo, hi)).select("dt").distinct().collect()
    }
    fresh = recomputed.where(F.col("dt").between(F.lit(lo), F.lit(hi))).select(
        *[f.name for f in GAMES_SCHEMA.fields]
    ).checkpoint(eager=True)
    (
        fresh.hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )
    written = {r.dt for r in fresh.select("dt").distinct().collect()}
    for day in sorted(existing_days - written):
        delete(spark, join(path, f"dt={day.isoformat()}"))
    return read_games(spark, root)


def relayout_plays(spark: SparkSession, plays: DataFrame, path: str) -> DataFrame:
    """Rewrite plays partitioned by dt only, ordered by game and sequence within each day."""
    (
        plays.select(*PLAY_COLUMNS)
        .repartitionByRange("dt", "game_id")
        .sortWithinPartitions("dt", "game_id", "play_sequence")
        .write.mode("overwrite")
        .partitionBy("dt")
        .parquet(path)
    )
    return spark.read.schema(PLAYS_SCHEMA).parquet(path).select(*PLAY_COLUMNS)


BACKFILL_FROM = dt.date(2024, 10, 1)
BACKFILL_TO = dt.date(2024, 11, 30)


def backfill_game_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill October and November of the season over a freshly curated games table."""
    root = build_curated_root(spark, source_dir, "backfill")
    recomputed = curate_games(parse_game_documents(raw_game_files(spark, source_dir)))
    games = backfill_game_days(spark, root, recomputed, BACKFILL_FROM, BACKFILL_TO)
    return games.select("game_id", "game_date", "dt", "winner_team")


def relayout_plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    # The new layout is made from any other; plain files are the cheapest to write.
    root = build_curated_root(spark, source_dir, "relayout", ())
    # The plays are read and rewritten at the same path: materialise them first.
    current = read_plays(spark, root).checkpoint(eager=True)
    out = relayout_plays(spark, current, join(root, CURATED_PLAYS))
    return out.select("game_id", "play_id", "dt", "play_sequence", "momentum_score")


# Reference SQL (DuckDB): the rows both jobs must leave in storage.

BACKFILL_GAME_DAYS_SQL = f"SELECT game_id, game_date, dt, winner_team FROM ({CURATED_GAMES_SQL})"

RELAYOUT_PLAYS_SQL = f"SELECT game_id, play_id, dt, play_sequence, momentum_score FROM ({CURATED_PLAYS_SQL})"
