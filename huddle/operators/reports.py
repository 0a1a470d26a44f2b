"""The result reports over the curated tables.

Each is an aggregate with a partial (map-side) and a final stage, followed by
a full sort; game_summary is a top-k, which Spark plans as
``TakeOrderedAndProject`` so no global sort of all games is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.curate import CURATED_GAMES_SQL, CURATED_PLAYS_SQL
from huddle.plans.inputs import curated_games, curated_plays

GAME_SUMMARY_COLUMNS = (
    "game_id", "game_date", "season", "week", "team1_name", "team2_name",
    "team1_score", "team2_score", "winner_team", "game_status",
)


def order_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Full descending sort of an aggregate, key ascending (NULLs last) on ties."""
    return df.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last())


def game_summary(games: DataFrame, n: int = 25) -> DataFrame:
    """The n earliest games: kickoff ascending, NULLs last, then game id as text."""
    return (
        games.select(*GAME_SUMMARY_COLUMNS)
        .orderBy(F.col("game_date").asc_nulls_last(), F.col("game_id").asc_nulls_last())
        .limit(n)
    )


def wins_by_team(games: DataFrame) -> DataFrame:
    """Games per exact winner name ('Tie' is a group), most first."""
    agg = games.groupBy("winner_team").agg(F.count(F.lit(1)).alias("wins"))
    return order_by_measure(agg, "wins", "winner_team")


def play_type_distribution(plays: DataFrame) -> DataFrame:
    """Curated plays per simplified class, most first."""
    agg = plays.groupBy("play_type_simple").agg(F.count(F.lit(1)).alias("play_count"))
    return order_by_measure(agg, "play_count", "play_type_simple")


def filter_scoring_plays(plays: DataFrame) -> DataFrame:
    """Plays flagged as scoring (false and NULL are dropped)."""
    return plays.where(F.col("scoring_play"))


def scoring_plays_by_game(plays: DataFrame) -> DataFrame:
    """Scoring plays per game, most first; games without one are absent."""
    agg = (
        filter_scoring_plays(plays)
        .groupBy("game_id")
        .agg(F.count(F.lit(1)).alias("scoring_plays"))
    )
    return order_by_measure(agg, "scoring_plays", "game_id")


def momentum_by_game(plays: DataFrame) -> DataFrame:
    """Total momentum per game over both teams, highest first (zero totals kept)."""
    agg = plays.groupBy("game_id").agg(
        F.sum("momentum_score").cast("bigint").alias("total_momentum")
    )
    return order_by_measure(agg, "total_momentum", "game_id")


def curated_counts(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Row counts of both curated tables in one row."""
    # One global aggregate over both inputs, flagged by origin: no join needed.
    flagged = games.select(F.lit(1).alias("g"), F.lit(0).alias("p")).unionByName(
        plays.select(F.lit(0).alias("g"), F.lit(1).alias("p"))
    )
    return flagged.agg(
        F.coalesce(F.sum("g"), F.lit(0)).cast("bigint").alias("total_games"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("total_plays"),
    )


# Jobs: each reads the landed files of a source directory.


def game_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_summary(curated_games(spark, source_dir))


def wins_by_team_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return wins_by_team(curated_games(spark, source_dir))


def play_type_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return play_type_distribution(curated_plays(spark, source_dir))


def scoring_plays_by_game_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring_plays_by_game(curated_plays(spark, source_dir))


def momentum_by_game_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return momentum_by_game(curated_plays(spark, source_dir))


def curated_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_counts(curated_games(spark, source_dir), curated_plays(spark, source_dir))


# Reference SQL (DuckDB) over the raw tables, for tests of the reports.

def _over_games(select: str) -> str:
    return f"WITH games AS ({CURATED_GAMES_SQL}) {select}"


def _over_plays(select: str) -> str:
    return f"WITH plays AS ({CURATED_PLAYS_SQL}) {select}"


GAME_SUMMARY_SQL = _over_games(
    "SELECT game_id, game_date, season, week, team1_name, team2_name, team1_score, team2_score, "
    "winner_team, game_status FROM games ORDER BY game_date ASC NULLS LAST, game_id ASC NULLS LAST LIMIT 25"
)
WINS_BY_TEAM_SQL = _over_games(
    "SELECT winner_team, COUNT(*)::BIGINT AS wins FROM games GROUP BY winner_team "
    "ORDER BY wins DESC, winner_team ASC NULLS LAST"
)
PLAY_TYPE_DISTRIBUTION_SQL = _over_plays(
    "SELECT play_type_simple, COUNT(*)::BIGINT AS play_count FROM plays GROUP BY play_type_simple "
    "ORDER BY play_count DESC, play_type_simple"
)
SCORING_PLAYS_BY_GAME_SQL = _over_plays(
    "SELECT game_id, COUNT(*)::BIGINT AS scoring_plays FROM plays WHERE scoring_play GROUP BY game_id "
    "ORDER BY scoring_plays DESC, game_id ASC NULLS LAST"
)
MOMENTUM_BY_GAME_SQL = _over_plays(
    "SELECT game_id, SUM(momentum_score)::BIGINT AS total_momentum FROM plays GROUP BY game_id "
    "ORDER BY total_momentum DESC, game_id ASC NULLS LAST"
)
CURATED_COUNTS_SQL = (
    f"SELECT (SELECT COUNT(*) FROM ({CURATED_GAMES_SQL}))::BIGINT AS total_games, "
    f"(SELECT COUNT(*) FROM ({CURATED_PLAYS_SQL}))::BIGINT AS total_plays"
)
