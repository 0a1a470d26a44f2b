"""Team-level analytics over the curated games (and plays, where joined).

A game row carries both sides; per-team measures turn each game into one row
per side with a generator (``inline`` of a two-element array), which needs no
shuffle, and then aggregate by team. Joins between plays and games first
reduce the plays to one row per game (or per turnover), so every join is
one-to-one or small-to-one on game id; adaptive execution turns it into a
broadcast join when the measured build side is under the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.curate import CURATED_GAMES_SQL, CURATED_PLAYS_SQL
from huddle.plans.inputs import curated_games, curated_plays
from huddle.session import fresh_root

FINAL = "Final"


def finished_games(games: DataFrame) -> DataFrame:
    """Games with status exactly 'Final', a season, both team ids and both scores."""
    return games.where(
        (F.col("game_status") == FINAL)
        & F.col("season").isNotNull()
        & F.col("team1_id").isNotNull()
        & F.col("team2_id").isNotNull()
        & F.col("team1_score").isNotNull()
        & F.col("team2_score").isNotNull()
    )


def two_team_games(games: DataFrame) -> DataFrame:
    """Games between two different, known teams."""
    return games.where(
        F.col("team1_id").isNotNull()
        & F.col("team2_id").isNotNull()
        & (F.col("team1_id") != F.col("team2_id"))
    )


def _side(team: str, opp: str, home: bool) -> Column:
    return F.struct(
        F.col(f"{team}_id").alias("team_id"),
        F.col(f"{opp}_id").alias("opponent_id"),
        F.lit(home).alias("is_home"),
        F.col(f"{team}_score").alias("points_for"),
        F.col(f"{opp}_score").alias("points_against"),
        F.col(f"{team}_name").alias("team_name"),
        F.col(f"{team}_abbr").alias("team_abbr"),
    )


def team_sides(games: DataFrame, *keep: str) -> DataFrame:
    """One row per side of each game: team, opponent, home flag and both scores."""
    sides = F.array(_side("team1", "team2", True), _side("team2", "team1", False))
    return games.select(*keep, F.inline(sides))


def _result(pf: Column, pa: Column) -> Column:
    return F.when(pf > pa, "W").when(pf < pa, "L").when(pf == pa, "T")


def team_standings(games: DataFrame) -> DataFrame:
    """Wins, losses, ties and win percentage per (season, team id) over finished games."""
    sides = team_sides(finished_games(games), "season")
    r = _result(F.col("points_for"), F.col("points_against"))
    agg = sides.groupBy("season", "team_id").agg(
        F.count(F.when(r == "W", 1)).alias("wins"),
        F.count(F.when(r == "L", 1)).alias("losses"),
        F.count(F.when(r == "T", 1)).alias("ties"),
    )
    games_col = F.col("wins") + F.col("losses") + F.col("ties")
    return agg.select(
        "season", "team_id", "wins", "losses", "ties",
        games_col.alias("games"),
        ((F.col("wins") + 0.5 * F.col("ties")) / games_col).alias("win_pct"),
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Record between every unordered pair of teams that met in finished games."""
    g = two_team_games(finished_games(games))
    a = F.least("team1_id", "team2_id")
    b = F.greatest("team1_id", "team2_id")
    winner = F.when(F.col("team1_score") > F.col("team2_score"), F.col("team1_id")).when(
        F.col("team2_score") > F.col("team1_score"), F.col("team2_id")
    )
    g = g.select(a.alias("team_a"), b.alias("team_b"), winner.alias("winner"))
    return g.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("winner") == F.col("team_a"), 1)).alias("a_wins"),
        F.count(F.when(F.col("winner") == F.col("team_b"), 1)).alias("b_wins"),
        F.count(F.when(F.col("winner").isNull(), 1)).alias("ties"),
    )


def points_for_against(games: DataFrame) -> DataFrame:
    """Points scored and allowed per (season, team id) over finished games."""
    sides = team_sides(finished_games(games), "season")
    agg = sides.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("points_for").cast("bigint").alias("points_for"),
        F.sum("points_against").cast("bigint").alias("points_against"),
    )
    return agg.select(
        "season", "team_id", "games", "points_for", "points_against",
        (F.col("points_for") - F.col("points_against")).alias("point_diff"),
        (F.col("points_for") / F.col("games")).alias("avg_points_for"),
    )


def team_game_log(games: DataFrame) -> DataFrame:
    """One row per team per game (long format) with the result of finished games."""
    g = games.where(F.col("game_id").isNotNull())
    sides = team_sides(g, "game_id", "game_date", "game_status").where(F.col("team_id").isNotNull())
    result = F.when(
        (F.col("game_status") == FINAL)
        & F.col("points_for").isNotNull()
        & F.col("points_against").isNotNull(),
        _result(F.col("points_for"), F.col("points_against")),
    )
    return sides.select(
        "game_id", "team_id", "opponent_id", "is_home", "game_date", "game_status",
        "points_for", "points_against", result.alias("result"),
    )


def season_week_summary(games: DataFrame) -> DataFrame:
    """Games, finished games, ties, points and mean winning margin per (season, week)."""
    final = (
        (F.col("game_status") == FINAL)
        & F.col("team1_score").isNotNull()
        & F.col("team2_score").isNotNull()
    )
    return games.groupBy("season", "week").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(final, 1)).alias("final_games"),
        F.count(F.when(final & (F.col("team1_score") == F.col("team2_score")), 1)).alias("ties"),
        F.coalesce(
            F.sum(F.when(final, F.col("team1_score") + F.col("team2_score"))), F.lit(0)
        ).cast("bigint").alias("total_points"),
        F.avg(F.when(final, F.abs(F.col("team1_score") - F.col("team2_score")))).alias("avg_margin"),
    )


def team_dimension(games: DataFrame) -> DataFrame:
    """One row per team id: latest name and abbreviation, games and date span.

    The latest appearance is picked with ``max_by`` on (has date, date, game
    id), an aggregate that combines map-side, so a team with very many games
    never gathers them in one task.
    """
    sides = team_sides(games, "game_id", "game_date").where(F.col("team_id").isNotNull())
    latest = F.struct(F.col("game_date").isNotNull(), F.col("game_date"), F.col("game_id"))
    agg = sides.groupBy("team_id").agg(
        F.max_by(F.struct("team_name", "team_abbr"), latest).alias("_latest"),
        F.countDistinct("game_id").alias("games"),
        F.min("game_date").alias("first_game_date"),
        F.max("game_date").alias("last_game_date"),
    )
    return agg.select(
        "team_id",
        F.col("_latest.team_name").alias("team_name"),
        F.col("_latest.team_abbr").alias("team_abbr"),
        "games", "first_game_date", "last_game_date",
    )


def team_play_mix(plays: DataFrame) -> DataFrame:
    """Play class counts and average yards per team in possession."""
    p = plays.where(F.col("play_id").isNotNull() & F.col("possession_team_id").isNotNull())

    def n(cls: str) -> Column:
        return F.count(F.when(F.col("play_type_simple") == cls, 1))

    return p.groupBy("possession_team_id").agg(
        F.count(F.lit(1)).alias("plays"),
        n("Pass").alias("pass_plays"),
        n("Run").alias("run_plays"),
        n("Punt").alias("punt_plays"),
        n("Field Goal").alias("field_goal_plays"),
        n("Other").alias("other_plays"),
        F.avg("yards_gained").alias("avg_yards"),
    )


def third_down_conversion(plays: DataFrame) -> DataFrame:
    """Third-down attempts, conversions and rate per team in possession."""
    p = plays.where(
        F.col("play_id").isNotNull()
        & F.col("possession_team_id").isNotNull()
        & (F.col("start_down") == 3)
        & F.col("start_distance").isNotNull()
        & F.col("yards_gained").isNotNull()
    )
    agg = p.groupBy("possession_team_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("yards_gained") >= F.col("start_distance"), 1)).alias("conversions"),
    )
    return agg.withColumn("rate", F.col("conversions") / F.col("attempts"))


def turnover_margin(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Turnovers lost, taken away and the margin per team."""
    turnovers = plays.where(
        F.col("is_turnover") & F.col("play_id").isNotNull() & F.col("possession_team_id").isNotNull()
    ).groupBy("game_id", "possession_team_id").agg(F.count(F.lit(1)).alias("n"))
    g = two_team_games(games).where(F.col("game_id").isNotNull()).select(
        "game_id", "team1_id", "team2_id"
    )
    j = turnovers.join(g, "game_id").where(
        (F.col("possession_team_id") == F.col("team1_id"))
        | (F.col("possession_team_id") == F.col("team2_id"))
    )
    other = F.when(
        F.col("possession_team_id") == F.col("team1_id"), F.col("team2_id")
    ).otherwise(F.col("team1_id"))
    events = j.select(
        F.inline(
            F.array(
                F.struct(F.col("possession_team_id").alias("team_id"), F.col("n").alias("lost"),
                         F.lit(0).cast("bigint").alias("takeaways")),
                F.struct(other.alias("team_id"), F.lit(0).cast("bigint").alias("lost"),
                         F.col("n").alias("takeaways")),
            )
        )
    )
    agg = events.groupBy("team_id").agg(
        F.sum("lost").cast("bigint").alias("lost"),
        F.sum("takeaways").cast("bigint").alias("takeaways"),
    )
    return agg.withColumn("margin", F.col("takeaways") - F.col("lost"))


def play_totals_by_game(plays: DataFrame) -> DataFrame:
    """Per game: plays, scoring plays, turnovers, momentum and yards (real plays only)."""
    p = plays.where(F.col("play_id").isNotNull() & F.col("game_id").isNotNull())
    return p.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("scoring_play"), 1)).alias("scoring_plays"),
        F.count(F.when(F.col("is_turnover"), 1)).alias("turnovers"),
        F.coalesce(F.sum("momentum_score"), F.lit(0)).cast("bigint").alias("total_momentum"),
        F.coalesce(F.sum("yards_gained"), F.lit(0)).cast("bigint").alias("total_yards"),
    )


def game_play_view(games: DataFrame, plays: DataFrame) -> DataFrame:
    """One row per game: scoreboard facts with play-level totals (0 without plays)."""
    g = games.where(F.col("game_id").isNotNull()).select(
        "game_id", "game_date", "team1_name", "team2_name", "team1_score", "team2_score", "winner_team"
    )
    totals = play_totals_by_game(plays)
    j = g.join(totals, "game_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "game_id", "game_date", "team1_name", "team2_name", "team1_score", "team2_score", "winner_team",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("plays", "scoring_plays", "turnovers", "total_momentum", "total_yards")],
    )


def comeback_wins(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Finished games won by a side that trailed, with the largest deficit overcome."""
    g = finished_games(games).where(
        F.col("game_id").isNotNull() & (F.col("team1_score") != F.col("team2_score"))
    ).select("game_id", "winner_team", (F.col("team1_score") > F.col("team2_score")).alias("home_won"))
    swings = (
        plays.where(
            F.col("game_id").isNotNull() & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
        )
        .groupBy("game_id")
        .agg(
            F.max(F.col("away_score") - F.col("home_score")).alias("home_deficit"),
            F.max(F.col("home_score") - F.col("away_score")).alias("away_deficit"),
        )
    )
    j = g.join(swings, "game_id")
    deficit = F.when(F.col("home_won"), F.col("home_deficit")).otherwise(F.col("away_deficit"))
    return j.select("game_id", "winner_team", deficit.cast("int").alias("max_deficit")).where(
        F.col("max_deficit") > 0
    )


# Jobs over the landed files of a source directory.


def team_standings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_standings(curated_games(spark, source_dir))


def head_to_head_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return head_to_head(curated_games(spark, source_dir))


def points_for_against_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return points_for_against(curated_games(spark, source_dir))


def team_game_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_game_log(curated_games(spark, source_dir))


def season_week_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return season_week_summary(curated_games(spark, source_dir))


def team_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the team dimension and save it as the catalog table ``team_dimension``."""
    root = fresh_root(spark, "team-dimension")
    db = "huddle_" + root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/db'")
    table = f"{db}.team_dimension"
    team_dimension(curated_games(spark, source_dir)).write.mode("overwrite").option(
        "path", f"{root}/team_dimension"
    ).saveAsTable(table)
    return spark.table(table)


def team_play_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_play_mix(curated_plays(spark, source_dir))


def third_down_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return third_down_conversion(curated_plays(spark, source_dir))


def turnover_margin_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return turnover_margin(curated_games(spark, source_dir), curated_plays(spark, source_dir))


def game_play_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the dashboard row per game and publish it as the session view ``game_play_view``."""
    view = game_play_view(curated_games(spark, source_dir), curated_plays(spark, source_dir))
    view.createOrReplaceTempView("game_play_view")
    return spark.table("game_play_view")


def comeback_wins_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return comeback_wins(curated_games(spark, source_dir), curated_plays(spark, source_dir))


# Reference SQL (DuckDB) over the raw tables, for tests of these analytics.

_FINISHED = (
    "game_status = 'Final' AND season IS NOT NULL AND team1_id IS NOT NULL AND team2_id IS NOT NULL "
    "AND team1_score IS NOT NULL AND team2_score IS NOT NULL"
)
_SIDES = (
    "SELECT season, team1_id AS team_id, team1_score AS pf, team2_score AS pa FROM games WHERE {w} "
    "UNION ALL SELECT season, team2_id, team2_score, team1_score FROM games WHERE {w}"
)


def _over_games(select: str) -> str:
    return f"WITH games AS ({CURATED_GAMES_SQL}) {select}"


TEAM_STANDINGS_SQL = _over_games(
    "SELECT season, team_id, COUNT(*) FILTER (WHERE pf > pa)::BIGINT AS wins, "
    "COUNT(*) FILTER (WHERE pf < pa)::BIGINT AS losses, COUNT(*) FILTER (WHERE pf = pa)::BIGINT AS ties, "
    "COUNT(*)::BIGINT AS games, "
    "(COUNT(*) FILTER (WHERE pf > pa) + 0.5 * COUNT(*) FILTER (WHERE pf = pa))::DOUBLE / COUNT(*) AS win_pct "
    f"FROM ({_SIDES.format(w=_FINISHED)}) GROUP BY season, team_id"
)
POINTS_FOR_AGAINST_SQL = _over_games(
    "SELECT season, team_id, COUNT(*)::BIGINT AS games, SUM(pf)::BIGINT AS points_for, "
    "SUM(pa)::BIGINT AS points_against, (SUM(pf) - SUM(pa))::BIGINT AS point_diff, "
    "SUM(pf)::DOUBLE / COUNT(*) AS avg_points_for "
    f"FROM ({_SIDES.format(w=_FINISHED)}) GROUP BY season, team_id"
)
HEAD_TO_HEAD_SQL = _over_games(
    "SELECT least(team1_id, team2_id) AS team_a, greatest(team1_id, team2_id) AS team_b, "
    "COUNT(*)::BIGINT AS games, "
    "COUNT(*) FILTER (WHERE (team1_score > team2_score AND team1_id < team2_id) "
    "OR (team2_score > team1_score AND team2_id < team1_id))::BIGINT AS a_wins, "
    "COUNT(*) FILTER (WHERE (team1_score > team2_score AND team1_id > team2_id) "
    "OR (team2_score > team1_score AND team2_id > team1_id))::BIGINT AS b_wins, "
    "COUNT(*) FILTER (WHERE team1_score = team2_score)::BIGINT AS ties "
    f"FROM games WHERE {_FINISHED} AND team1_id <> team2_id GROUP BY 1, 2"
)
SEASON_WEEK_SUMMARY_SQL = _over_games(
    "SELECT season, week, COUNT(*)::BIGINT AS games, COUNT(*) FILTER (WHERE f)::BIGINT AS final_games, "
    "COUNT(*) FILTER (WHERE f AND team1_score = team2_score)::BIGINT AS ties, "
    "COALESCE(SUM(team1_score + team2_score) FILTER (WHERE f), 0)::BIGINT AS total_points, "
    "AVG(abs(team1_score - team2_score)) FILTER (WHERE f)::DOUBLE AS avg_margin FROM ("
    "  SELECT *, COALESCE(game_status = 'Final' AND team1_score IS NOT NULL AND team2_score IS NOT NULL, false) AS f"
    "  FROM games) GROUP BY season, week"
)
TEAM_GAME_LOG_SQL = _over_games(
    "SELECT game_id, team_id, opponent_id, is_home, game_date, game_status, points_for, points_against, "
    "CASE WHEN game_status = 'Final' AND points_for IS NOT NULL AND points_against IS NOT NULL THEN "
    "CASE WHEN points_for > points_against THEN 'W' WHEN points_for < points_against THEN 'L' ELSE 'T' END END AS result "
    "FROM (SELECT game_id, team1_id AS team_id, team2_id AS opponent_id, true AS is_home, game_date, game_status, "
    "team1_score AS points_for, team2_score AS points_against FROM games "
    "UNION ALL SELECT game_id, team2_id, team1_id, false, game_date, game_status, team2_score, team1_score FROM games) "
    "WHERE game_id IS NOT NULL AND team_id IS NOT NULL"
)
TEAM_PLAY_MIX_SQL = (
    f"WITH plays AS ({CURATED_PLAYS_SQL}) "
    "SELECT possession_team_id, COUNT(*)::BIGINT AS plays, "
    "COUNT(*) FILTER (WHERE play_type_simple = 'Pass')::BIGINT AS pass_plays, "
    "COUNT(*) FILTER (WHERE play_type_simple = 'Run')::BIGINT AS run_plays, "
    "COUNT(*) FILTER (WHERE play_type_simple = 'Punt')::BIGINT AS punt_plays, "
    "COUNT(*) FILTER (WHERE play_type_simple = 'Field Goal')::BIGINT AS field_goal_plays, "
    "COUNT(*) FILTER (WHERE play_type_simple = 'Other')::BIGINT AS other_plays, "
    "AVG(yards_gained)::DOUBLE AS avg_yards FROM plays "
    "WHERE play_id IS NOT NULL AND possession_team_id IS NOT NULL GROUP BY possession_team_id"
)
THIRD_DOWN_CONVERSION_SQL = (
    f"WITH plays AS ({CURATED_PLAYS_SQL}) "
    "SELECT possession_team_id, COUNT(*)::BIGINT AS attempts, "
    "COUNT(*) FILTER (WHERE yards_gained >= start_distance)::BIGINT AS conversions, "
    "(COUNT(*) FILTER (WHERE yards_gained >= start_distance))::DOUBLE / COUNT(*) AS rate FROM plays "
    "WHERE play_id IS NOT NULL AND possession_team_id IS NOT NULL AND start_down = 3 "
    "AND start_distance IS NOT NULL AND yards_gained IS NOT NULL GROUP BY possession_team_id"
)
GAME_PLAY_VIEW_SQL = (
    f"WITH games AS ({CURATED_GAMES_SQL}), plays AS ({CURATED_PLAYS_SQL}), totals AS ("
    "  SELECT game_id, COUNT(*) AS plays, COUNT(*) FILTER (WHERE scoring_play) AS scoring_plays, "
    "  COUNT(*) FILTER (WHERE is_turnover) AS turnovers, SUM(momentum_score) AS total_momentum, "
    "  COALESCE(SUM(yards_gained), 0) AS total_yards FROM plays "
    "  WHERE play_id IS NOT NULL AND game_id IS NOT NULL GROUP BY game_id) "
    "SELECT g.game_id, game_date, team1_name, team2_name, team1_score, team2_score, winner_team, "
    "COALESCE(plays, 0)::BIGINT AS plays, COALESCE(scoring_plays, 0)::BIGINT AS scoring_plays, "
    "COALESCE(turnovers, 0)::BIGINT AS turnovers, COALESCE(total_momentum, 0)::BIGINT AS total_momentum, "
    "COALESCE(total_yards, 0)::BIGINT AS total_yards "
    "FROM games g LEFT JOIN totals t ON g.game_id = t.game_id WHERE g.game_id IS NOT NULL"
)
TURNOVER_MARGIN_SQL = (
    f"WITH games AS ({CURATED_GAMES_SQL}), plays AS ({CURATED_PLAYS_SQL}), t AS ("
    "  SELECT p.possession_team_id AS loser, "
    "  CASE WHEN p.possession_team_id = g.team1_id THEN g.team2_id ELSE g.team1_id END AS taker "
    "  FROM plays p JOIN games g ON p.game_id = g.game_id "
    "  WHERE p.is_turnover AND p.play_id IS NOT NULL AND p.possession_team_id IS NOT NULL "
    "  AND g.team1_id IS NOT NULL AND g.team2_id IS NOT NULL AND g.team1_id <> g.team2_id "
    "  AND p.possession_team_id IN (g.team1_id, g.team2_id)) "
    "SELECT team_id, SUM(lost)::BIGINT AS lost, SUM(takeaways)::BIGINT AS takeaways, "
    "(SUM(takeaways) - SUM(lost))::BIGINT AS margin FROM ("
    "  SELECT loser AS team_id, 1 AS lost, 0 AS takeaways FROM t UNION ALL SELECT taker, 0, 1 FROM t"
    ") GROUP BY team_id"
)
COMEBACK_WINS_SQL = (
    f"WITH games AS ({CURATED_GAMES_SQL}), plays AS ({CURATED_PLAYS_SQL}) "
    "SELECT g.game_id, g.winner_team, CAST(MAX(CASE WHEN g.team1_score > g.team2_score "
    "THEN p.away_score - p.home_score ELSE p.home_score - p.away_score END) AS INTEGER) AS max_deficit "
    "FROM games g JOIN plays p ON g.game_id = p.game_id "
    "WHERE g.game_status = 'Final' AND g.season IS NOT NULL AND g.team1_id IS NOT NULL "
    "AND g.team2_id IS NOT NULL AND g.team1_score IS NOT NULL AND g.team2_score IS NOT NULL "
    "AND g.team1_score <> g.team2_score AND p.home_score IS NOT NULL AND p.away_score IS NOT NULL "
    "GROUP BY g.game_id, g.winner_team HAVING max_deficit > 0"
)
TEAM_DIMENSION_SQL = _over_games(
    "SELECT team_id, arg_max(name, k) AS team_name, arg_max(abbr, k) AS team_abbr, "
    "COUNT(DISTINCT game_id)::BIGINT AS games, MIN(game_date) AS first_game_date, MAX(game_date) AS last_game_date "
    "FROM (SELECT *, struct_pack(has_date := game_date IS NOT NULL, d := game_date, g := game_id) AS k FROM ("
    "  SELECT team1_id AS team_id, team1_name AS name, team1_abbr AS abbr, game_id, game_date FROM games "
    "  UNION ALL SELECT team2_id, team2_name, team2_abbr, game_id, game_date FROM games)) "
    "WHERE team_id IS NOT NULL GROUP BY team_id"
)
