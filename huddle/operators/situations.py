"""What plays are worth: the next score after each situation, and what teams make of theirs.

A half ends the wait for the next score: periods 1 and 2, periods 3 and 4, and
each later period by itself. Yard lines count from the possessing team's own
goal line. All windows stay within one game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.operators.play_analytics import game_order, in_game_order
from huddle.plans.inputs import curated_games, curated_plays

TO_GO = 10  # distances from here on count as one
RED_ZONE = 80
TOUCHDOWN = 6


def two_teams(games: DataFrame) -> DataFrame:
    """Games between two known, different teams; team1 is the home side."""
    return games.where("game_id IS NOT NULL AND team1_id != team2_id").select("game_id", "team1_id", "team2_id")


def with_points(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Plays of one of the two teams' possessions and all others, with what each side gained on them.

    `own_points` and `other_points` belong to the possessing side and its
    opponent. They are null where a running score is missing.
    """
    scored = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    earlier = in_game_order().rowsBetween(Window.unboundedPreceding, -1)
    gained = lambda side: F.when(scored, F.col(side) - F.coalesce(F.last(F.when(scored, F.col(side)), ignorenulls=True).over(earlier), F.lit(0)))
    plays = plays.where("game_id IS NOT NULL").withColumns({"home_points": gained("home_score"), "away_points": gained("away_score")})
    home, away = F.col("possession_team_id") == F.col("team1_id"), F.col("possession_team_id") == F.col("team2_id")
    return plays.join(two_teams(games), "game_id").withColumns({
        "own_points": F.when(home, F.col("home_points")).when(away, F.col("away_points")),
        "other_points": F.when(home, F.col("away_points")).when(away, F.col("home_points")),
        "is_home": F.when(home, True).when(away, False),
    })


def in_half_order() -> Window:
    return Window.partitionBy("game_id", "half").orderBy(*game_order())


def valued_plays(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Plays from scrimmage with their `yardline_band` and `value`: the next score in the half, seen from the possessing side."""
    half = F.when(F.col("period") <= 2, 2).when(F.col("period") <= 4, 4).otherwise(F.col("period"))
    plays = with_points(games, plays).withColumn("half", half).where("half IS NOT NULL AND home_points IS NOT NULL")
    scores = (F.col("home_points") > 0) | (F.col("away_points") > 0)
    later = in_half_order().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    following = F.coalesce(F.first(F.when(scores, F.col("home_points") - F.col("away_points")), ignorenulls=True).over(later), F.lit(0))
    plays = plays.withColumns({"scores": scores, "value": F.when(F.col("is_home"), following).otherwise(-following)})
    return plays.where("is_home IS NOT NULL AND start_down BETWEEN 1 AND 4 AND start_yardline BETWEEN 1 AND 99").withColumn(
        "yardline_band", (F.floor(F.col("start_yardline") / 10) * 10).cast("int")
    )


def expected_points(valued: DataFrame) -> DataFrame:
    """Mean value of the next score by down and field position."""
    return valued.groupBy("start_down", "yardline_band").agg(F.count("*").alias("plays"), F.avg("value").alias("expected_points"))


def points_added(valued: DataFrame) -> DataFrame:
    """What each team's plays gained beyond what their situations led one to expect."""
    expected = expected_points(valued).drop("plays")
    plays = valued.join(expected, ["start_down", "yardline_band"])
    following = F.lead(F.struct("expected_points", "is_home")).over(in_half_order())
    after = F.when(following.is_home == F.col("is_home"), following.expected_points).otherwise(-following.expected_points)
    added = F.col("own_points") - F.col("other_points") + F.when(F.col("scores") | following.isNull(), 0.0).otherwise(after) - F.col("expected_points")
    return plays.select(F.col("possession_team_id").alias("team_id"), added.alias("added")).groupBy("team_id").agg(
        F.count("*").alias("plays"), F.round(F.sum("added"), 6).alias("points_added"), F.round(F.avg("added"), 6).alias("points_added_per_play")
    )


def fourth_down_choice() -> Column:
    rushed = F.lower("play_type").rlike("rush|sack")
    return F.when(F.col("play_type_simple").isin("Pass", "Run"), "go").when(F.col("play_type_simple") == "Punt", "punt").when(
        F.col("play_type_simple") == "Field Goal", "field goal").when(rushed, "go")


def fourth_down_choices(valued: DataFrame) -> DataFrame:
    """What going for it, punting and kicking were worth, by field position and distance."""
    plays = valued.where("start_down = 4 AND start_distance >= 1").select(
        "yardline_band", F.least("start_distance", F.lit(TO_GO)).alias("to_go"), fourth_down_choice().alias("choice"), "value"
    )
    choices = plays.where("choice IS NOT NULL").groupBy("yardline_band", "to_go", "choice").agg(F.count("*").alias("plays"), F.avg("value").alias("average_value"))
    best = F.col("average_value") == F.max("average_value").over(Window.partitionBy("yardline_band", "to_go"))
    return choices.withColumn("best", best)


def red_zone_conversion(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Drives that had a down inside the opponent's 20-yard line, and how many its own side ended in a touchdown."""
    plays = with_points(games, plays).where("drive_id IS NOT NULL AND play_id IS NOT NULL AND is_home IS NOT NULL")
    inside = F.coalesce(F.col("start_down").between(1, 4) & (F.col("start_yardline") >= RED_ZONE), F.lit(False))
    drives = plays.groupBy("game_id", "drive_id", "possession_team_id").agg(
        F.bool_or(inside).alias("inside"), F.coalesce(F.max("own_points") >= TOUCHDOWN, F.lit(False)).alias("touchdown")
    )
    totals = drives.where("inside").groupBy(F.col("possession_team_id").alias("team_id")).agg(
        F.count("*").alias("red_zone_drives"), F.count_if("touchdown").alias("touchdowns")
    )
    return totals.withColumn("touchdown_rate", F.col("touchdowns") / F.col("red_zone_drives"))


def expected_points_by_situation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return expected_points(valued_plays(curated_games(spark, source_dir), curated_plays(spark, source_dir)))


def team_points_added_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return points_added(valued_plays(curated_games(spark, source_dir), curated_plays(spark, source_dir)))


def fourth_down_choices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fourth_down_choices(valued_plays(curated_games(spark, source_dir), curated_plays(spark, source_dir)))


def red_zone_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return red_zone_conversion(curated_games(spark, source_dir), curated_plays(spark, source_dir))
