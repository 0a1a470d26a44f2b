"""Player statistics, read from the descriptions of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators.curate import CURATED_PLAYS_SQL
from huddle.plans.inputs import curated_plays

# Clock and formation in front of a description, such as '(5:59) (Shotgun) '.
PREFIX = r"^(?: |\([^)]*\))+"
DIRECTION = "(?:(?:short |deep )?(?:left|right|middle)|(?:left|right) (?:end|tackle|guard))"
# A description has the first of these forms that fits; names are as short as possible.
COMPLETION = f"(?s)^(.+?) pass {DIRECTION} to (.+?) for (-?[0-9]+) yard"
MISSED_PASS = "(?s)^(.+?) pass (?:incomplete|INTERCEPTED)"
RUSH = f"(?s)^(.+?) {DIRECTION} for (-?[0-9]+) yard"

TOTALS = ("pass_attempts", "completions", "passing_yards", "rushes", "rushing_yards", "receptions", "receiving_yards", "touchdowns")


def player_box_score(plays: DataFrame) -> DataFrame:
    """Passing, rushing and receiving totals of each player, game and team in possession.

    Plays without a game, id, team or text, and texts of another form, count for nobody.
    A touchdown counts for the rusher or the receiver.
    """
    part = lambda form, group: F.regexp_extract("said", form, group)
    said = plays.where("game_id IS NOT NULL AND play_id IS NOT NULL AND possession_team_id IS NOT NULL AND play_text IS NOT NULL").select(
        "game_id", F.col("possession_team_id").alias("team_id"), F.regexp_replace("play_text", PREFIX, "").alias("said"),
        F.col("play_text").contains("TOUCHDOWN").cast("long").alias("touchdown"),
    )
    form = F.when(F.col("said").rlike(COMPLETION), "completion").when(F.col("said").rlike(MISSED_PASS), "missed").when(F.col("said").rlike(RUSH), "rush")
    formed = said.withColumn("form", form).where("form IS NOT NULL")

    def credit(player, **counts):
        return F.struct(player.alias("player"), *(counts.get(name, F.lit(0)).try_cast("long").alias(name) for name in TOTALS))

    one, touchdown = F.lit(1), F.col("touchdown")
    gained, ran = part(COMPLETION, 3), part(RUSH, 2)
    credits = (
        F.when(F.col("form") == "completion", F.array(
            credit(part(COMPLETION, 1), pass_attempts=one, completions=one, passing_yards=gained),
            credit(part(COMPLETION, 2), receptions=one, receiving_yards=gained, touchdowns=touchdown),
        ))
        .when(F.col("form") == "missed", F.array(credit(part(MISSED_PASS, 1), pass_attempts=one)))
        .otherwise(F.array(credit(part(RUSH, 1), rushes=one, rushing_yards=ran, touchdowns=touchdown)))
    )
    return formed.select("game_id", "team_id", F.inline(credits)).groupBy("game_id", "team_id", "player").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in TOTALS)
    )


def player_box_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_box_score(curated_plays(spark, source_dir))


# Reference SQL (DuckDB).
PLAYER_BOX_SCORE_SQL = f"""
WITH said AS (
  SELECT game_id, possession_team_id AS team_id, regexp_replace(play_text, '{PREFIX}', '') AS said,
         CAST(contains(play_text, 'TOUCHDOWN') AS INT) AS td
  FROM ({CURATED_PLAYS_SQL}) WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND possession_team_id IS NOT NULL AND play_text IS NOT NULL),
formed AS (
  SELECT *, CASE WHEN regexp_matches(said, '{COMPLETION}') THEN 1 WHEN regexp_matches(said, '{MISSED_PASS}') THEN 2
                 WHEN regexp_matches(said, '{RUSH}') THEN 3 END AS form FROM said),
credits AS (
  SELECT game_id, team_id, regexp_extract(said, '{COMPLETION}', 1) AS player, 1 AS att, 1 AS com,
         CAST(regexp_extract(said, '{COMPLETION}', 3) AS BIGINT) AS py, 0 AS ru, 0 AS ry, 0 AS re, 0 AS rey, 0 AS td FROM formed WHERE form = 1
  UNION ALL SELECT game_id, team_id, regexp_extract(said, '{COMPLETION}', 2), 0, 0, 0, 0, 0, 1,
         CAST(regexp_extract(said, '{COMPLETION}', 3) AS BIGINT), td FROM formed WHERE form = 1
  UNION ALL SELECT game_id, team_id, regexp_extract(said, '{MISSED_PASS}', 1), 1, 0, 0, 0, 0, 0, 0, 0 FROM formed WHERE form = 2
  UNION ALL SELECT game_id, team_id, regexp_extract(said, '{RUSH}', 1), 0, 0, 0, 1,
         CAST(regexp_extract(said, '{RUSH}', 2) AS BIGINT), 0, 0, td FROM formed WHERE form = 3)
SELECT game_id, team_id, player, CAST(SUM(att) AS BIGINT) AS pass_attempts, CAST(SUM(com) AS BIGINT) AS completions,
       CAST(SUM(py) AS BIGINT) AS passing_yards, CAST(SUM(ru) AS BIGINT) AS rushes, CAST(SUM(ry) AS BIGINT) AS rushing_yards,
       CAST(SUM(re) AS BIGINT) AS receptions, CAST(SUM(rey) AS BIGINT) AS receiving_yards, CAST(SUM(td) AS BIGINT) AS touchdowns
FROM credits GROUP BY game_id, team_id, player
"""
