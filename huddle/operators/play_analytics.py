"""Play-by-play analytics over the curated plays.

Sequential measures (running scores, lead changes, possession switches) are
window functions partitioned by game: a game holds at most a few hundred
curated plays after dedup, so every window partition is small whatever the
total data size, and the only shuffle is the one by game id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.operators.curate import CURATED_PLAYS_SQL
from huddle.plans.inputs import curated_games, curated_plays


def game_order() -> list[Column]:
    """Order of plays inside a game: sequence number (NULLs last), then play id."""
    return [F.col("play_sequence").asc_nulls_last(), F.col("play_id").asc_nulls_last()]


def in_game_order() -> Window:
    return Window.partitionBy("game_id").orderBy(*game_order())


def scored_plays(plays: DataFrame) -> DataFrame:
    """Plays of known games that carry both running scores."""
    return plays.where(
        F.col("game_id").isNotNull()
        & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
    )


def drive_summary(plays: DataFrame) -> DataFrame:
    """Per (game, drive): plays, sequence span, yards, and scored / turnover flags."""
    return (
        plays.where(
            F.col("game_id").isNotNull() & F.col("drive_id").isNotNull() & F.col("play_id").isNotNull()
        )
        .groupBy("game_id", "drive_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.min("play_sequence").alias("first_sequence"),
            F.max("play_sequence").alias("last_sequence"),
            F.coalesce(F.sum("yards_gained"), F.lit(0)).cast("bigint").alias("total_yards"),
            F.coalesce(F.bool_or("scoring_play"), F.lit(False)).alias("scored"),
            F.coalesce(F.bool_or("is_turnover"), F.lit(False)).alias("turnover"),
        )
    )


def drive_outcomes(plays: DataFrame) -> DataFrame:
    """How each drive ended, judged from its plays and the running score.

    Points of a drive are the growth of the combined score over its plays
    (relative to the play before the drive). The outcome is, first match:
    'touchdown' (6+ points on a scoring play), 'field_goal' (3), 'safety' (2),
    'turnover', 'punt' (last play is a punt), 'downs' (last play started on
    4th down), 'end_of_game' (last drive of the game), 'end_of_half' (last
    drive of the second period), else 'other'. The drive belongs to the team
    in possession on its first play.
    """
    return scored_drives(plays).drop("home_points", "away_points")


def scored_drives(plays: DataFrame) -> DataFrame:
    """The outcomes of drives, also with the points that each side scored in them."""
    p = plays.where(
        F.col("game_id").isNotNull() & F.col("drive_id").isNotNull() & F.col("play_id").isNotNull()
    )
    w = in_game_order()
    total = F.col("home_score") + F.col("away_score")
    # Combined score before each play: the last known total among earlier plays.
    before = F.last(total, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    p = p.withColumn("points", F.greatest(total - F.coalesce(before, F.lit(0)), F.lit(0)))
    for side in ("home", "away"):
        score = F.col(f"{side}_score")
        earlier = F.last(score, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
        p = p.withColumn(f"{side}_points", F.greatest(score - F.coalesce(earlier, F.lit(0)), F.lit(0)))
    p = p.withColumn("_pos", F.row_number().over(w))
    scored = lambda column: F.coalesce(F.sum(F.when(F.col("scoring_play"), F.col(column))), F.lit(0)).cast("bigint").alias(column)
    drives = p.groupBy("game_id", "drive_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("play_sequence").alias("first_sequence"),
        F.max("play_sequence").alias("last_sequence"),
        F.max("_pos").alias("_last_pos"),
        scored("points"), scored("home_points"), scored("away_points"),
        F.max(F.when(F.col("scoring_play"), F.col("points"))).alias("_best_score"),
        F.coalesce(F.bool_or("is_turnover"), F.lit(False)).alias("_turnover"),
        F.max_by(
            F.struct("play_type_simple", "start_down", "period"), F.col("_pos")
        ).alias("_last"),
        F.min_by("possession_team_id", F.col("_pos")).alias("possession_team_id"),
    )
    per_game = Window.partitionBy("game_id")
    drives = drives.withColumn("_game_last", F.max("_last_pos").over(per_game))
    drives = drives.withColumn(
        "_half_last",
        F.max(F.when(F.col("_last.period") == 2, F.col("_last_pos"))).over(per_game),
    )
    outcome = (
        F.when(F.col("_best_score") >= 6, "touchdown")
        .when(F.col("_best_score") == 3, "field_goal")
        .when(F.col("_best_score") == 2, "safety")
        .when(F.col("_turnover"), "turnover")
        .when(F.col("_last.play_type_simple") == "Punt", "punt")
        .when(F.col("_last.start_down") == 4, "downs")
        .when(F.col("_last_pos") == F.col("_game_last"), "end_of_game")
        .when(F.col("_last_pos") == F.col("_half_last"), "end_of_half")
        .otherwise("other")
    )
    return drives.select(
        "game_id", "drive_id", "possession_team_id", "plays", "first_sequence", "last_sequence",
        outcome.alias("outcome"), "points", "home_points", "away_points",
    )


def drive_efficiency(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Drives, scoring drives, points per drive and outcome counts per (season, team).

    Only what the team itself scored counts, not a safety against it or a returned
    turnover. Each drive is joined to its game's season and sides (one row per game,
    so the join is many-to-one on game id).
    """
    drives = scored_drives(plays).where(F.col("possession_team_id").isNotNull())
    seasons = games.where(F.col("game_id").isNotNull() & F.col("season").isNotNull()).select(
        "game_id", "season", "team1_id", "team2_id"
    )
    team = F.col("possession_team_id")
    own = F.when(team == F.col("team1_id"), F.col("home_points")).when(team == F.col("team2_id"), F.col("away_points"))
    j = drives.join(seasons, "game_id").withColumn("points", F.coalesce(own, F.lit(0)))

    def n(outcome: str) -> Column:
        scores = outcome in ("touchdown", "field_goal")
        return F.count(F.when((F.col("outcome") == outcome) & (F.lit(not scores) | (F.col("points") > 0)), 1))

    agg = j.groupBy("season", F.col("possession_team_id").alias("team_id")).agg(
        F.count(F.lit(1)).alias("drives"),
        F.count(F.when(F.col("points") > 0, 1)).alias("scoring_drives"),
        F.sum("points").cast("bigint").alias("points"),
        n("touchdown").alias("touchdowns"),
        n("field_goal").alias("field_goals"),
        n("turnover").alias("turnovers"),
        n("punt").alias("punts"),
    )
    return agg.select(
        "season", "team_id", "drives", "scoring_drives", "points",
        (F.col("points") / F.col("drives")).alias("points_per_drive"),
        (F.col("scoring_drives") / F.col("drives")).alias("scoring_share"),
        "touchdowns", "field_goals", "turnovers", "punts",
    )


def scoring_timeline(plays: DataFrame) -> DataFrame:
    """Every scoring play with the score after it and its rank inside the game."""
    p = plays.where(
        F.col("game_id").isNotNull() & F.col("play_id").isNotNull() & F.col("scoring_play")
    )
    return p.select(
        "game_id", "play_id", "period", "clock", "home_score", "away_score",
        F.row_number().over(in_game_order()).alias("scoring_rank"),
    )


def lead_changes(plays: DataFrame) -> DataFrame:
    """Lead changes, returns to a tie and the largest lead of each game."""
    w = in_game_order()
    diff = F.col("home_score") - F.col("away_score")
    p = scored_plays(plays).select(
        "game_id", "play_sequence", "play_id", diff.alias("diff"),
        F.when(diff > 0, 1).when(diff < 0, -1).alias("leader"),
    )
    p = p.withColumn(
        "prev_leader",
        F.last("leader", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
    ).withColumn("prev_diff", F.lag("diff").over(w))
    return p.groupBy("game_id").agg(
        F.count(
            F.when(
                F.col("leader").isNotNull()
                & F.col("prev_leader").isNotNull()
                & (F.col("leader") != F.col("prev_leader")),
                1,
            )
        ).cast("int").alias("lead_changes"),
        F.count(F.when((F.col("diff") == 0) & (F.col("prev_diff") != 0), 1))
        .cast("int").alias("times_tied"),
        F.max(F.abs("diff")).cast("int").alias("largest_lead"),
    )


def running_momentum(plays: DataFrame) -> DataFrame:
    """Cumulative momentum through each game, play by play."""
    p = plays.where(F.col("game_id").isNotNull() & F.col("play_id").isNotNull())
    w = in_game_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return p.select(
        "game_id", "play_id", "play_sequence",
        F.sum("momentum_score").over(w).cast("bigint").alias("cumulative_momentum"),
    )


def period_scoring(plays: DataFrame) -> DataFrame:
    """Points per side and period, as differences of the running scores."""
    w = in_game_order()
    p = scored_plays(plays).select(
        "game_id", "period",
        (F.col("home_score") - F.lag("home_score", 1, 0).over(w)).alias("home_points"),
        (F.col("away_score") - F.lag("away_score", 1, 0).over(w)).alias("away_points"),
    )
    return (
        p.where(F.col("period").isNotNull())
        .groupBy("game_id", "period")
        .agg(
            F.sum("home_points").cast("bigint").alias("home_points"),
            F.sum("away_points").cast("bigint").alias("away_points"),
        )
    )


def clock_seconds(clock: Column) -> Column:
    """'M:SS' or 'MM:SS' (seconds below 60) to seconds, else NULL."""
    c = F.trim(clock)
    ok = c.rlike(r"^\d{1,2}:[0-5]\d$")
    minutes = F.regexp_extract(c, r"^(\d{1,2}):", 1).cast("int")
    seconds = F.regexp_extract(c, r":(\d{2})$", 1).cast("int")
    return F.when(ok, minutes * 60 + seconds)


def play_game_clock(plays: DataFrame) -> DataFrame:
    """Seconds left in the period and seconds elapsed in the game, per play."""
    p = plays.where(F.col("game_id").isNotNull() & F.col("play_id").isNotNull())
    remaining = clock_seconds(F.col("clock"))
    elapsed = F.when(
        F.col("period").between(1, 4) & (remaining <= 900),
        (F.col("period") - 1) * 900 + (900 - remaining),
    )
    return p.select(
        "game_id", "play_id", "period",
        remaining.cast("int").alias("seconds_remaining"),
        elapsed.cast("int").alias("game_seconds_elapsed"),
    )


def game_pace(plays: DataFrame) -> DataFrame:
    """Real-time length of each game and mean time between its plays."""
    p = plays.where(
        F.col("game_id").isNotNull() & F.col("play_id").isNotNull() & F.col("wallclock").isNotNull()
    )
    g = p.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("wallclock").alias("first_wallclock"),
        F.max("wallclock").alias("last_wallclock"),
    )
    seconds = (F.unix_micros("last_wallclock") - F.unix_micros("first_wallclock")) / F.lit(1e6)
    return g.select(
        "game_id", "plays", "first_wallclock", "last_wallclock",
        (seconds / 60.0).alias("duration_minutes"),
        F.when(F.col("plays") > 1, seconds / (F.col("plays") - 1)).alias("avg_seconds_between"),
    )


def longest_plays(plays: DataFrame, n: int = 10) -> DataFrame:
    """The n plays with the most yards gained, ranked."""
    order = [F.col("yards_gained").desc(), F.col("game_id").asc(), F.col("play_id").asc()]
    top = (
        plays.where(
            F.col("game_id").isNotNull() & F.col("play_id").isNotNull() & F.col("yards_gained").isNotNull()
        )
        .select("game_id", "play_id", "yards_gained", "play_type_simple", "play_text")
        .orderBy(*order)
        .limit(n)
    )
    # Ranking the n kept rows needs no partitioning: there are at most n of them.
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "game_id", "play_id", "yards_gained", "play_type_simple", "play_text",
    ).orderBy("rank")


def search_play_text(plays: DataFrame, term: str = "intercepted") -> DataFrame:
    """Plays whose description contains ``term``, ignoring letter case."""
    p = plays.where(
        F.col("game_id").isNotNull() & F.col("play_id").isNotNull() & F.col("play_text").isNotNull()
    )
    return p.where(F.lower("play_text").contains(term.lower())).select(
        "game_id", "play_id", "play_text"
    )


def possession_changes(plays: DataFrame) -> DataFrame:
    """How often possession switched teams in each game, and how many teams had it."""
    p = plays.where(F.col("game_id").isNotNull() & F.col("possession_team_id").isNotNull())
    p = p.withColumn("_prev", F.lag("possession_team_id").over(in_game_order()))
    return p.groupBy("game_id").agg(
        F.count(
            F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("possession_team_id")), 1)
        ).cast("int").alias("changes"),
        F.countDistinct("possession_team_id").cast("int").alias("teams"),
    )


def play_type_vocabulary(plays: DataFrame) -> DataFrame:
    """Every raw play type text with its class, frequency and normalised form."""
    return plays.groupBy("play_type").agg(
        F.first("play_type_simple").alias("play_type_simple"),
        F.count(F.lit(1)).alias("plays"),
    ).select(
        "play_type", "play_type_simple", "plays",
        F.lower(F.trim("play_type")).alias("normalized"),
    )


def score_regressions(plays: DataFrame) -> DataFrame:
    """Plays after which a running score went down compared to the previous play."""
    p = scored_plays(plays).where(F.col("play_sequence").isNotNull())
    w = in_game_order()
    p = p.select(
        "game_id", "play_id", "play_sequence",
        F.lag("home_score").over(w).alias("prev_home_score"), "home_score",
        F.lag("away_score").over(w).alias("prev_away_score"), "away_score",
    )
    return p.where(
        (F.col("home_score") < F.col("prev_home_score"))
        | (F.col("away_score") < F.col("prev_away_score"))
    )


def play_sequence_gaps(plays: DataFrame) -> DataFrame:
    """Missing sequence numbers between each game's first and last curated play."""
    p = plays.where(F.col("game_id").isNotNull() & F.col("play_sequence").isNotNull())
    g = p.groupBy("game_id").agg(
        F.min("play_sequence").alias("min_sequence"),
        F.max("play_sequence").alias("max_sequence"),
        F.countDistinct("play_sequence").alias("distinct_sequences"),
    )
    return g.withColumn(
        "missing",
        F.col("max_sequence").cast("bigint") - F.col("min_sequence") + 1 - F.col("distinct_sequences"),
    )


# Jobs over the landed summary files of a source directory.


def drive_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return drive_summary(curated_plays(spark, source_dir))


def drive_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return drive_outcomes(curated_plays(spark, source_dir))


def drive_efficiency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return drive_efficiency(curated_games(spark, source_dir), curated_plays(spark, source_dir))


def scoring_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring_timeline(curated_plays(spark, source_dir))


def lead_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lead_changes(curated_plays(spark, source_dir))


def running_momentum_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_momentum(curated_plays(spark, source_dir))


def period_scoring_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return period_scoring(curated_plays(spark, source_dir))


def play_game_clock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return play_game_clock(curated_plays(spark, source_dir))


def game_pace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_pace(curated_plays(spark, source_dir))


def longest_plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return longest_plays(curated_plays(spark, source_dir))


def search_play_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return search_play_text(curated_plays(spark, source_dir))


def possession_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return possession_changes(curated_plays(spark, source_dir))


def play_type_vocabulary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return play_type_vocabulary(curated_plays(spark, source_dir))


def score_regressions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_regressions(curated_plays(spark, source_dir))


def play_sequence_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return play_sequence_gaps(curated_plays(spark, source_dir))


# Reference SQL (DuckDB) over the raw tables, for tests of these analytics.

def _over_plays(select: str) -> str:
    return f"WITH plays AS ({CURATED_PLAYS_SQL}) {select}"


_ORDER = "ORDER BY play_sequence ASC NULLS LAST, play_id ASC NULLS LAST"

DRIVE_SUMMARY_SQL = _over_plays(
    "SELECT game_id, drive_id, COUNT(*)::BIGINT AS plays, MIN(play_sequence) AS first_sequence, "
    "MAX(play_sequence) AS last_sequence, COALESCE(SUM(yards_gained), 0)::BIGINT AS total_yards, "
    "COALESCE(bool_or(scoring_play), false) AS scored, COALESCE(bool_or(is_turnover), false) AS turnover "
    "FROM plays WHERE game_id IS NOT NULL AND drive_id IS NOT NULL AND play_id IS NOT NULL "
    "GROUP BY game_id, drive_id"
)
SCORING_TIMELINE_SQL = _over_plays(
    "SELECT game_id, play_id, period, clock, home_score, away_score, "
    f"CAST(row_number() OVER (PARTITION BY game_id {_ORDER}) AS INTEGER) AS scoring_rank "
    "FROM plays WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND scoring_play"
)
RUNNING_MOMENTUM_SQL = _over_plays(
    "SELECT game_id, play_id, play_sequence, "
    f"SUM(momentum_score) OVER (PARTITION BY game_id {_ORDER} "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_momentum "
    "FROM plays WHERE game_id IS NOT NULL AND play_id IS NOT NULL"
)
PERIOD_SCORING_SQL = _over_plays(
    "SELECT game_id, period, SUM(hp)::BIGINT AS home_points, SUM(ap)::BIGINT AS away_points FROM ("
    f"  SELECT game_id, period, home_score - COALESCE(lag(home_score) OVER (PARTITION BY game_id {_ORDER}), 0) AS hp,"
    f"  away_score - COALESCE(lag(away_score) OVER (PARTITION BY game_id {_ORDER}), 0) AS ap"
    "  FROM plays WHERE game_id IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL"
    ") WHERE period IS NOT NULL GROUP BY game_id, period"
)
LONGEST_PLAYS_SQL = _over_plays(
    "SELECT CAST(row_number() OVER (ORDER BY yards_gained DESC, game_id, play_id) AS INTEGER) AS rank, "
    "game_id, play_id, yards_gained, play_type_simple, play_text FROM plays "
    "WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND yards_gained IS NOT NULL "
    "ORDER BY yards_gained DESC, game_id, play_id LIMIT 10"
)
SEARCH_PLAY_TEXT_SQL = _over_plays(
    "SELECT game_id, play_id, play_text FROM plays WHERE game_id IS NOT NULL AND play_id IS NOT NULL "
    "AND play_text IS NOT NULL AND contains(lower(play_text), 'intercepted')"
)
POSSESSION_CHANGES_SQL = _over_plays(
    "SELECT game_id, CAST(COUNT(*) FILTER (WHERE prev IS NOT NULL AND prev <> possession_team_id) AS INTEGER) "
    "AS changes, CAST(COUNT(DISTINCT possession_team_id) AS INTEGER) AS teams FROM ("
    f"  SELECT game_id, possession_team_id, lag(possession_team_id) OVER (PARTITION BY game_id {_ORDER}) AS prev"
    "  FROM plays WHERE game_id IS NOT NULL AND possession_team_id IS NOT NULL) GROUP BY game_id"
)
PLAY_SEQUENCE_GAPS_SQL = _over_plays(
    "SELECT game_id, MIN(play_sequence) AS min_sequence, MAX(play_sequence) AS max_sequence, "
    "COUNT(DISTINCT play_sequence)::BIGINT AS distinct_sequences, "
    "(MAX(play_sequence) - MIN(play_sequence) + 1 - COUNT(DISTINCT play_sequence))::BIGINT AS missing "
    "FROM plays WHERE game_id IS NOT NULL AND play_sequence IS NOT NULL GROUP BY game_id"
)
GAME_PACE_SQL = _over_plays(
    "SELECT game_id, COUNT(*)::BIGINT AS plays, MIN(wallclock) AS first_wallclock, MAX(wallclock) AS last_wallclock, "
    "epoch(MAX(wallclock) - MIN(wallclock)) / 60.0 AS duration_minutes, "
    "CASE WHEN COUNT(*) > 1 THEN epoch(MAX(wallclock) - MIN(wallclock)) / (COUNT(*) - 1) END AS avg_seconds_between "
    "FROM plays WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND wallclock IS NOT NULL GROUP BY game_id"
)
PLAY_GAME_CLOCK_SQL = _over_plays(
    "SELECT game_id, play_id, period, sr AS seconds_remaining, "
    "CASE WHEN period BETWEEN 1 AND 4 AND sr <= 900 THEN (period - 1) * 900 + (900 - sr) END AS game_seconds_elapsed "
    "FROM (SELECT *, CASE WHEN regexp_matches(trim(clock), '^[0-9]{1,2}:[0-5][0-9]$') THEN "
    "CAST(split_part(trim(clock), ':', 1) AS INTEGER) * 60 + CAST(split_part(trim(clock), ':', 2) AS INTEGER) END AS sr "
    "FROM plays WHERE game_id IS NOT NULL AND play_id IS NOT NULL)"
)
LEAD_CHANGES_SQL = _over_plays(
    "SELECT game_id, "
    "CAST(COUNT(*) FILTER (WHERE leader IS NOT NULL AND prev_leader IS NOT NULL AND leader <> prev_leader) AS INTEGER) AS lead_changes, "
    "CAST(COUNT(*) FILTER (WHERE diff = 0 AND prev_diff <> 0) AS INTEGER) AS times_tied, "
    "CAST(MAX(abs(diff)) AS INTEGER) AS largest_lead FROM ("
    "  SELECT *, lag(diff) OVER w AS prev_diff, "
    "  last_value(leader IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_leader FROM ("
    "    SELECT game_id, play_sequence, play_id, home_score - away_score AS diff, "
    "    CASE WHEN home_score > away_score THEN 1 WHEN home_score < away_score THEN -1 END AS leader "
    "    FROM plays WHERE game_id IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL) "
    f"  WINDOW w AS (PARTITION BY game_id {_ORDER})) GROUP BY game_id"
)
SCORE_REGRESSIONS_SQL = _over_plays(
    "SELECT game_id, play_id, play_sequence, prev_home_score, home_score, prev_away_score, away_score FROM ("
    f"  SELECT *, lag(home_score) OVER (PARTITION BY game_id {_ORDER}) AS prev_home_score, "
    f"  lag(away_score) OVER (PARTITION BY game_id {_ORDER}) AS prev_away_score FROM plays "
    "  WHERE game_id IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL AND play_sequence IS NOT NULL"
    ") WHERE home_score < prev_home_score OR away_score < prev_away_score"
)
PLAY_TYPE_VOCABULARY_SQL = _over_plays(
    "SELECT play_type, any_value(play_type_simple) AS play_type_simple, COUNT(*)::BIGINT AS plays, "
    "lower(trim(play_type)) AS normalized FROM plays GROUP BY play_type"
)
