"""The whole season: landing it day by day, and reading it back from all runs.

A refresh leaves only its own run in the active tables. ``land_season_by_day``
fills a root with one run for each day of the feed; ``season_history`` builds
season-long tables from the active data and every archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.functions.parse import format_stamp
from huddle.operators.curate import curate_games, curate_plays, game_candidates
from huddle.plans.ingest import latest_summaries, plan_summary_fetches, responses, scoreboard_documents, summary_documents
from huddle.session import configure, fresh_root
from huddle.sources.curated import read_games, read_plays, write_games, write_plays
from huddle.sources.storage import ARCHIVE, RAW_GAMES, RAW_PLAYS, add_documents, archived_runs, join, read_folders
from huddle.sources.tables import parse_game_documents, parse_play_documents, scoreboard_feed, summary_feed

ALL_GAMES = 2**31 - 1
SEASON = "season"


def land_season_by_day(spark: SparkSession, feed: DataFrame, summaries: DataFrame, root: str) -> DataFrame:
    """Land each feed day as a run of its own, stamped with the day's midnight; report every run.

    A day with a game that has no summary fails and lands nothing; the other days
    still land. All days are planned and written together, so the number of Spark
    jobs does not grow with the season. Landing a day again changes nothing.
    Responses without a feed day belong to no run.
    """
    configure(spark)
    feed = feed.where("feed_date IS NOT NULL")
    games = plan_summary_fetches(feed, max_games=ALL_GAMES).select("feed_date", "game_id").distinct()
    summarised = summaries.select("game_id", F.lit(True).alias("found")).distinct()
    games = games.join(summarised, "game_id", "left").checkpoint()
    failed = games.where("found IS NULL").select("feed_date").distinct()
    landed = games.join(failed, "feed_date", "left_anti")

    run_ts = format_stamp(F.col("feed_date").cast("timestamp"))
    boards = feed.join(failed, "feed_date", "left_anti")
    stamps = [r.stamp for r in boards.select(run_ts.alias("stamp")).distinct().collect()]
    day = F.concat(F.lit('"'), F.date_format("feed_date", "yyyyMMdd"), F.lit('"'))
    add_documents(scoreboard_documents(boards, run_ts, day, ALL_GAMES), root, RAW_GAMES, stamps)
    chosen = latest_summaries(summaries.join(landed, "game_id", "left_semi")).join(landed, "game_id")
    add_documents(summary_documents(chosen, run_ts), root, RAW_PLAYS, stamps)

    days = responses(feed, None).groupBy("feed_date").agg(F.count("*").alias("responses"))
    saved = landed.groupBy("feed_date").agg(F.count("*").alias("games_saved"))
    new = landed.groupBy("game_id").agg(F.min("feed_date").alias("feed_date")).groupBy("feed_date").agg(F.count("*").alias("new"))
    report = days.join(saved, "feed_date", "left").join(new, "feed_date", "left").join(failed.withColumn("failed", F.lit(True)), "feed_date", "left")
    # One row for each day of the season, so one task can add them up.
    so_far = F.coalesce(F.sum("new").over(Window.orderBy("feed_date")), F.lit(0))
    return report.select(
        "feed_date", F.when(F.col("failed"), "failed").otherwise("landed").alias("status"), "responses",
        F.coalesce("games_saved", F.lit(0)).alias("games_saved"), so_far.alias("games_so_far"),
    )


def all_documents(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Documents (path, body, run) of the active data and of all archives; the active run has no name."""
    folders = [join(root, dataset), *(join(root, ARCHIVE, run, dataset) for run in archived_runs(spark, root))]
    run = F.regexp_extract("file", f"/{ARCHIVE}/([^/]+)/{dataset}/", 1)
    return read_folders(spark, folders, dataset).select("path", "body", run.alias("run"))


def season_history(spark: SparkSession, root: str) -> DataFrame:
    """Write season-long games and plays below ``season`` and return the games with their plays and runs.

    Archives and active data stay as they are. A document that lies in several
    places, as after a restore, counts for one run.
    """
    configure(spark)
    season, boards = join(root, SEASON), all_documents(spark, root, RAW_GAMES)
    parsed = parse_game_documents(boards)
    write_games(curate_games(parsed), season)
    write_plays(curate_plays(parse_play_documents(all_documents(spark, root, RAW_PLAYS))), season, ("dt",))

    first_run = boards.groupBy("path").agg(F.min("run").alias("run"))
    listed = game_candidates(parsed).where("game_id IS NOT NULL").select("game_id", "path").distinct()
    runs = listed.join(first_run, "path").groupBy("game_id").agg(F.countDistinct("run").alias("runs"))
    plays = read_plays(spark, season).where("play_id IS NOT NULL").groupBy("game_id").agg(F.count("*").alias("plays"))
    return read_games(spark, season).join(runs, "game_id").join(plays, "game_id", "left").select(
        "game_id", "game_date", "team1_name", "team1_score", "team2_name", "team2_score", "game_status", "winner_team",
        F.coalesce("plays", F.lit(0)).alias("plays"), "runs",
    )


def land_season_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = fresh_root(spark, "season-by-day")
    return land_season_by_day(spark, scoreboard_feed(spark, source_dir), summary_feed(spark, source_dir), root)


# Reference SQL (DuckDB) for the report of every day.
LAND_SEASON_BY_DAY_SQL = """
WITH r AS (SELECT DISTINCT feed_date, fetched_at, body FROM scoreboard_feed WHERE feed_date IS NOT NULL),
ids AS (SELECT DISTINCT feed_date, json_extract_string(ev, '$.id') AS game_id
        FROM (SELECT feed_date, unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$.events[*]') END) AS ev FROM r)),
games AS (SELECT *, game_id IN (SELECT game_id FROM summary_feed WHERE game_id IS NOT NULL) AS found FROM ids WHERE game_id <> ''),
days AS (SELECT feed_date, COUNT(*) AS responses, feed_date IN (SELECT feed_date FROM games WHERE NOT found) AS failed FROM r GROUP BY feed_date),
landed AS (SELECT g.* FROM games g JOIN days d ON g.feed_date = d.feed_date AND NOT d.failed)
SELECT feed_date, CASE WHEN failed THEN 'failed' ELSE 'landed' END AS status, responses,
       (SELECT COUNT(*) FROM landed l WHERE l.feed_date = d.feed_date) AS games_saved,
       (SELECT COUNT(DISTINCT game_id) FROM landed l WHERE l.feed_date <= d.feed_date) AS games_so_far
FROM days d
"""
