"""Ingestion: land pending feed responses as raw documents for one run.

A response is a distinct ``scoreboard_feed`` row whose feed day lies in the
requested date range. The first ``max_games`` events of each response are
selected in body order; selected events with a NULL or empty id are skipped
but still use up a slot. Every remaining game needs its summary: the
``summary_feed`` row of that game id with the latest fetch. If any is
missing, ingestion fails before anything is written.

Per-response work (slicing the event list, collecting the kept ids in order)
is done with array functions inside each row, so the report needs no
shuffle. Finding each game's latest summary is an aggregate with ``max_by``,
combined map-side; only the selected games' summaries are joined and landed.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.session import configure, fresh_root
from huddle.sources.schemas import SCOREBOARD_RESPONSE_DDL
from huddle.sources.storage import RAW_GAMES, RAW_PLAYS, add_documents
from huddle.sources.tables import json_document, scoreboard_feed, summary_feed

DEFAULT_MAX_GAMES = 20


class MissingSummaries(RuntimeError):
    """Selected games have no summary response; nothing was written."""


def parse_date_range(date_range: str | None) -> tuple[dt.date, dt.date] | None:
    """'yyyyMMdd' or 'yyyyMMdd-yyyyMMdd' (inclusive) to a pair of dates; blank means all."""
    if date_range is None or not date_range.strip():
        return None
    parts = date_range.strip().split("-")
    if len(parts) == 1:
        parts = parts * 2
    if len(parts) != 2:
        raise ValueError(f"date range must be yyyyMMdd or yyyyMMdd-yyyyMMdd: {date_range!r}")
    lo, hi = (dt.datetime.strptime(p, "%Y%m%d").date() for p in parts)
    return lo, hi


def filter_date_range(df: DataFrame, column: str, date_range: str | None) -> DataFrame:
    """Rows whose ``column`` (a date) lies in the range; a blank range keeps all."""
    bounds = parse_date_range(date_range)
    if bounds is None:
        return df
    lo, hi = bounds
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def responses(feed: DataFrame, date_range: str | None) -> DataFrame:
    """Distinct scoreboard responses in range, with the ids of their events in order.

    A body is cut down to its hash and ids before exact repeats are dropped, so
    the shuffle carries no bodies.
    """
    events = json_document("body", SCOREBOARD_RESPONSE_DDL).getField("events")
    return filter_date_range(feed, "feed_date", date_range).select(
        "feed_date", "fetched_at", F.sha2("body", 256).alias("body_hash"), events.getField("id").alias("ids")
    ).dropDuplicates(["feed_date", "fetched_at", "body_hash"])


def _kept_ids(ids: Column, max_games: int) -> Column:
    return F.filter(F.slice(F.coalesce(ids, F.array()), 1, max_games), lambda i: i.isNotNull() & (i != ""))


def plan_summary_fetches(feed: DataFrame, date_range: str | None = "", max_games: int = DEFAULT_MAX_GAMES) -> DataFrame:
    """One row per kept event: feed_date, fetched_at, 0-based position, game_id."""
    r = responses(feed, date_range)
    ev = r.select(
        "feed_date", "fetched_at",
        F.posexplode(F.slice(F.coalesce("ids", F.array()), 1, max_games)).alias("position", "game_id"),
    )
    return ev.select(
        "feed_date", "fetched_at", F.col("position").cast("int").alias("position"),
        "game_id",
    ).where(F.col("game_id").isNotNull() & (F.col("game_id") != ""))


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """The latest-fetched summary body of each game id (ties: greater body)."""
    return summaries.groupBy("game_id").agg(
        F.max_by("body", F.struct("fetched_at", "body")).alias("body"),
        F.max("fetched_at").alias("fetched_at"),
    )


def missing_summaries(feed: DataFrame, summaries: DataFrame, date_range: str | None = "",
                      max_games: int = DEFAULT_MAX_GAMES) -> DataFrame:
    """Selected game ids without any summary response, with their first feed day."""
    selected = plan_summary_fetches(feed, date_range, max_games).groupBy("game_id").agg(
        F.min("feed_date").alias("first_feed_date")
    )
    have = summaries.select("game_id")
    return selected.join(have, "game_id", "left_anti")


def ingest_report(feed: DataFrame, date_range: str | None, max_games: int) -> DataFrame:
    """One row per response: events found, ids kept (in event order, repeats kept)."""
    r = responses(feed, date_range)
    kept = _kept_ids(F.col("ids"), max_games)
    return r.select(
        "feed_date", "fetched_at",
        F.lit(date_range if date_range is not None else "").alias("date_range_used"),
        F.coalesce(F.array_size("ids"), F.lit(0)).cast("int").alias("games_found"),
        F.size(kept).cast("int").alias("games_saved"),
        kept.alias("game_ids"),
    )


def wrap_scoreboard(body: Column, requested: Column, max_games: int) -> Column:
    """The landed scoreboard envelope around an unchanged response body; ``requested`` is JSON text."""
    return F.concat(
        F.lit('{"requested_date_range":'), requested,
        F.lit(f',"max_games_requested":{int(max_games)},"scoreboard_response":'), body, F.lit("}"),
    )


def scoreboard_documents(feed: DataFrame, run_ts: Column, requested: Column, max_games: int) -> DataFrame:
    """The distinct responses as documents (path, body) of a run."""
    n = F.abs(F.xxhash64("feed_date", "fetched_at", F.sha2("body", 256))).cast("string")
    day = F.date_format("feed_date", "yyyyMMdd")
    path = F.concat(F.lit(f"{RAW_GAMES}/scoreboard_"), day, F.lit("_"), n, F.lit("_"), run_ts, F.lit(".json"))
    return feed.select(path.alias("path"), wrap_scoreboard(F.col("body"), requested, max_games).alias("body")).dropDuplicates(["path"])


def summary_documents(summaries: DataFrame, run_ts: Column) -> DataFrame:
    """One summary for each game as documents (path, body) of a run."""
    return summaries.select(F.concat(F.lit(f"{RAW_PLAYS}/game_"), "game_id", F.lit("_"), run_ts, F.lit(".json")).alias("path"), "body")


def ingest_feeds(spark: SparkSession, feed: DataFrame, summaries: DataFrame, root: str, run_ts: str,
                 date_range: str | None = "", max_games: int = DEFAULT_MAX_GAMES) -> DataFrame:
    """Land one run's responses and selected summaries under ``root``; return the report.

    Scoreboards land as raw/games/scoreboard_<feed day>_<n>_<run_ts>.json and
    summaries as raw/plays/game_<id>_<run_ts>.json, so each file's stamp is
    the run stamp. Landings of earlier runs stay. Fails with ``MissingSummaries`` before any write.
    """
    configure(spark)
    missing = missing_summaries(feed, summaries, date_range, max_games)
    absent = [r.game_id for r in missing.select("game_id").limit(20).collect()]
    if absent:
        raise MissingSummaries(f"no summary response for selected games, e.g. {absent}")

    boards = filter_date_range(feed, "feed_date", date_range)
    requested = F.lit(json.dumps(date_range or ""))
    add_documents(scoreboard_documents(boards, F.lit(run_ts), requested, max_games), root, RAW_GAMES, [run_ts])

    kept = plan_summary_fetches(feed, date_range, max_games).select("game_id").distinct()
    chosen = latest_summaries(summaries.join(kept, "game_id", "left_semi"))
    add_documents(summary_documents(chosen, F.lit(run_ts)), root, RAW_PLAYS, [run_ts])
    return ingest_report(feed, date_range, max_games)


# Jobs. The source tables hold the whole season, so the default range keeps all.

DEFAULT_RUN_TS = "20250301T000000Z"


def plan_summary_fetches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return plan_summary_fetches(scoreboard_feed(spark, source_dir))


def missing_summaries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return missing_summaries(scoreboard_feed(spark, source_dir), summary_feed(spark, source_dir))


def ingest_feeds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    root = fresh_root(spark, "ingest")
    return ingest_feeds(
        spark, scoreboard_feed(spark, source_dir), summary_feed(spark, source_dir), root, DEFAULT_RUN_TS
    )


# Reference SQL (DuckDB) for the fetch plan with the default parameters
# (all dates, 20 games per response).

PLAN_SUMMARY_FETCHES_SQL = """
WITH r AS (SELECT DISTINCT feed_date, fetched_at, body FROM scoreboard_feed),
e AS (SELECT feed_date, fetched_at,
             CASE WHEN json_valid(body) THEN json_extract(body, '$.events[*]') END AS evs FROM r),
x AS (SELECT feed_date, fetched_at, unnest(evs[1:20]) AS ev,
             unnest(range(least(len(evs), 20))) AS position
      FROM e WHERE len(evs) > 0)
SELECT feed_date, timezone('UTC', fetched_at) AS fetched_at, CAST(position AS INTEGER) AS position,
       json_extract_string(ev, '$.id') AS game_id
FROM x WHERE json_extract_string(ev, '$.id') IS NOT NULL AND json_extract_string(ev, '$.id') <> ''
"""

MISSING_SUMMARIES_SQL = f"""
WITH plan AS ({PLAN_SUMMARY_FETCHES_SQL})
SELECT game_id, MIN(feed_date) AS first_feed_date FROM plan
WHERE game_id NOT IN (SELECT game_id FROM summary_feed WHERE game_id IS NOT NULL)
GROUP BY game_id
"""

INGEST_FEEDS_SQL = """
WITH r AS (SELECT DISTINCT feed_date, fetched_at, body FROM scoreboard_feed),
e AS (SELECT feed_date, fetched_at,
             CASE WHEN json_valid(body) THEN json_extract(body, '$.events[*]') END AS evs FROM r),
k AS (SELECT *, list_filter(list_transform(COALESCE(evs, [])[1:20], lambda x: json_extract_string(x, '$.id')),
                            lambda i: i IS NOT NULL AND i <> '') AS ids FROM e)
SELECT feed_date, timezone('UTC', fetched_at) AS fetched_at, '' AS date_range_used,
       CAST(COALESCE(len(evs), 0) AS INTEGER) AS games_found, CAST(len(ids) AS INTEGER) AS games_saved,
       ids AS game_ids
FROM k
"""
