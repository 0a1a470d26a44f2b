"""Refresh lifecycle: publish, warehouse load, archive, restore, compaction, merges, ingest."""

import json
import os

import pytest
from pyspark.sql import functions as F

from huddle.operators.curate import curate_games, curate_plays
from huddle.plans import ingest, layout, warehouse
from huddle.sources import storage
from huddle.sources.curated import  write_games
from huddle.sources.tables import (
    parse_game_documents,
    parse_play_documents,
    raw_game_files,
    raw_play_files,
    scoreboard_feed,
    summary_feed,
)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def curated(spark, sf0001):
    games = curate_games(parse_game_documents(raw_game_files(spark, sf0001)))
    plays = curate_plays(parse_play_documents(raw_play_files(spark, sf0001)))
    return games.checkpoint(eager=True), plays.checkpoint(eager=True)


def test_warehouse_load_is_repeatable_and_bounded(spark, curated, tmp_path):
    games, plays = curated
    spark.sql(f"CREATE DATABASE IF NOT EXISTS wh_test LOCATION '{tmp_path}/wh'")
    for _ in range(2):
        counts = warehouse.load_warehouse(spark, "wh_test", games, plays).first()
        assert tuple(counts) == (games.count(), plays.count(), plays.count())
    # A made-up abbreviation of 21 characters does not fit VARCHAR(20).
    bad = games.withColumn("team1_abbr", F.lit("X" * 21))
    with pytest.raises(warehouse.StringTooLong):
        warehouse.load_warehouse(spark, "wh_test", bad, plays)
    assert spark.table("wh_test.fact_games").count() == games.count()
    facts = warehouse.load_fact_plays_partitioned(spark, "wh_test", plays)
    assert facts.count() == plays.count() and facts.columns[0] == "game_id"


def test_backfill_replaces_only_the_range(spark, curated, tmp_path):
    import datetime as dt

    games, _ = curated
    root = str(tmp_path)
    write_games(games, root)
    lo, hi = dt.date(2024, 10, 1), dt.date(2024, 10, 31)
    outside = [d for d in os.listdir(os.path.join(root, "curated/games")) if d.startswith("dt=")
               and not ("2024-10-01" <= d[3:] <= "2024-10-31")]
    before = {d: sorted(os.listdir(os.path.join(root, "curated/games", d))) for d in outside}
    result = layout.backfill_game_days(spark, root, games, lo, hi)
    assert rows(result) == rows(games)
    for d, files in before.items():
        assert sorted(os.listdir(os.path.join(root, "curated/games", d))) == files


def test_relayout_keeps_rows(spark, curated, tmp_path):
    _, plays = curated
    out = layout.relayout_plays(spark, plays, str(tmp_path / "plays"))
    assert rows(out) == rows(plays)
    assert all(d.startswith("dt=") for d in os.listdir(tmp_path / "plays") if not d.startswith(("_", ".")))


def test_cap_applies_before_the_id_filter(spark):
    # A made-up response: ids a, empty, b, c with a cap of 3.
    body = json.dumps({"events": [{"id": "a"}, {"id": ""}, {"id": "b"}, {"id": "c"}]})
    feed = spark.createDataFrame([("2024-01-01", "2024-01-02 00:00:00", body)], "feed_date string, fetched_at string, body string")
    feed = feed.select(F.to_date("feed_date").alias("feed_date"), F.to_timestamp("fetched_at").alias("fetched_at"), "body")
    r = ingest.ingest_report(feed, "", 3).first()
    assert (r.games_found, r.games_saved, r.game_ids) == (4, 2, ["a", "b"])


def test_missing_summary_fails_before_any_write(spark, sf0001, tmp_path):
    feed = scoreboard_feed(spark, sf0001)
    summaries = summary_feed(spark, sf0001).limit(0)
    root = str(tmp_path)
    with pytest.raises(ingest.MissingSummaries):
        ingest.ingest_feeds(spark, feed, summaries, root, "20250301T000000Z")
    assert not storage.exists(spark, storage.join(root, storage.RAW_GAMES))
