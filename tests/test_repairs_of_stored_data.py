"""Stored documents and partitions whose contents or keys hold awkward characters."""

import datetime as dt

import pytest

from huddle.operators.play_analytics import play_sequence_gaps
from huddle.operators.ratings import schedule_components
from huddle.plans.ingest import ingest_feeds
from huddle.plans.warehouse import preview_fact_plays_loaded_job
from huddle.sources.storage import land_documents, read_landed


def test_documents_keep_their_text_and_path(spark, tmp_path):
    bodies = {"a.json": '{\n  "id": 1\n}', "b.json": "{}\n", "c.json": "{}\r\n\n", "d.json": "", "e.json": None, "x/a.json": "{}", "y/a.json": "[\u2028é]"}
    bodies = {f"raw/games/{name}": body for name, body in bodies.items()}
    land_documents(spark.createDataFrame(list(bodies.items()), "path string, body string"), str(tmp_path), "raw/games")
    assert {r.path: r.body for r in read_landed(spark, str(tmp_path), "raw/games").collect()} == bodies


def test_sequence_gap_over_the_whole_int_range(spark):
    plays = spark.createDataFrame([("g", 0), ("g", 2147483647)], "game_id string, play_sequence int")
    assert play_sequence_gaps(plays).first().missing == 2147483646


def test_a_chain_of_teams_is_one_component(spark):
    games = spark.createDataFrame([(f"g{i}", f"t{i:02}", f"t{i + 1:02}") for i in range(12)], "game_id string, team1_id string, team2_id string")
    assert schedule_components(games).select("component_id").distinct().count() == 1


def feeds(spark):
    """One response with one game, and its summary, made up for these tests."""
    day, now = dt.date(2024, 9, 8), dt.datetime(2024, 9, 9)
    boards = spark.createDataFrame([(day, now, '{"events":[{"id":"1"}]}')], "feed_date date, fetched_at timestamp, body string")
    return boards, spark.createDataFrame([("1", now, "{}")], "game_id string, fetched_at timestamp, body string")


def landed(spark, root, name):
    land_documents(spark.createDataFrame([(f"raw/games/{name}", "{}")], "path string, body string"), root, "raw/games")


def names(spark, root):
    return [r.path for r in read_landed(spark, root, "raw/games").collect()]


def test_a_second_run_keeps_earlier_landings(spark, tmp_path):
    for stamp in ("20240910T000000Z", "20240911T000000Z", "20240911T000000Z"):
        ingest_feeds(spark, *feeds(spark), str(tmp_path), stamp)
    for dataset in ("raw/games", "raw/plays"):
        assert read_landed(spark, str(tmp_path), dataset).count() == 2
