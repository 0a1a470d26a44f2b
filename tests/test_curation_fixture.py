"""Curation semantics on a hand-built set of landed documents with known results.

All documents below are made up for the test.
"""

import json

import pytest

from huddle.operators import reports
from huddle.operators.curate import curate_games, curate_plays
from huddle.sources.tables import parse_game_documents, parse_play_documents


def event(gid, date, t1, s1, t2=None, s2=None, status=None):
    competitors = [{"team": {"id": t1.lower(), "displayName": t1, "abbreviation": t1[:3].upper()}, "score": s1}]
    if t2 is not None:
        competitors.append({"team": {"id": t2.lower(), "displayName": t2, "abbreviation": t2[:3].upper()},
                            "score": s2})
    e = {"id": gid, "date": date, "season": {"year": 2024}, "week": {"number": "1"},
         "competitions": [{"competitors": competitors}]}
    if status:
        e["status"] = {"type": {"description": status}}
    return e


def scoreboard(events):
    return json.dumps({"requested_date_range": "", "max_games_requested": 20,
                       "scoreboard_response": {"events": events}})


def play(pid, type_text, scoring, turnover, wallclock, seq):
    p = {"id": pid, "sequenceNumber": str(seq), "text": f"play {pid}", "homeScore": seq, "awayScore": 0,
         "period": {"number": 1}, "clock": {"displayValue": "10:00"}}
    if type_text is not None:
        p["type"] = {"text": type_text}
    if scoring is not None:
        p["scoringPlay"] = scoring
    if turnover is not None:
        p["isTurnover"] = turnover
    if wallclock is not None:
        p["wallclock"] = wallclock
    return p


def summary(gid, drives=None):
    doc = {"header": {"id": gid}}
    if drives is not None:
        doc["drives"] = {"previous": [{"id": d, "plays": ps} for d, ps in drives]}
    return json.dumps(doc)


RUN1, RUN2 = "20240101T000000Z", "20240102T000000Z"

GAME_FILES = [
    (f"raw/games/scoreboard_{RUN1}.json", scoreboard([
        event("001", "2024-01-01T23:30:00Z", "Hawks", "7", "Owls", "10", "In Progress")])),
    (f"raw/games/scoreboard_{RUN2}.json", scoreboard([
        event("001", "2024-01-01T23:30:00Z", "Hawks", "24", "Owls", 17, "Final"),
        event("002", "2024-01-01T18:00Z", "Owls", "9", "Foxes", "10", "Final"),
        event("003", "2024-01-02T18:00:00Z", "Hawks", 20, "Foxes", "20", "Final"),
        event("004", "2024-01-07T20:00:00-05:00", "Owls", "0", "Hawks", "0", "Scheduled"),
        event("005", "TBD", "Foxes", "3"),
        event("006", "2024-01-02T18:00:00Z", "Owls", "n/a", "Foxes", "3", "Final"),
    ])),
    ("raw/games/scoreboard_20240103T000000Z.json", scoreboard([])),
]

PLAY_FILES = [
    (f"raw/plays/game_001_{RUN1}.json", summary("001", [
        ("d1", [play("p3", "Pass Reception", False, False, "2024-01-01T23:40:00Z", 3)])])),
    (f"raw/plays/game_001_{RUN2}.json", summary("001", [
        ("d1", [play("p1", "Pass Reception", False, False, "2024-01-01T23:31:00Z", 1),
                play("p2", "Rush", "false", "false", "2024-01-01T23:35:00Z", 2),
                play("p3", "Passing Touchdown", True, False, "2024-01-01T23:40:00Z", 3)]),
        ("d2", [play("p4", "Pass Interception Return", False, True, "2024-01-01T23:50:00Z", 4),
                play("p5", "Fake Punt Run", "TRUE", True, "2024-01-01T23:59:59Z", 5),
                play("p6", "PUNT", None, None, "2024-01-02T00:00:00Z", 6),
                play("p7", "Field Goal Good", True, False, None, 7)]),
        ("d3", []),
        ("d4", []),
    ])),
    (f"raw/plays/game_002_{RUN2}.json", summary("002", [
        ("d1", [play("p1", None, False, False, "2024-01-01T18:05:00Z", 1)])])),
    (f"raw/plays/game_003_{RUN2}.json", summary("003")),
]


@pytest.fixture(scope="module")
def games(spark):
    files = spark.createDataFrame(GAME_FILES, "path string, body string")
    return curate_games(parse_game_documents(files)).cache()


@pytest.fixture(scope="module")
def plays(spark):
    files = spark.createDataFrame(PLAY_FILES, "path string, body string")
    return curate_plays(parse_play_documents(files)).cache()


def test_counts(games, plays):
    row = reports.curated_counts(games, plays).first()
    assert (row.total_games, row.total_plays) == (7, 10)


def test_game_summary_order(games):
    ids = [r.game_id for r in reports.game_summary(games).collect()]
    assert ids == ["002", "001", "003", "006", "004", "005", None]


def test_newest_stamp_wins_and_winner(games):
    rows = {r.game_id: r for r in games.collect()}
    assert (rows["001"].team1_score, rows["001"].game_status, rows["001"].winner_team) == (24, "Final", "Hawks")
    assert rows["002"].winner_team == "Foxes"
    assert rows["006"].team1_score is None and rows["006"].winner_team == "Tie"
    assert rows["004"].dt.isoformat() == "2024-01-08"
    assert rows["005"].game_date is None and rows["005"].team2_id is None
    assert rows[None].winner_team == "Tie"


def test_wins_by_team(games):
    got = [(r.winner_team, r.wins) for r in reports.wins_by_team(games).collect()]
    assert got == [("Tie", 5), ("Foxes", 1), ("Hawks", 1)]


def test_play_type_distribution(plays):
    got = [(r.play_type_simple, r.play_count) for r in reports.play_type_distribution(plays).collect()]
    assert got == [("Other", 4), ("Pass", 3), ("Field Goal", 1), ("Punt", 1), ("Run", 1)]


def test_scoring_and_momentum(plays):
    assert [(r.game_id, r.scoring_plays) for r in reports.scoring_plays_by_game(plays).collect()] == [("001", 3)]
    got = [(r.game_id, r.total_momentum) for r in reports.momentum_by_game(plays).collect()]
    assert got == [("001", 24), ("002", 0), ("003", 0)]


def test_play_details(plays):
    rows = {(r.game_id, r.play_id): r for r in plays.collect()}
    assert rows[("001", "p3")].scoring_play is True
    assert rows[("001", "p5")].scoring_play is True and rows[("001", "p5")].momentum_score == 7
    assert rows[("001", "p6")].dt.isoformat() == "2024-01-02"
    assert rows[("001", "p7")].dt is None
    assert rows[("001", None)].drive_id == "d4"
    assert rows[("002", "p1")].play_type_simple == "Other"
    assert rows[("003", None)].play_type_simple == "Other"


def test_numeric_header_id_reads_as_text(spark):
    files = spark.createDataFrame(
        [("raw/plays/game_42_20240105T000000Z.json", summary(42, [("d1", [play("p1", "Kickoff", False, False, None, 1)])]))],
        "path string, body string",
    )
    rows = curate_plays(parse_play_documents(files)).collect()
    assert [(r.game_id, r.play_id) for r in rows] == [("42", "p1")]


def test_invalid_documents_give_one_null_row(spark):
    # Made-up broken documents: truncated, empty and not an object.
    broken = [
        ("raw/plays/game_9_20240105T000000Z.json", '{"header":{"id":"9"},"drives":{"previous":[{"id":"d"'),
        ("raw/plays/game_8_20240105T000000Z.json", ""),
        ("raw/plays/game_7_20240105T000000Z.json", "[1, 2]"),
    ]
    files = spark.createDataFrame(PLAY_FILES + broken, "path string, body string")
    rows = curate_plays(parse_play_documents(files)).collect()
    assert len(rows) == 11
    nulls = [r for r in rows if r.game_id is None]
    assert len(nulls) == 1 and nulls[0].play_id is None and nulls[0].play_type_simple == "Other"


def test_ids_keep_leading_zeros_through_storage(spark, games, tmp_path):
    from huddle.sources.curated import read_games, write_games

    write_games(games, str(tmp_path))
    back = read_games(spark, str(tmp_path))
    assert sorted(r.game_id for r in back.collect() if r.game_id) == ["001", "002", "003", "004", "005", "006"]
    assert back.where("dt IS NULL").count() == 2
