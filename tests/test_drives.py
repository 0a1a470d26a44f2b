"""Drive outcomes and drive efficiency are consistent with the plays they summarise."""

from collections import defaultdict

from pyspark.sql import functions as F

from huddle.operators import play_analytics as plays_mod
from huddle.plans.inputs import curated_games, curated_plays

OUTCOMES = {"touchdown", "field_goal", "safety", "turnover", "punt", "downs", "end_of_game", "end_of_half", "other"}


def test_drive_outcomes_and_efficiency(spark, sf001):
    games, plays = curated_games(spark, sf001), curated_plays(spark, sf001)
    drives = plays_mod.drive_outcomes(plays).collect()
    assert {d.outcome for d in drives} <= OUTCOMES
    real = plays.where("game_id IS NOT NULL AND drive_id IS NOT NULL AND play_id IS NOT NULL")
    assert len(drives) == real.select("game_id", "drive_id").distinct().count()
    # The drive's team is the team in possession on its first play.
    first = {}
    for r in real.select("game_id", "drive_id", "play_sequence", "play_id", "possession_team_id").collect():
        key = (r.game_id, r.drive_id)
        order = (r.play_sequence is None, r.play_sequence or 0, r.play_id)
        if key not in first or order < first[key][0]:
            first[key] = (order, r.possession_team_id)
    for d in drives:
        assert d.possession_team_id == first[(d.game_id, d.drive_id)][1]
    # Points that the team in possession scored itself, by a plain loop over each game.
    sides = {r.game_id: r for r in games.where("game_id IS NOT NULL AND season IS NOT NULL").collect()}
    own, known = defaultdict(int), {}
    for r in sorted(real.collect(), key=lambda r: (r.game_id, r.play_sequence is None, r.play_sequence or 0, r.play_id)):
        team, game = first[(r.game_id, r.drive_id)][1], sides.get(r.game_id)
        for score, side in ((r.home_score, "team1_id"), (r.away_score, "team2_id")):
            if score is not None:
                if r.scoring_play and game and team == game[side]:
                    own[(r.game_id, r.drive_id)] += max(0, score - known.get((r.game_id, side), 0))
                known[(r.game_id, side)] = score
    want = defaultdict(lambda: [0, 0, 0])
    for d in drives:
        if d.possession_team_id is not None and d.game_id in sides:
            w, points = want[(sides[d.game_id].season, d.possession_team_id)], own[(d.game_id, d.drive_id)]
            w[0] += 1
            w[1] += points > 0
            w[2] += points
    got = {(r.season, r.team_id): [r.drives, r.scoring_drives, r.points]
           for r in plays_mod.drive_efficiency(games, plays).collect()}
    assert got == dict(want)


def test_only_own_scores_count(spark):
    """A made-up game: a safety against team a, then a touchdown of team b."""
    games = spark.createDataFrame([("g", 2024, "a", "b")], "game_id string, season int, team1_id string, team2_id string")
    rows = [("g", "d1", "1", 1, 0, 2, True, "a"), ("g", "d2", "2", 2, 0, 8, True, "b")]
    plays = spark.createDataFrame(rows, "game_id string, drive_id string, play_id string, play_sequence int, home_score int, away_score int, scoring_play boolean, possession_team_id string")
    plays = plays.selectExpr("*", "0 AS yards_gained", "false AS is_turnover", "'Run' AS play_type_simple", "1 AS start_down", "1 AS period")
    assert [d.outcome for d in plays_mod.drive_outcomes(plays).orderBy("drive_id").collect()] == ["safety", "touchdown"]
    got = {r.team_id: (r.scoring_drives, r.points, r.touchdowns) for r in plays_mod.drive_efficiency(games, plays).collect()}
    assert got == {"a": (0, 0, 0), "b": (1, 6, 1)}
