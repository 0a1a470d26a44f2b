"""Values of plays and corrections, against plain loops over the curated rows."""

from collections import defaultdict

import pytest
from reference import data_dir

from huddle.operators import situations
from huddle.operators.corrections import COMPARED, play_corrections, play_corrections_job
from huddle.plans.inputs import curated_games, curated_plays, landed_play_candidates


@pytest.fixture(scope="module")
def plays_by_game(spark, sf001):
    """Plays of each game between two teams in order, with the points that both sides gained."""
    teams = {g.game_id: (g.team1_id, g.team2_id) for g in curated_games(spark, sf001).collect() if g.game_id and g.team1_id and g.team2_id and g.team1_id != g.team2_id}
    games = defaultdict(list)
    for p in curated_plays(spark, sf001).collect():
        if p.game_id in teams:
            games[p.game_id].append(p)
    for game, plays in games.items():
        plays.sort(key=lambda p: (p.play_sequence is None, p.play_sequence or 0, p.play_id is None, p.play_id or ""))
        home = away = 0
        for at, p in enumerate(plays):
            points = None
            if p.home_score is not None and p.away_score is not None:
                points, home, away = (p.home_score - home, p.away_score - away), p.home_score, p.away_score
            plays[at] = (p, points, teams[game].index(p.possession_team_id) if p.possession_team_id in teams[game] else None)
    return games


def valued(games):
    """(play, side, band, value, points, half key) of the counted plays."""
    for game, plays in games.items():
        half = lambda p: None if p.period is None else 2 if p.period <= 2 else 4 if p.period <= 4 else p.period
        scored = [(p, points, side) for p, points, side in plays if points and half(p) is not None]
        for at, (p, points, side) in enumerate(scored):
            if side is None or p.start_down not in (1, 2, 3, 4) or not 1 <= (p.start_yardline or 0) <= 99:
                continue
            following = next((x for q, x, _ in scored[at:] if half(q) == half(p) and max(x) > 0), (0, 0))
            yield p, side, p.start_yardline // 10 * 10, following[side] - following[1 - side], points, (game, half(p))


def test_expected_points_and_points_added(spark, sf001, plays_by_game):
    rows, values = list(valued(plays_by_game)), defaultdict(list)
    for p, _, band, value, *_ in rows:
        values[p.start_down, band].append(value)
    mean = {k: sum(v) / len(v) for k, v in values.items()}
    got = {(r.start_down, r.yardline_band): (r.plays, r.expected_points) for r in situations.expected_points_by_situation_job(spark, sf001).collect()}
    assert got == {k: (len(v), pytest.approx(mean[k])) for k, v in values.items()} and len(got) > 20
    added = defaultdict(list)
    for (p, side, band, _, points, half), after in zip(rows, [*rows[1:], None]):
        gain = 0
        if max(points) <= 0 and after and after[5] == half:
            gain = mean[after[0].start_down, after[2]] * (1 if after[1] == side else -1)
        added[p.possession_team_id].append(points[side] - points[1 - side] + gain - mean[p.start_down, band])
    got = {r.team_id: (r.plays, r.points_added) for r in situations.team_points_added_job(spark, sf001).collect()}
    assert got == {team: (len(v), pytest.approx(sum(v), abs=2e-6)) for team, v in added.items()}


def test_fourth_down_choices(spark, sf001, plays_by_game):
    values = defaultdict(list)
    for p, _, band, value, *_ in valued(plays_by_game):
        kind = {"Pass": "go", "Run": "go", "Punt": "punt", "Field Goal": "field goal"}.get(p.play_type_simple)
        kind = kind or ("go" if any(x in (p.play_type or "").lower() for x in ("rush", "sack")) else None)
        if p.start_down == 4 and (p.start_distance or 0) >= 1 and kind:
            values[band, min(p.start_distance, 10), kind].append(value)
    got = situations.fourth_down_choices_job(spark, sf001).collect()
    assert {(r.yardline_band, r.to_go, r.choice): (r.plays, r.average_value) for r in got} == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in values.items()}
    for r in got:
        assert r.best == (r.average_value == max(x.average_value for x in got if (x.yardline_band, x.to_go) == (r.yardline_band, r.to_go)))


def test_red_zone_conversion(spark, sf001, plays_by_game):
    drives = defaultdict(lambda: [False, False])
    for game, plays in plays_by_game.items():
        for p, points, side in plays:
            if side is not None and p.drive_id is not None and p.play_id is not None:
                drive = drives[game, p.drive_id, p.possession_team_id]
                drive[0] |= p.start_down in (1, 2, 3, 4) and (p.start_yardline or 0) >= 80
                drive[1] |= bool(points) and points[side] >= 6
    want = defaultdict(list)
    for (_, _, team), (inside, touchdown) in drives.items():
        if inside:
            want[team].append(touchdown)
    got = {r.team_id: (r.red_zone_drives, r.touchdowns) for r in situations.red_zone_conversion_job(spark, sf001).collect()}
    assert got == {team: (len(v), sum(v)) for team, v in want.items()} and got


def test_corrections(spark):
    folder = data_dir("sf0.1")  # smaller tables hold none
    seen = defaultdict(dict)
    rows = landed_play_candidates(spark, folder).where("game_id IS NOT NULL AND play_id IS NOT NULL").collect()
    for r in sorted(rows, key=lambda r: (r.stamp is not None, r.stamp, r.path, r.drive_pos, r.play_pos)):
        seen[r.game_id, r.play_id][r.path] = r
    text = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else v.strftime("%Y-%m-%dT%H:%M:%S.%fZ") if hasattr(v, "strftime") else str(v)
    want = [(*key, c, new.path, new.stamp, text(old[c]), text(new[c])) for key, files in seen.items()
            for old, new in zip(list(files.values()), list(files.values())[1:]) for c in COMPARED if old[c] != new[c]]
    got = [tuple(r) for r in play_corrections_job(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and got


def test_a_value_that_changes_twice_is_logged_in_order(spark, sf001):
    row = landed_play_candidates(spark, sf001).where("game_id IS NOT NULL AND play_id IS NOT NULL").limit(1)
    texts = [("a", "one"), ("b", "two"), ("c", "two"), ("d", None), ("e", "one")]
    versions = row.drop("path", "play_text").crossJoin(spark.createDataFrame(texts, "path string, play_text string"))
    got = play_corrections(versions).orderBy("path").select("path", "column_name", "old_value", "new_value").collect()
    assert list(map(tuple, got)) == [("b", "play_text", "one", "two"), ("d", "play_text", "two", None), ("e", "play_text", None, "one")]
