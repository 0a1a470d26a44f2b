"""Approximate aggregates and iterative ratings against brute-force computations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from huddle.operators import ratings, sketches
from huddle.operators.team_analytics import finished_games, two_team_games
from huddle.plans.inputs import curated_games, curated_plays


@pytest.fixture(scope="module")
def plays(spark, sf001):
    return curated_plays(spark, sf001).checkpoint(eager=True)


@pytest.fixture(scope="module")
def games(spark, sf001):
    return curated_games(spark, sf001).checkpoint(eager=True)


def test_distinct_plays_by_team_within_5_percent(plays):
    est = {r[0]: r[1] for r in sketches.approx_distinct_plays_by_team(plays).collect()}
    exact = Counter()
    for r in plays.where("possession_team_id IS NOT NULL AND play_id IS NOT NULL").select(
        "possession_team_id", "game_id", "play_id"
    ).distinct().collect():
        exact[r[0]] += 1
    assert set(est) == set(exact)
    for team, n in exact.items():
        assert abs(est[team] - n) <= 0.05 * n


def test_distinct_games_by_day_within_5_percent(plays):
    est = {r[0]: r[1] for r in sketches.approx_distinct_games_by_day(plays).collect()}
    exact = defaultdict(set)
    for r in plays.where("dt IS NOT NULL AND game_id IS NOT NULL").select("dt", "game_id").collect():
        exact[r[0]].add(r[1])
    assert set(est) == set(exact)
    for day, ids in exact.items():
        assert abs(est[day] - len(ids)) <= 0.05 * len(ids)


def test_yardage_quantiles_rank_error(plays):
    values = defaultdict(list)
    for r in plays.where("play_id IS NOT NULL AND yards_gained IS NOT NULL").select(
        "play_type_simple", "yards_gained"
    ).collect():
        values[r[0]].append(r[1])
    for r in sketches.approx_yardage_quantiles(plays).collect():
        xs = sorted(values[r.play_type_simple])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            target = math.ceil(q * n)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_frequent_play_types_bounds(plays):
    rows = plays.where("play_id IS NOT NULL AND play_type IS NOT NULL").select("play_type").collect()
    true = Counter(r[0] for r in rows)
    n = len(rows)
    got = {r.play_type: r.est_count for r in sketches.approx_frequent_play_types(plays).collect()}
    for t, c in true.items():
        if c >= 0.01 * n:
            assert t in got
    for t, est in got.items():
        assert true[t] >= 0.009 * n
        assert abs(est - true[t]) <= 0.001 * n


def test_frequent_items_with_tight_summary(spark):
    # Made-up skewed stream: two heavy items and a long tail, with few counters.
    items = ["a"] * 500 + ["b"] * 300 + [f"t{i}" for i in range(200)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(4)
    got = {r.item: r.est_count for r in sketches.frequent_items(df, "item", support=0.2, epsilon=0.05).collect()}
    assert set(got) == {"a", "b"}
    assert abs(got["a"] - 500) <= 0.05 * 1000 and abs(got["b"] - 300) <= 0.05 * 1000


def _finished_pairs(games):
    g = two_team_games(finished_games(games)).where("game_date IS NOT NULL AND game_id IS NOT NULL")
    return g.orderBy("game_date", "game_id").select(
        "team1_id", "team2_id", "team1_score", "team2_score"
    ).collect()


def test_elo_equals_sequential_updates(games):
    rating = defaultdict(lambda: 1500.0)
    played = Counter()
    for t1, t2, s1, s2 in _finished_pairs(games):
        e1 = 1.0 / (1.0 + 10 ** ((rating[t2] - rating[t1]) / 400.0))
        res = 1.0 if s1 > s2 else (0.0 if s1 < s2 else 0.5)
        d = 20.0 * (res - e1)
        rating[t1] += d
        rating[t2] -= d
        played[t1] += 1
        played[t2] += 1
    got = {r.team_id: (r.rating, r.games) for r in ratings.elo_ratings(games).collect()}
    assert set(got) == set(played)
    for t in played:
        assert got[t][0] == pytest.approx(rating[t], abs=1e-9)
        assert got[t][1] == played[t]
    assert sum(v[0] for v in got.values()) == pytest.approx(1500.0 * len(got))


def test_elo_history_follows_each_game(games):
    rating = defaultdict(lambda: 1500.0)
    after = {}
    for t1, t2, s1, s2, gid in _finished_pairs_with_ids(games):
        e1 = 1.0 / (1.0 + 10 ** ((rating[t2] - rating[t1]) / 400.0))
        d = 20.0 * ((1.0 if s1 > s2 else (0.0 if s1 < s2 else 0.5)) - e1)
        rating[t1] += d
        rating[t2] -= d
        after[(t1, gid)], after[(t2, gid)] = rating[t1], rating[t2]
    got = {(r.team_id, r.game_id): r.rating for r in ratings.team_elo_history(games).collect()}
    assert set(got) == set(after)
    for key, value in after.items():
        assert got[key] == pytest.approx(value, abs=1e-9)


def test_elo_takes_few_steps_for_a_long_chain_of_games(spark, monkeypatch):
    """Three teams that only meet each other play a chain as long as the schedule."""
    monkeypatch.setattr(ratings, "ELO_RUN_GAMES", 100)
    teams, rating, rows = "abc", dict.fromkeys("abcxy", 1500.0), []
    for i in range(300):
        one, two = ("x", "y") if i % 10 == 0 else (teams[i % 3], teams[(i + 1) % 3])
        rows.append((f"{i:03d}", one, two, i * 7 % 5, i * 3 % 4))
        result = 0.5 if rows[-1][3] == rows[-1][4] else float(rows[-1][3] > rows[-1][4])
        d = 20.0 * (result - 1.0 / (1.0 + 10 ** ((rating[two] - rating[one]) / 400.0)))
        rating[one], rating[two] = rating[one] + d, rating[two] - d
    games = spark.createDataFrame(rows, "game_id string, team1_id string, team2_id string, team1_score int, team2_score int").selectExpr(
        "*", "2024 AS season", "'Final' AS game_status", "TIMESTAMP'2024-09-01 17:00:00' + make_interval(0, 0, 0, 0, CAST(game_id AS INT)) AS game_date"
    )
    steps, cut = [], ratings._cut
    monkeypatch.setattr(ratings, "_cut", lambda df: steps.append(1) or cut(df))
    got = {r.team_id: r.rating for r in ratings.elo_ratings(games).collect()}
    assert got == pytest.approx(rating, abs=1e-9) and len(steps) < 30
    steps.clear()
    history = ratings.team_elo_history(games).collect()
    last = {r.team_id: r.rating for r in sorted(history, key=lambda r: r.games_played)}
    assert len(history) == 600 and last == pytest.approx(rating, abs=1e-9) and len(steps) < 30


def _finished_pairs_with_ids(games):
    g = two_team_games(finished_games(games)).where("game_date IS NOT NULL AND game_id IS NOT NULL")
    return g.orderBy("game_date", "game_id").select(
        "team1_id", "team2_id", "team1_score", "team2_score", "game_id"
    ).collect()


def test_pagerank_matches_dense_power_iteration(games):
    pairs = _finished_pairs(games)
    nodes = sorted({t for p in pairs for t in p[:2]})
    idx = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for t1, t2, s1, s2 in pairs:
        if s1 != s2:
            loser, winner = (t2, t1) if s1 > s2 else (t1, t2)
            w[idx[loser], idx[winner]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        out = w.sum(axis=1)
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += r[u] * w[u] / out[u]
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {row.team_id: row.rank for row in ratings.team_rank_by_wins_graph(games).collect()}
    assert sum(got.values()) == pytest.approx(1.0)
    for t in nodes:
        assert got[t] == pytest.approx(r[idx[t]], abs=1e-9)


def test_components_match_union_find(games):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in two_team_games(games).select("team1_id", "team2_id").collect():
        a, b = find(r[0]), find(r[1])
        if a != b:
            parent[max(a, b)] = min(a, b)
    got = {r.team_id: (r.component_id, r.component_size) for r in ratings.schedule_components(games).collect()}
    members = defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    assert set(got) == set(parent)
    for root, ts in members.items():
        smallest = min(ts)
        for t in ts:
            assert got[t] == (smallest, len(ts))


def test_bradley_terry_is_the_likelihood_maximum(games):
    got = {r.team_id: (r.strength, r.decided_games) for r in ratings.team_strength_model(games).collect()}
    wins, opps = Counter(), defaultdict(list)
    for t1, t2, s1, s2 in _finished_pairs_all(games):
        if s1 == s2:
            continue
        wins[t1 if s1 > s2 else t2] += 1
        opps[t1].append(t2)
        opps[t2].append(t1)
    for t, (p, n) in got.items():
        assert n == len(opps[t])
        grad = wins[t] + 1 - sum(p / (p + got[o][0]) for o in opps[t]) - 2 * p / (p + 1.0)
        assert abs(grad) < 1e-8


def _finished_pairs_all(games):
    g = two_team_games(finished_games(games))
    return g.select("team1_id", "team2_id", "team1_score", "team2_score").collect()
