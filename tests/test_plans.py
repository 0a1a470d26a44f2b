"""Physical plans have the shape the jobs rely on at scale."""

from huddle.operators import reports
from huddle.plans.inputs import curated_plays
from huddle.sources.curated import read_games, read_plays, write_games, write_plays
from huddle.operators.curate import curate_games
from huddle.sources.tables import parse_game_documents, raw_game_files


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_candidates_before_the_shuffle(spark, sf0001):
    text = plan_text(curated_plays(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text
    partial = text.index("Partial")
    exchange = text.index("Exchange hashpartitioning(game_id")
    # The partial limit sits below (is printed after) the exchange on the key.
    assert partial > exchange


def test_game_summary_is_a_top_k(spark, sf0001):
    games = curate_games(parse_game_documents(raw_game_files(spark, sf0001)))
    assert "TakeOrderedAndProject" in plan_text(reports.game_summary(games))


def test_stored_tables_prune_columns_partitions_and_push_filters(spark, sf0001, tmp_path):
    root = str(tmp_path)
    write_games(curate_games(parse_game_documents(raw_game_files(spark, sf0001))), root)
    write_plays(curated_plays(spark, sf0001), root)
    wins = plan_text(reports.wins_by_team(read_games(spark, root)))
    assert "ReadSchema: struct<winner_team:string>" in wins
    scoring = reports.scoring_plays_by_game(read_plays(spark, root).where("dt >= DATE'2024-10-01'"))
    text = plan_text(scoring)
    assert "PartitionFilters: [isnotnull(dt" in text
    assert "EqualTo(scoring_play,true)" in text
