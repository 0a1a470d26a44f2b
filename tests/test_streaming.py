"""Streaming curation equals batch curation, whatever the arrival order."""

from pyspark.sql import functions as F

from huddle.operators.curate import curate_games, curate_plays
from huddle.sources.tables import parse_game_documents, parse_play_documents, raw_game_files, raw_play_files
from huddle.streaming import curation


def _arrive_in_waves(files, inbox, waves=3):
    wave = F.pmod(F.xxhash64("path"), F.lit(waves))
    for i in range(waves):
        files.where(wave == i).write.mode("append").parquet(inbox)


def test_stream_curate_plays_matches_batch(spark, sf0001, tmp_path):
    files = raw_play_files(spark, sf0001)
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "state")
    _arrive_in_waves(files, inbox)
    cols = ["game_id", "play_id", "play_sequence", "scoring_play", "home_score", "dt", "momentum_score"]
    streamed = curation.stream_curate_plays(spark, inbox, root).select(*cols)
    batch = curate_plays(parse_play_documents(files)).select(*cols)
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    # A restart with nothing new leaves the table as it is.
    again = curation.stream_curate_plays(spark, inbox, root).select(*cols)
    assert again.count() == batch.count()


def test_stream_curate_games_matches_batch(spark, sf0001, tmp_path):
    files = raw_game_files(spark, sf0001)
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "state")
    _arrive_in_waves(files, inbox)
    cols = ["game_id", "game_date", "team1_score", "team2_score", "game_status", "dt", "winner_team"]
    streamed = curation.stream_curate_games(spark, inbox, root).select(*cols)
    batch = curate_games(parse_game_documents(files)).select(*cols)
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_play_streams_keep_few_partitions_however_many_games(spark, tmp_path):
    # Summaries made up for this test: 200 games of one play each.
    files = spark.range(200).selectExpr(
        "concat('raw/plays/game_', id, '_20241001T000000Z.json') AS path",
        """concat('{"header":{"id":"', id, '"},"drives":{"previous":[{"id":"1","plays":[{"id":"1","wallclock":"2024-10-01T00:07:00Z"}]}]}}') AS body""",
    )
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "state")
    files.write.parquet(inbox)
    counts = curation.stream_plays_per_quarter_hour(spark, inbox, root)
    assert counts.count() == 200 and {r.plays for r in counts.collect()} == {1}
    for table in ("plays", "quarter_hours"):
        assert len([p for p in (tmp_path / "state" / table).iterdir() if p.is_dir()]) <= curation.BUCKETS
