"""Only a body that is exactly one JSON object counts as a document."""

import pytest

from huddle.operators.curate import curate_plays
from huddle.plans.ingest import plan_summary_fetches
from huddle.sources.tables import parse_play_documents, scoreboard_feed
from huddle.streaming.curation import deliver_alerts

PLAY = '{"header":{"id":"g"},"drives":{"previous":[{"id":"d","plays":[{"id":"p","scoringPlay":true,"homeScore":7,"awayScore":0}]}]}}'
FILES = "path string, body string"


# Bodies made up for the test; all but the first two are deliberately broken.
@pytest.mark.parametrize("body, game", [
    (PLAY, "g"), (f" {PLAY}\n", "g"), (PLAY + " more", None), (PLAY + PLAY, None), (f"{PLAY},{PLAY}", None), (f"[{PLAY}]", None), (PLAY + "] junk", None), (PLAY + ",", None), ("", None), (None, None),
])
def test_curation_takes_one_object(spark, body, game):
    files = spark.createDataFrame([("a", body)], FILES)
    assert [r.game_id for r in curate_plays(parse_play_documents(files)).collect()] == [game]


def test_fetch_plan_shuffles_no_bodies(spark, sf0001):
    plan = plan_summary_fetches(scoreboard_feed(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert "first(body" not in plan and plan.count("from_json") == 1


def test_a_batch_that_runs_again_delivers_its_alerts_again(spark, tmp_path):
    table, outbox = str(tmp_path / "alerts"), str(tmp_path / "outbox")
    files = spark.createDataFrame([("game_g_20240910T000000Z.json", PLAY)], FILES)
    for epoch, alerts in ((0, 1), (0, 1), (1, 0)):
        deliver_alerts(spark, files, epoch, table, outbox)
        assert spark.read.schema("play_id string").json(f"{outbox}/epoch={epoch}").count() == alerts
