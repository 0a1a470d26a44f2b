"""Jobs that read or merge all plays keep them in one partition a day, not one for each game."""

import pytest

from huddle.plans import layout
from huddle.plans.inputs import curated_plays


def test_relayout_job_writes_no_folder_for_each_game(spark, sf0001, monkeypatch):
    relayout, before = layout.relayout_plays, []

    def listed(spark, plays, path):
        before.extend(spark.read.parquet(path).inputFiles())
        return relayout(spark, plays, path)

    monkeypatch.setattr(layout, "relayout_plays", listed)
    assert layout.relayout_plays_job(spark, sf0001).count() == curated_plays(spark, sf0001).count()
    assert before and not any("game_id=" in file for file in before)
