"""Learned models meet their quality bars on held-out games and save their pipelines."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from huddle.operators import models
from huddle.plans.inputs import curated_games, curated_plays


def test_win_probability_beats_base_rate(spark, sf001, tmp_path):
    games, plays = curated_games(spark, sf001), curated_plays(spark, sf001)
    path = str(tmp_path / "win")
    scored = models.win_probability_model(games, plays, path)
    examples = models.win_examples(games, plays)
    base = examples.where(~models.is_test_game(F.col("game_id"))).agg(F.avg("label")).first()[0]
    j = scored.join(examples.select("game_id", "play_id", "label"), ["game_id", "play_id"])
    r = j.agg(
        F.avg((F.col("home_win_prob") - F.col("label")) ** 2).alias("mse"),
        F.avg((F.lit(base) - F.col("label")) ** 2).alias("base"),
        F.min("home_win_prob").alias("lo"), F.max("home_win_prob").alias("hi"),
    ).first()
    assert 0.0 <= r.lo and r.hi <= 1.0
    assert r.mse <= 0.85 * r.base
    assert os.path.isdir(path) and PipelineModel.load(path) is not None


def test_play_class_accuracy(spark, sf001, tmp_path):
    plays = curated_plays(spark, sf001)
    pred = models.play_class_from_text(plays, str(tmp_path / "cls"))
    labelled = plays.where("play_id IS NOT NULL AND play_text IS NOT NULL AND play_type IS NOT NULL")
    j = pred.join(labelled.select("game_id", "play_id", "play_type_simple"), ["game_id", "play_id"])
    acc = j.agg(F.avg((F.col("predicted_class") == F.col("play_type_simple")).cast("double"))).first()[0]
    assert acc >= 0.9
    assert set(r[0] for r in pred.select("predicted_class").distinct().collect()) <= {
        "Pass", "Run", "Punt", "Field Goal", "Other"
    }


def test_win_probability_timeline_covers_every_play(spark, sf001):
    games, plays = curated_games(spark, sf001), curated_plays(spark, sf001)
    timeline = models.win_probability_timeline(games, plays)
    known = games.where("game_id IS NOT NULL").select("game_id")
    expected = plays.where("play_id IS NOT NULL AND game_id IS NOT NULL").join(known, "game_id").count()
    r = timeline.agg(F.count("*").alias("n"), F.min("home_win_prob").alias("lo"),
                     F.max("home_win_prob").alias("hi")).first()
    assert r.n == expected and 0.0 <= r.lo and r.hi <= 1.0
    first_swings = timeline.where("swing IS NULL").select("game_id").distinct().count()
    assert first_swings == timeline.select("game_id").distinct().count()


def test_play_classifier_reads_its_plays_once(spark, monkeypatch):
    """Made-up plays whose types count how often they are computed."""
    computed = spark.sparkContext.accumulator(0)

    def play_type(play_id):
        computed.add(1)
        return None if play_id == "1" else "Rush"

    class Model:
        transform = staticmethod(lambda plays: plays.withColumn("predicted_class", F.lit("Run")))

    def fit(train):
        assert train.count() == train.distinct().count() == 1
        return Model

    monkeypatch.setattr(models, "fit_play_classifier", fit)
    plays = spark.createDataFrame([("5", "0", "run a"), ("1", "1", "run b"), ("1", "2", "run c")], "game_id string, play_id string, play_text string")
    plays = plays.withColumn("play_type", F.udf(play_type)("play_id")).withColumn("play_type_simple", F.lit("Run"))
    assert {r.play_id for r in models.play_class_from_text(plays).collect()} == {"0", "1"}
    assert computed.value == 3
