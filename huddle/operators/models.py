"""Learned models over the curated plays, trained and scored with Spark ML.

Both models hold out the same games for testing: games whose id is made only
of digits with a value divisible by 5. Training and scoring are distributed
Spark ML pipelines; fitted pipelines are saved so new plays can be scored.

* ``win_probability_model``: logistic regression of "the home side (team1)
  won" on the game state at each play: score margin, time elapsed and their
  interaction, down, distance, field position and possession. Missing values
  are replaced by neutral defaults with a flag per feature, never dropped.
* ``win_probability_timeline``: the same model fitted on every decided
  finished game and applied to every play of every game, with the swing of
  the probability from one play to the next.
* ``play_class_from_text``: multinomial logistic regression on TF-IDF of the
  words and word pairs of the play description, predicting the simplified
  play class; it fills the class of plays whose type is missing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.operators.play_analytics import clock_seconds
from huddle.operators.team_analytics import finished_games
from huddle.plans.inputs import curated_games, curated_plays
from huddle.session import configure, fresh_root


def is_test_game(game_id: Column) -> Column:
    """Held-out games: ids of digits only whose value is divisible by 5."""
    digits = game_id.rlike(r"^[0-9]+$")
    return F.coalesce(digits & (F.substring(game_id, -1, 1).isin("0", "5")), F.lit(False))


def _filled(c: Column, default: float, name: str) -> list[Column]:
    return [
        F.coalesce(c.cast("double"), F.lit(default)).alias(name),
        c.isNull().cast("double").alias(f"{name}_missing"),
    ]


WIN_FEATURES = (
    "margin", "margin_missing", "elapsed", "elapsed_missing", "margin_x_elapsed",
    "down", "down_missing", "distance", "distance_missing", "yardline", "yardline_missing",
    "home_has_ball", "possession_missing",
)


def _state_columns(j: DataFrame) -> DataFrame:
    """Feature columns of the game state after each play (plays joined to team1_id, label)."""
    remaining = clock_seconds(F.col("clock"))
    elapsed = F.when(
        F.col("period").between(1, 5) & remaining.isNotNull(),
        F.least(((F.col("period") - 1) * 900 + (900 - remaining)) / 3600.0, F.lit(1.0)),
    ).when(F.col("period").isNotNull(), F.least((F.col("period") - 0.5) / 4.0, F.lit(1.0)))
    margin = F.col("home_score") - F.col("away_score")
    j = j.select(
        "game_id", "play_id", "play_sequence", "label",
        *_filled(margin, 0.0, "margin"),
        *_filled(elapsed, 0.5, "elapsed"),
        *_filled(F.col("start_down"), 1.0, "down"),
        *_filled(F.col("start_distance"), 10.0, "distance"),
        *_filled(F.col("start_yardline"), 50.0, "yardline"),
        F.when(F.col("possession_team_id") == F.col("team1_id"), 1.0).otherwise(0.0).alias("home_has_ball"),
        F.col("possession_team_id").isNull().cast("double").alias("possession_missing"),
    )
    return j.withColumn("margin_x_elapsed", F.col("margin") * F.col("elapsed"))


def win_examples(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Plays of decided finished games with state features and the home-win label."""
    g = finished_games(games).where(F.col("team1_score") != F.col("team2_score")).select(
        "game_id", "team1_id", (F.col("team1_score") > F.col("team2_score")).cast("double").alias("label")
    )
    p = plays.where(F.col("play_id").isNotNull() & F.col("game_id").isNotNull())
    return _state_columns(p.join(g, "game_id"))


def fit_win_model(train: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(WIN_FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=200)
    return Pipeline(stages=[assembler, lr]).fit(train)


def win_probability_model(games: DataFrame, plays: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on non-test games, save the model, return home-win probabilities of test plays."""
    examples = win_examples(games, plays)
    test = is_test_game(F.col("game_id"))
    model = fit_win_model(examples.where(~test))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(examples.where(test))
    return scored.select(
        "game_id", "play_id", vector_to_array("probability")[1].alias("home_win_prob")
    )


def state_features(games: DataFrame, plays: DataFrame) -> DataFrame:
    """State features of every play of every game with an id (finished or not, no label)."""
    g = games.where(F.col("game_id").isNotNull()).select(
        "game_id", "team1_id", F.lit(None).cast("double").alias("label")
    )
    p = plays.where(F.col("play_id").isNotNull() & F.col("game_id").isNotNull())
    return _state_columns(p.join(g, "game_id"))


def win_probability_timeline(games: DataFrame, plays: DataFrame, model_path: str | None = None) -> DataFrame:
    """Home-win probability after every play of every game, and its swing from the previous play.

    The model is fitted on all decided finished games and applied to the plays
    of every game with an id, finished or not.
    """
    model = fit_win_model(win_examples(games, plays))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(state_features(games, plays)).select(
        "game_id", "play_id", "play_sequence", vector_to_array("probability")[1].alias("home_win_prob")
    )
    w = Window.partitionBy("game_id").orderBy(
        F.col("play_sequence").asc_nulls_last(), F.col("play_id").asc_nulls_last()
    )
    return scored.withColumn(
        "swing", F.col("home_win_prob") - F.lag("home_win_prob").over(w)
    )


def fit_play_classifier(train: DataFrame) -> PipelineModel:
    stages = [
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="play_text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 16),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=1 << 16),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=0.01, elasticNetParam=0.0, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[0].labelsArray[0]
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=list(labels))
    return PipelineModel(stages=[*model.stages[1:], to_text])


def play_class_from_text(plays: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predict the play class from the description for test-game plays and untyped plays."""
    p = plays.where(F.col("play_id").isNotNull() & F.col("play_text").isNotNull())
    # Fitting reads the plays several times; stored, they are curated once.
    p = p.select("game_id", "play_id", "play_text", "play_type", "play_type_simple").checkpoint()
    test = is_test_game(F.col("game_id"))
    labelled = p.where(F.col("play_type").isNotNull())
    train = labelled.where(~test).select("play_text", F.col("play_type_simple").alias("label_text"))
    model = fit_play_classifier(train)
    if model_path:
        model.write().overwrite().save(model_path)
    targets = p.where(test | F.col("play_type").isNull())
    return model.transform(targets).select("game_id", "play_id", "predicted_class")


def win_probability_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    root = fresh_root(spark, "win-probability")
    return win_probability_model(
        curated_games(spark, source_dir), curated_plays(spark, source_dir), f"{root}/model"
    )


def win_probability_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    root = fresh_root(spark, "win-timeline")
    return win_probability_timeline(
        curated_games(spark, source_dir), curated_plays(spark, source_dir), f"{root}/model"
    )


def play_class_from_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    root = fresh_root(spark, "play-class")
    return play_class_from_text(curated_plays(spark, source_dir), f"{root}/model")
