"""Team ratings and schedule graphs, computed as iterative DataFrame jobs.

Every algorithm here keeps its state (one row per team) as a DataFrame and
updates it with joins and aggregates per iteration; the state is checkpointed
to the shared checkpoint folder each iteration, so the lineage stays short
and a lost executor never forces a replay of earlier iterations. The driver
only decides when to stop.

* ``schedule_components``: min-label propagation on the undirected graph of
  teams that met; converges in (graph diameter) iterations.
* ``team_rank_by_wins_graph``: PageRank by power iteration on loser → winner
  edges, dangling teams spreading their rank uniformly.
* ``elo_ratings``: sequential Elo. Each game needs the ratings that earlier
  games left, so the schedule is cut by kickoff into runs of bounded size, one
  after the other. Within a run, groups of teams that never met are rated in
  parallel. The result equals processing the games one by one in kickoff order.
* ``team_strength_model``: Bradley-Terry maximum likelihood as a logistic
  regression, with one virtual win and loss against a fixed reference of
  strength 1 per team.
"""

from __future__ import annotations

from functools import reduce

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.operators.team_analytics import finished_games, two_team_games
from huddle.plans.inputs import curated_games
from huddle.session import configure

# Games that Elo rates in one step, about.
ELO_RUN_GAMES = 10000


def _cut(df: DataFrame) -> DataFrame:
    """Materialise iteration state in the checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def team_edges(games: DataFrame) -> DataFrame:
    """Undirected links between the two different, known teams of each game."""
    g = two_team_games(games).select(F.col("team1_id").alias("a"), F.col("team2_id").alias("b"))
    both = g.unionByName(g.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.distinct()


def schedule_components(games: DataFrame) -> DataFrame:
    """Connected components of the schedule graph; the id is the smallest team id."""
    edges = _cut(team_edges(games))
    labels = _cut(edges.select(F.col("a").alias("team_id")).distinct().withColumn("component_id", F.col("team_id")))
    while True:
        offered = edges.join(labels, edges.a == labels.team_id).select(
            F.col("b").alias("team_id"), F.col("component_id")
        )
        updated = _cut(
            labels.unionByName(offered).groupBy("team_id").agg(F.min("component_id").alias("component_id"))
        )
        changed = (
            updated.alias("n").join(labels.alias("o"), "team_id")
            .where(F.col("n.component_id") != F.col("o.component_id"))
            .limit(1).count()
        )
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("team_id", "component_id", "component_size")


def win_edges(games: DataFrame) -> DataFrame:
    """Loser → winner weights over finished two-team games with a winner."""
    g = two_team_games(finished_games(games)).where(F.col("team1_score") != F.col("team2_score"))
    team1_won = F.col("team1_score") > F.col("team2_score")
    e = g.select(
        F.when(team1_won, F.col("team2_id")).otherwise(F.col("team1_id")).alias("src"),
        F.when(team1_won, F.col("team1_id")).otherwise(F.col("team2_id")).alias("dst"),
    )
    return e.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def team_rank_by_wins_graph(games: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of teams in the graph of wins (each loss sends weight to the winner)."""
    g = two_team_games(finished_games(games))
    nodes = _cut(
        g.select(F.col("team1_id").alias("team_id"))
        .unionByName(g.select(F.col("team2_id").alias("team_id")))
        .distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    edges = win_edges(games)
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    # Each edge's share of its source's rank; fixed across iterations.
    shares = _cut(edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")))
    has_out = _cut(out.select(F.col("src").alias("team_id")))
    ranks = _cut(nodes.withColumn("rank", F.lit(1.0 / n)))
    for i in count():
        marked = ranks.join(has_out.withColumn("_out", F.lit(True)), "team_id", "left")
        flow = shares.join(ranks.withColumnRenamed("team_id", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("share")).alias("inflow")
        )
        # Rank held by teams without out-edges is spread evenly.
        dangling = F.coalesce(marked.where("_out IS NULL").agg(F.sum("rank")).scalar(), F.lit(0.0))
        updated = _cut(
            marked.join(flow.withColumnRenamed("dst", "team_id"), "team_id", "left").select(
                "team_id",
                (
                    F.lit((1.0 - damping) / n)
                    + damping * (F.coalesce("inflow", F.lit(0.0)) + dangling / n)
                ).alias("rank"),
                F.col("rank").alias("_previous"),
            )
        )
        ranks = updated.select("team_id", "rank")
        if i % 5 == 4:
            delta = updated.agg(F.sum(F.abs(F.col("rank") - F.col("_previous")))).first()[0]
            if delta is not None and delta < tol:
                break
    return ranks


def _elo_run(k: float, start: float):
    """A function that rates one group's games of one run in order: (team_id, game_id, game_date, new_rating, place)."""

    def rate(games: pa.Table) -> pa.Table:
        games = games.sort_by([("game_date", "ascending"), ("game_id", "ascending")])
        columns = [games.column(c).to_pylist() for c in ("team1_id", "team2_id", "s1", "r1", "r2")]
        ratings, teams, new = {}, [], []
        for team1, team2, s1, r1, r2 in zip(*columns):
            r1 = ratings.get(team1, start if r1 is None else r1)
            r2 = ratings.get(team2, start if r2 is None else r2)
            d = k * (s1 - 1.0 / (1.0 + 10.0 ** ((r2 - r1) / 400.0)))
            ratings[team1], ratings[team2] = r1 + d, r2 - d
            teams += team1, team2
            new += r1 + d, r2 - d
        both = games.select(["game_id", "game_date"]).take(np.repeat(np.arange(len(games)), 2))
        return pa.table({
            "team_id": pa.array(teams, pa.string()), "game_id": both["game_id"], "game_date": both["game_date"],
            "new_rating": pa.array(new, pa.float64()), "place": pa.array(range(len(new)), pa.int64()),
        })

    return rate


def _elo_changes(games: DataFrame, k: float, start: float) -> DataFrame:
    """Every rating change (team_id, game_id, game_date, new_rating) of Elo over finished games in (game_date, game_id) order."""
    spark = games.sparkSession
    g = two_team_games(finished_games(games)).where(
        F.col("game_date").isNotNull() & F.col("game_id").isNotNull()
    )
    s1 = F.when(F.col("team1_score") > F.col("team2_score"), 1.0).when(
        F.col("team1_score") < F.col("team2_score"), 0.0
    ).otherwise(0.5)
    g = _cut(g.select("game_id", "game_date", "team1_id", "team2_id", s1.alias("s1")))
    groups = schedule_components(g).select(F.col("team_id").alias("team1_id"), "component_id")
    runs = g.count() // ELO_RUN_GAMES + 1
    # Games of one run lie before those of the next, whatever their number in each.
    todo = _cut(
        g.join(groups, "team1_id").repartitionByRange(runs, "game_date", "game_id").withColumn("run", F.spark_partition_id())
    )
    schema = "team_id string, game_id string, game_date timestamp, new_rating double, place bigint"
    state = spark.createDataFrame([], "team_id string, rating double")
    history = []
    for run in range(runs):
        a, b = state.toDF("team1_id", "r1"), state.toDF("team2_id", "r2")
        ready = todo.where(F.col("run") == run).join(a, "team1_id", "left").join(b, "team2_id", "left")
        moves = _cut(ready.groupBy("component_id").applyInArrow(_elo_run(k, start), schema))
        history.append(moves.drop("place"))
        if run < runs - 1:
            last = moves.groupBy("team_id").agg(F.max_by("new_rating", "place").alias("new_rating"))
            state = _cut(state.join(last, "team_id", "full").select("team_id", F.coalesce("new_rating", "rating").alias("rating")))
    return reduce(DataFrame.unionByName, history)


def elo_ratings(games: DataFrame, k: float = 20.0, start: float = 1500.0) -> DataFrame:
    """Elo ratings after all finished games, processed in (game_date, game_id) order."""
    return _elo_changes(games, k, start).groupBy("team_id").agg(
        F.max_by("new_rating", F.struct("game_date", "game_id")).alias("rating"), F.count("*").alias("games")
    )


def team_elo_history(games: DataFrame, k: float = 20.0, start: float = 1500.0) -> DataFrame:
    """Each team's Elo rating after each of its finished games, with its game count so far."""
    changes = _elo_changes(games, k, start)
    w = Window.partitionBy("team_id").orderBy("game_date", "game_id")
    return changes.select(
        "team_id", "game_id", "game_date", F.col("new_rating").alias("rating"),
        F.row_number().over(w).cast("bigint").alias("games_played"),
    )


def team_strength_model(games: DataFrame, tol: float = 1e-16, max_iterations: int = 1000) -> DataFrame:
    """Bradley-Terry strengths of teams over decided finished games, with a unit prior.

    The log-strengths are the coefficients of a logistic regression without
    intercept, in which a game counts for its winner and against its loser. Each
    team also wins and loses one virtual game against a reference of strength 1.
    Only one number for each team reaches Spark's driver.
    """
    edges = _cut(win_edges(games).toDF("loser", "winner", "weight"))
    sides = edges.select(F.explode(F.array("winner", "loser")).alias("team_id"), "weight")
    teams = _cut(sides.groupBy("team_id").agg(F.sum("weight").cast("bigint").alias("decided_games")))
    if teams.isEmpty():
        return teams.select("team_id", F.lit(1.0).alias("strength"), F.lit(0.0).alias("log_strength"), "decided_games")
    indexer = StringIndexer(inputCol="team_id", outputCol="place", stringOrderType="alphabetAsc").fit(teams)
    places = indexer.transform(teams).select("team_id", F.col("place").cast("int").alias("place"))
    size = len(indexer.labels)
    row = F.udf(lambda winner, loser: Vectors.sparse(size, {winner: 1.0} if loser is None else {winner: 1.0, loser: -1.0}), VectorUDT())

    real = edges.join(places.toDF("winner", "won"), "winner").join(places.toDF("loser", "lost"), "loser").select(
        row("won", "lost").alias("features"), F.lit(1.0).alias("label"), "weight"
    )
    virtual = places.select(row("place", F.lit(None).cast("int")).alias("features"), F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label"), F.lit(1.0).alias("weight"))
    data = _cut(real.unionByName(virtual))
    options = {"fitIntercept": False, "standardization": False, "tol": tol, "maxIter": max_iterations}
    model = LogisticRegression(weightCol="weight", **options).fit(data)
    # The likelihood is too flat at its maximum to fit the last digits; least squares on what is left over fit them.
    p = F.get(vector_to_array("probability"), 1)
    left = model.transform(data).select("features", ((F.col("label") - p) / (p * (1 - p))).alias("label"), (F.col("weight") * p * (1 - p)).alias("weight"))
    rest = LinearRegression(weightCol="weight", **options).fit(left)
    strengths = (model.coefficients.toArray() + rest.coefficients.toArray()).tolist()
    fitted = games.sparkSession.createDataFrame(list(zip(indexer.labels, strengths)), "team_id string, log_strength double")
    return teams.join(fitted, "team_id").select("team_id", F.exp("log_strength").alias("strength"), "log_strength", "decided_games")


def schedule_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return schedule_components(curated_games(spark, source_dir))


def team_rank_by_wins_graph_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return team_rank_by_wins_graph(curated_games(spark, source_dir))


def elo_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return elo_ratings(curated_games(spark, source_dir))


def team_elo_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return team_elo_history(curated_games(spark, source_dir))


def team_strength_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return team_strength_model(curated_games(spark, source_dir))
