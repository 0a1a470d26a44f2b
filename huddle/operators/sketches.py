"""Approximate aggregates with bounded memory per group.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation: a few kilobytes of registers per group, merged
  map-side, whatever the number of rows.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna style summary) with
  accuracy 10,000, i.e. a rank error of at most n / 10,000.
* Frequent items use mergeable Misra-Gries summaries: every partition keeps at
  most k counters (built from Arrow batches with pandas), the per-partition
  summaries are summed per item by Spark, and the merged summary is pruned
  again to k counters. Every estimate undercounts by at most n / (k + 1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.plans.inputs import curated_plays

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_plays_by_team(plays: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (game_id, play_id) per team in possession."""
    p = plays.where(F.col("possession_team_id").isNotNull() & F.col("play_id").isNotNull())
    return p.groupBy("possession_team_id").agg(
        F.approx_count_distinct(F.struct("game_id", "play_id"), rsd).cast("double").alias("est_distinct_plays")
    )


def approx_distinct_games_by_day(plays: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct games with a play on each day."""
    p = plays.where(F.col("dt").isNotNull() & F.col("game_id").isNotNull())
    return p.groupBy("dt").agg(
        F.approx_count_distinct("game_id", rsd).cast("double").alias("est_games")
    )


def approx_yardage_quantiles(plays: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of yards per class."""
    p = plays.where(F.col("play_id").isNotNull() & F.col("yards_gained").isNotNull())
    agg = p.groupBy("play_type_simple").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("yards_gained", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "play_type_simple", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction of a counter table to at most k counters."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _misra_gries_partition(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            col = batch["item"]
            n += len(col)
            # Exact counts of the batch merged into the running summary.
            summary = summary.add(col.value_counts(), fill_value=0).astype("int64")
            summary = _prune(summary, k)
        out = pd.DataFrame({"item": summary.index.astype(object), "count": summary.values.astype("int64")})
        # One extra row carries the partition's item total.
        total = pd.DataFrame({"item": [None], "count": [n]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def frequent_items(df: DataFrame, column: str, support: float = 0.01, epsilon: float = 0.0005) -> DataFrame:
    """Items of ``column`` with frequency at least ``support``, with estimated counts.

    ``epsilon`` bounds the undercount of every estimate by epsilon x n (k =
    ceil(1 / epsilon) counters). Items are reported when their estimate is at
    least (support - epsilon) x n, so every item at the support is reported
    and none below support - epsilon.
    """
    k = math.ceil(1.0 / epsilon)
    items = df.select(F.col(column).alias("item")).where(F.col("item").isNotNull())
    # The per-partition summaries are small (at most k + 1 rows per task);
    # checkpointing them lets the three reads below share one pass.
    partial = items.mapInPandas(_misra_gries_partition(k), "item string, count long").checkpoint(eager=True)
    n = partial.where(F.col("item").isNull()).agg(F.sum("count")).first()[0] or 0
    merged = partial.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("count"))
    # Prune the merged summary to k counters: subtract the (k+1)-th largest
    # count. A top-(k+1) keeps at most k+1 rows per task, so this stays bounded.
    top = merged.orderBy(F.col("count").desc()).limit(k + 1).agg(
        F.count(F.lit(1)).alias("m"), F.min("count").alias("least")
    ).first()
    cut = top["least"] if top["m"] > k else 0
    est = F.col("count") - F.lit(cut)
    return merged.where((est > 0) & (est >= (support - epsilon) * n)).select(
        F.col("item").alias(column), est.cast("double").alias("est_count")
    )


def approx_frequent_play_types(plays: DataFrame, support: float = 0.01) -> DataFrame:
    """Raw play type texts making up at least ``support`` of plays, with estimated counts."""
    p = plays.where(F.col("play_id").isNotNull() & F.col("play_type").isNotNull())
    return frequent_items(p, "play_type", support)


def approx_distinct_plays_by_team_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_plays_by_team(curated_plays(spark, source_dir))


def approx_distinct_games_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_games_by_day(curated_plays(spark, source_dir))


def approx_yardage_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_yardage_quantiles(curated_plays(spark, source_dir))


def approx_frequent_play_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_frequent_play_types(curated_plays(spark, source_dir))
