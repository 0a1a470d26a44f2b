"""A log of how plays were corrected from one landed summary to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.operators.curate import PLAY_VALUE_COLUMNS
from huddle.plans.inputs import landed_play_candidates

COMPARED = tuple(c for c in PLAY_VALUE_COLUMNS if c not in ("game_id", "play_id"))


def play_corrections(candidates: DataFrame) -> DataFrame:
    """One row for each value of a play that differs from the play's previous landing.

    Landings are ordered by stamp (none first), then path. A play that repeats
    in a file counts with its last position. Files without the play are passed
    over. A value that changes back is a correction again.
    """
    text = lambda c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'") if c == "wallclock" else F.col(c).cast("string")
    seen = candidates.where("game_id IS NOT NULL AND play_id IS NOT NULL").select(
        "game_id", "play_id", "path", "stamp", "drive_pos", "play_pos", F.array(*map(text, COMPARED)).alias("now")
    )
    # Both windows share their order, so plays are shuffled and sorted once.
    order = Window.partitionBy("game_id", "play_id").orderBy(F.asc_nulls_first("stamp"), "path", "drive_pos", "play_pos")
    last = seen.withColumn("next_path", F.lead("path").over(order)).where("next_path IS NULL OR next_path != path")
    pairs = last.withColumn("before", F.lag("now").over(order)).where("before IS NOT NULL AND NOT before <=> now")
    values = [F.struct(F.lit(c).alias("column_name"), F.get("before", i).alias("old_value"), F.get("now", i).alias("new_value")) for i, c in enumerate(COMPARED)]
    changes = F.filter(F.array(*values), lambda x: ~x.old_value.eqNullSafe(x.new_value))
    return pairs.select("game_id", "play_id", "path", "stamp", F.explode(changes).alias("change")).select(
        "game_id", "play_id", "change.column_name", "path", F.col("stamp").alias("landed_at"), "change.old_value", "change.new_value"
    )


def play_corrections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return play_corrections(landed_play_candidates(spark, source_dir))
