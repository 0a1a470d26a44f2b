"""Structured Streaming jobs that keep curated tables current as files land.

Landed documents arrive as files in an input folder, in any order and at any
delay. Each stream reads them with a declared schema, and every micro-batch
is curated with the batch rules and merged into a state table with
``foreachBatch``: per key the newest version wins (stamp, then position in
the document), so a file that arrives late with an older stamp never
replaces a newer version. There is no watermark on purpose: a file may land
weeks late and must still update its game.

Progress is checkpointed: the file source records which files each batch
read, and a merge is idempotent, so a batch replayed after a failure, or a
restart after a stop, neither loses nor repeats a file. Merges rewrite only
the table partitions they touch (see ``huddle.plans.merge``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from huddle.functions.parse import to_int
from huddle.operators.curate import (
    dedup_games,
    dedup_plays,
    derive_game_columns,
    derive_play_columns,
    game_candidates,
    keep_latest,
    play_candidates,
    play_version_order,
)
from huddle.plans.merge import merge_into, rewrite_partitions
from huddle.plans.validation import classify_files
from huddle.session import configure
from huddle.sources.schemas import GAMES_SCHEMA, PLAYS_SCHEMA, RAW_PLAYS_DDL
from huddle.sources.storage import exists, join
from huddle.sources.tables import json_document, parse_game_documents, parse_play_documents

FILES_SCHEMA = "path string, body string"
SUMMARY_FEED_SCHEMA = "game_id string, fetched_at timestamp, body string"
BUCKETS = 64

_VERSION = [
    T.StructField("stamp", T.TimestampType()),
    T.StructField("drive_pos", T.IntegerType()),
    T.StructField("play_pos", T.IntegerType()),
    T.StructField("path", T.StringType()),
]


def game_bucket() -> Column:
    """The partition of a game in the state tables, which stay few however many games there are."""
    return F.pmod(F.xxhash64("game_id"), F.lit(BUCKETS)).cast("int")


def _ddl(fields: list[T.StructField]) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)


# State tables: the curated columns plus the version that supplied each row,
# with the partition column last (as Parquet reads return it).
PLAYS_STATE_FIELDS = PLAYS_SCHEMA.fields + _VERSION + [T.StructField("bucket", T.IntegerType())]
GAMES_STATE_FIELDS = (
    [f for f in GAMES_SCHEMA.fields if f.name != "dt"]
    + [T.StructField("stamp", T.TimestampType()), T.StructField("event_pos", T.IntegerType()),
       T.StructField("path", T.StringType()), T.StructField("dt", T.DateType())]
)
PLAYS_STATE_SCHEMA = _ddl(PLAYS_STATE_FIELDS)
GAMES_STATE_SCHEMA = _ddl(GAMES_STATE_FIELDS)


def _ensure_table(spark: SparkSession, path: str, ddl: str, partitions: list[str]) -> None:
    if not exists(spark, path):
        spark.createDataFrame([], ddl).write.mode("overwrite").partitionBy(*partitions).parquet(path)


def _read_files(spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """New files as a stream; a batch takes all that wait unless the caller sets a limit."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def _run(stream: DataFrame, batch_fn, checkpoint_dir: str) -> StreamingQuery:
    """Process everything available, in bounded micro-batches, then stop."""
    q = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def merge_play_files(spark: SparkSession, files: DataFrame, table_path: str) -> DataFrame:
    """Curate a batch of landed summary files and merge it into the plays state table.

    Returns the batch's curated rows (one per key) that were offered to the merge.
    """
    latest = dedup_plays(play_candidates(parse_play_documents(files)))
    incoming = derive_play_columns(latest, keep=("stamp", "drive_pos", "play_pos", "path"))
    incoming = incoming.withColumn("bucket", game_bucket()).checkpoint(eager=True)
    _ensure_table(spark, table_path, PLAYS_STATE_SCHEMA, ["bucket"])
    merge_into(spark, table_path, PLAYS_STATE_SCHEMA, incoming, ["game_id", "play_id"], ["bucket"],
               order=play_version_order())
    return incoming


def quarantine_invalid(files: DataFrame, dataset: str, folder: str, epoch_id: int) -> None:
    """Copy the batch's invalid documents (with their reason) to the quarantine folder.

    Each batch writes its own epoch folder with overwrite, so a replayed batch
    does not duplicate entries.
    """
    empty = files.limit(0)
    games, plays = (files, empty) if dataset == "games" else (empty, files)
    rejected = classify_files(games, plays).where(F.col("reason").isNotNull())
    rejected.select("dataset", "path", "reason", "body_chars", "body").write.mode("overwrite").json(
        join(folder, f"epoch={epoch_id}")
    )


def stream_curate_plays(spark: SparkSession, input_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``root/plays`` equal to the curated plays of every file landed in ``input_dir``."""
    configure(spark)
    table = join(root, "plays")

    def batch(files: DataFrame, epoch_id: int) -> None:
        quarantine_invalid(files, "plays", join(root, "quarantine"), epoch_id)
        merge_play_files(spark, files, table)

    _run(_read_files(spark, input_dir, FILES_SCHEMA, files_per_batch), batch, join(root, "_checkpoints/plays"))
    return read_plays_state(spark, table)


def read_plays_state(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(PLAYS_STATE_SCHEMA).parquet(table)


def stream_curate_games(spark: SparkSession, input_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``root/games`` equal to the curated games of every scoreboard landed in ``input_dir``."""
    configure(spark)
    table = join(root, "games")

    def batch(files: DataFrame, epoch_id: int) -> None:
        latest = dedup_games(game_candidates(parse_game_documents(files)))
        incoming = derive_game_columns(latest, keep=("stamp", "event_pos", "path")).checkpoint(eager=True)
        _ensure_table(spark, table, GAMES_STATE_SCHEMA, ["dt"])
        order = [F.col("stamp").desc_nulls_last(), F.col("event_pos").desc_nulls_last(),
                 F.col("path").desc_nulls_last()]
        merge_into(spark, table, GAMES_STATE_SCHEMA, incoming, ["game_id"], ["dt"], order=order)

    _run(_read_files(spark, input_dir, FILES_SCHEMA, files_per_batch), batch, join(root, "_checkpoints/games"))
    return spark.read.schema(GAMES_STATE_SCHEMA).parquet(table)


LIVE_SCORES_SCHEMA = "game_id string, home_score int, away_score int, as_of timestamp, body string, bucket int"


def latest_scores(responses: DataFrame) -> DataFrame:
    """Per usable summary response: the running score after its last play.

    The last play is the one with the highest sequence number (NULLs last),
    then the later drive and position, among plays whose both scores read as
    integers. Computed inside each row with array functions: no explode.
    """
    doc = json_document("body", RAW_PLAYS_DDL)
    drives = F.coalesce(doc.getField("drives").getField("previous"), F.array())
    plays = F.flatten(
        F.transform(
            drives,
            lambda d, di: F.transform(
                F.coalesce(d.getField("plays"), F.array()),
                lambda p, pi: F.struct(
                    to_int(p.getField("sequenceNumber")).isNotNull().alias("has_seq"),
                    to_int(p.getField("sequenceNumber")).alias("seq"),
                    di.alias("di"),
                    pi.alias("pi"),
                    to_int(p.getField("homeScore")).alias("home"),
                    to_int(p.getField("awayScore")).alias("away"),
                ),
            ),
        )
    )
    scored = F.filter(plays, lambda s: s.getField("home").isNotNull() & s.getField("away").isNotNull())
    last = F.array_max(scored)
    return responses.select(
        "game_id", "fetched_at", "body", last.alias("last")
    ).where(F.col("last").isNotNull()).select(
        "game_id",
        F.col("last.home").alias("home_score"),
        F.col("last.away").alias("away_score"),
        F.col("fetched_at").alias("as_of"),
        "body",
        game_bucket().alias("bucket"),
    )


def stream_live_scores(spark: SparkSession, input_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Latest known running score per game from a stream of summary responses."""
    configure(spark)
    table = join(root, "live_scores")
    order = [F.col("as_of").desc_nulls_last(), F.col("body").desc_nulls_last()]

    def batch(responses: DataFrame, epoch_id: int) -> None:
        usable = latest_scores(responses.where(F.col("game_id").isNotNull()))
        incoming = keep_latest(usable, ["game_id"], order).checkpoint(eager=True)
        _ensure_table(spark, table, LIVE_SCORES_SCHEMA, ["bucket"])
        merge_into(spark, table, LIVE_SCORES_SCHEMA, incoming, ["game_id"], ["bucket"], order=order)

    stream = _read_files(spark, input_dir, SUMMARY_FEED_SCHEMA, files_per_batch)
    _run(stream, batch, join(root, "_checkpoints/live_scores"))
    return spark.read.schema(LIVE_SCORES_SCHEMA).parquet(table).select(
        "game_id", "home_score", "away_score", "as_of"
    )


ALERTS_SCHEMA = (
    "game_id string, play_id string, first_seen_at timestamp, drive_pos int, play_pos int, "
    "home_score int, away_score int, epoch bigint, bucket int"
)


def scoring_sightings(files: DataFrame) -> DataFrame:
    """Scoring plays seen in a batch of landed summaries, earliest sighting per play."""
    c = play_candidates(parse_play_documents(files)).where(
        F.col("game_id").isNotNull() & F.col("play_id").isNotNull() & F.col("scoring_play")
    )
    c = c.select(
        "game_id", "play_id", F.col("stamp").alias("first_seen_at"), "drive_pos", "play_pos",
        "home_score", "away_score",
        game_bucket().alias("bucket"),
    )
    return keep_latest(c, ["game_id", "play_id"], _first_seen_order())


def _first_seen_order():
    return [F.col("first_seen_at").asc_nulls_last(), F.col("drive_pos").desc_nulls_last(),
            F.col("play_pos").desc_nulls_last()]


def deliver_alerts(spark: SparkSession, files: DataFrame, epoch_id: int, table: str, outbox: str) -> None:
    """Write the batch's new alerts to its own outbox folder and remember them in the table.

    The table keeps the epoch that delivered each alert. A batch that runs
    again therefore writes the same alerts again in place of the first ones.
    """
    _ensure_table(spark, table, ALERTS_SCHEMA, ["bucket"])
    known = spark.read.schema(ALERTS_SCHEMA).parquet(table).select("game_id", "play_id", "epoch")
    incoming = scoring_sightings(files).join(known, ["game_id", "play_id"], "left")
    incoming = incoming.withColumn("epoch", F.coalesce("epoch", F.lit(epoch_id).cast("bigint"))).checkpoint(eager=True)
    fresh = incoming.where(F.col("epoch") == epoch_id).drop("epoch")
    fresh.write.mode("overwrite").json(join(outbox, f"epoch={epoch_id}"))
    merge_into(spark, table, ALERTS_SCHEMA, incoming, ["game_id", "play_id"], ["bucket"], order=_first_seen_order())


def stream_scoring_alerts(spark: SparkSession, input_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """One alert per scoring play, the first time it is seen; delivered once per play."""
    configure(spark)
    table = join(root, "alerts")
    outbox = join(root, "outbox")

    def batch(files: DataFrame, epoch_id: int) -> None:
        deliver_alerts(spark, files, epoch_id, table, outbox)

    _run(_read_files(spark, input_dir, FILES_SCHEMA, files_per_batch), batch, join(root, "_checkpoints/alerts"))
    return spark.read.schema(ALERTS_SCHEMA).parquet(table).select(
        "game_id", "play_id", "first_seen_at", "home_score", "away_score"
    )


WINDOW_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, plays bigint, game_id string, bucket int"


def quarter_hour_counts(plays: DataFrame) -> DataFrame:
    """Plays per game in 15-minute UTC wall-clock windows."""
    p = plays.where(
        F.col("game_id").isNotNull() & F.col("play_id").isNotNull() & F.col("wallclock").isNotNull()
    )
    w = F.window("wallclock", "15 minutes")
    return p.groupBy("game_id", w.alias("w")).agg(F.count(F.lit(1)).alias("plays")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "plays", "game_id"
    )


def stream_plays_per_quarter_hour(spark: SparkSession, input_dir: str, root: str,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Plays per game and 15-minute window, kept current as (late) summary files land.

    Each batch merges its plays into the plays state, then recounts the
    windows of the buckets it touched from that state and replaces these
    partitions of the counts table, so a corrected or late play moves its
    count to the right window.
    """
    configure(spark)
    plays_table = join(root, "plays")
    counts_table = join(root, "quarter_hours")

    def batch(files: DataFrame, epoch_id: int) -> None:
        incoming = merge_play_files(spark, files, plays_table)
        buckets = incoming.where(F.col("game_id").isNotNull()).select("bucket").distinct().checkpoint(eager=True)
        state = read_plays_state(spark, plays_table).join(buckets, "bucket", "left_semi")
        counts = quarter_hour_counts(state).withColumn("bucket", game_bucket()).checkpoint(eager=True)
        _ensure_table(spark, counts_table, WINDOW_COUNTS_SCHEMA, ["bucket"])
        rewrite_partitions(spark, counts_table, counts, buckets, ["bucket"])

    _run(_read_files(spark, input_dir, FILES_SCHEMA, files_per_batch), batch, join(root, "_checkpoints/windows"))
    return spark.read.schema(WINDOW_COUNTS_SCHEMA).parquet(counts_table).select(
        "game_id", "window_start", "window_end", "plays"
    )
