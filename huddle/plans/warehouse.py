"""Warehouse load: staging and fact tables filled from the curated datasets.

Tables are managed Parquet tables whose string columns are declared
``VARCHAR(n)``; Spark checks every written value against the bound and fails
the write when one is longer. The load checks all bounds in one aggregate
pass before it touches any table, so an over-long value leaves every fact
table as it was. Staging is always overwritten, never appended, so running
the load twice gives the same rows. Each load is scan → project → write:
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.plans.catalog import create_database, database_for
from huddle.operators.curate import CURATED_GAMES_SQL, CURATED_PLAYS_SQL
from huddle.plans.curation import build_curated_root
from huddle.session import configure
from huddle.sources.curated import read_games, read_plays
from huddle.sources.schemas import STG_FACT_GAMES, STG_FACT_PLAYS, STG_GAME_COLUMNS, STG_PLAY_COLUMNS
from huddle.sources.storage import join


class StringTooLong(ValueError):
    """A value exceeds the declared length of its warehouse column."""


def _ddl(spec, bounded: bool = True) -> str:
    out = []
    for name, sql_type, bound in spec:
        t = f"VARCHAR({bound})" if (bounded and bound) else sql_type
        out.append(f"{name} {t}")
    return ", ".join(out)


def create_warehouse(spark: SparkSession, db: str) -> None:
    """Create the fact tables if absent; drop and recreate staging and fact_plays_loaded."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.fact_games ({_ddl(STG_FACT_GAMES)}, dt DATE) USING parquet")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.fact_plays "
        f"(game_id VARCHAR(32), {_ddl(STG_FACT_PLAYS)}, dt DATE) USING parquet"
    )
    for name, spec in (
        ("stg_fact_games", STG_FACT_GAMES),
        ("stg_fact_plays", STG_FACT_PLAYS),
        ("fact_plays_loaded", STG_FACT_PLAYS),
    ):
        spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
        spark.sql(f"CREATE TABLE {db}.{name} ({_ddl(spec)}) USING parquet")


def check_lengths(frames: list[tuple[DataFrame, tuple]]) -> None:
    """Fail when any bounded string column holds a longer value (counted in characters)."""
    for df, spec in frames:
        bounded = [(n, b) for n, _, b in spec if b]
        row = df.agg(
            *[F.max(F.when(F.length(n) > b, F.length(n))).alias(n) for n, b in bounded]
        ).first()
        too_long = {n: row[n] for n, _ in bounded if row[n] is not None}
        if too_long:
            raise StringTooLong(f"values longer than their warehouse column: {too_long}")


def stage(games: DataFrame, plays: DataFrame, db: str) -> None:
    """Overwrite both staging tables, selecting the columns by name."""
    games.select(*STG_GAME_COLUMNS).write.insertInto(f"{db}.stg_fact_games", overwrite=True)
    plays.select(*STG_PLAY_COLUMNS).write.insertInto(f"{db}.stg_fact_plays", overwrite=True)


def load_facts(spark: SparkSession, db: str) -> None:
    """Replace the facts from staging; fact_games gains dt = date of game_date."""
    cols = ", ".join(STG_GAME_COLUMNS)
    spark.sql(
        f"INSERT OVERWRITE {db}.fact_games SELECT {cols}, CAST(game_date AS DATE) AS dt "
        f"FROM {db}.stg_fact_games"
    )
    spark.sql(f"INSERT OVERWRITE {db}.fact_plays_loaded SELECT * FROM {db}.stg_fact_plays")


def warehouse_counts(spark: SparkSession, db: str) -> DataFrame:
    """Row counts of fact_games, stg_fact_plays and fact_plays_loaded in one row."""
    return spark.sql(
        f"SELECT (SELECT COUNT(*) FROM {db}.fact_games) AS fact_games_rows, "
        f"(SELECT COUNT(*) FROM {db}.stg_fact_plays) AS stg_fact_plays_rows, "
        f"(SELECT COUNT(*) FROM {db}.fact_plays_loaded) AS fact_plays_loaded_rows"
    )


def load_warehouse(spark: SparkSession, db: str, games: DataFrame, plays: DataFrame) -> DataFrame:
    """Reset staging, load it by column name, replace the facts, report counts."""
    configure(spark)
    check_lengths([(games, STG_FACT_GAMES), (plays, STG_FACT_PLAYS)])
    create_warehouse(spark, db)
    stage(games, plays, db)
    load_facts(spark, db)
    return warehouse_counts(spark, db)


def load_fact_plays_partitioned(spark: SparkSession, db: str, plays: DataFrame) -> DataFrame:
    """Replace fact_plays with every curated play, its game id and day."""
    configure(spark)
    spec = (("game_id", "STRING", 32),) + STG_FACT_PLAYS
    check_lengths([(plays, spec)])
    create_warehouse_facts_only(spark, db)
    plays.select("game_id", *STG_PLAY_COLUMNS, "dt").write.insertInto(f"{db}.fact_plays", overwrite=True)
    return spark.table(f"{db}.fact_plays")


def create_warehouse_facts_only(spark: SparkSession, db: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.fact_plays "
        f"(game_id VARCHAR(32), {_ddl(STG_FACT_PLAYS)}, dt DATE) USING parquet"
    )


def _warehouse_root(spark: SparkSession, source_dir: str, label: str) -> tuple[str, str]:
    # A load reads all plays, for which a folder for each game would only cost time.
    root = build_curated_root(spark, source_dir, label, ("dt",))
    db = database_for(root, "warehouse")
    create_database(spark, db, join(root, "_warehouse", db))
    return root, db


def load_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root, db = _warehouse_root(spark, source_dir, "warehouse")
    return load_warehouse(spark, db, read_games(spark, root), read_plays(spark, root))


def warehouse_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load twice on the same curated data; the counts must not change."""
    root, db = _warehouse_root(spark, source_dir, "warehouse-counts")
    for _ in range(2):
        load_warehouse(spark, db, read_games(spark, root), read_plays(spark, root))
    return warehouse_counts(spark, db)


def load_fact_plays_partitioned_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root, db = _warehouse_root(spark, source_dir, "fact-plays")
    load_fact_plays_partitioned(spark, db, read_plays(spark, root))
    return load_fact_plays_partitioned(spark, db, read_plays(spark, root))


def preview_fact_games_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any ten rows of the games fact table after a load."""
    return _loaded_table(spark, source_dir, "fact_games").limit(10)


def preview_fact_plays_loaded_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any ten rows of the loaded plays fact table after a load."""
    return _loaded_table(spark, source_dir, "fact_plays_loaded").limit(10)


def _loaded_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    root, db = _warehouse_root(spark, source_dir, "warehouse-preview")
    load_warehouse(spark, db, read_games(spark, root), read_plays(spark, root))
    return spark.table(f"{db}.{name}")


# Reference SQL (DuckDB): the counts after a load, and the filled fact_plays rows.

LOAD_WAREHOUSE_SQL = (
    f"SELECT (SELECT COUNT(*) FROM ({CURATED_GAMES_SQL}))::BIGINT AS fact_games_rows, "
    f"(SELECT COUNT(*) FROM ({CURATED_PLAYS_SQL}))::BIGINT AS stg_fact_plays_rows, "
    f"(SELECT COUNT(*) FROM ({CURATED_PLAYS_SQL}))::BIGINT AS fact_plays_loaded_rows"
)

LOAD_FACT_PLAYS_PARTITIONED_SQL = (
    f"SELECT game_id, {', '.join(STG_PLAY_COLUMNS)}, dt FROM ({CURATED_PLAYS_SQL})"
)
