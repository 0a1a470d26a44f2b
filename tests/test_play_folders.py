import datetime as dt
import os

from pyspark.sql import functions as F

from huddle.sources.curated import read_plays, write_plays
from huddle.sources.schemas import PLAY_COLUMNS, PLAYS_SCHEMA
from huddle.sources.storage import CURATED_PLAYS


def _plays(spark, games):
    """Two made-up plays for each game id, on one day and without a day."""
    rows = [(game, f"{n}{day}", day) for n, game in enumerate(games) for day in (dt.date(2024, 9, 1), None)]
    plays = spark.createDataFrame(rows, "game_id string, play_id string, dt date")
    wallclock = F.timestamp_seconds(F.lit(1725210000.25))
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in PLAYS_SCHEMA if f.name not in (*plays.columns, "wallclock")]
    return plays.select("*", wallclock.alias("wallclock"), *rest).select(*PLAY_COLUMNS)


def _folders(root):
    top = f"{root}/{CURATED_PLAYS}"
    return sorted(os.path.relpath(folder, top) for folder, _, files in os.walk(top) if any(f.endswith(".parquet") for f in files))


def test_folders_and_rows_of_plays_equal_those_of_sparks_own_writer(spark, tmp_path):
    odd = ["007", "é ü", "a/b=c", "50%", "x:y?[z]", "{q}^'\"", "tab\t", "", None, "-1.5"]
    plays = _plays(spark, odd)
    plays.write.partitionBy("dt", "game_id").parquet(f"{tmp_path}/spark/{CURATED_PLAYS}")
    write_plays(plays, f"{tmp_path}/own")
    assert _folders(f"{tmp_path}/own") == _folders(f"{tmp_path}/spark")
    own, theirs = read_plays(spark, f"{tmp_path}/own"), read_plays(spark, f"{tmp_path}/spark")
    assert own.count() == 2 * len(odd)
    assert own.exceptAll(theirs).isEmpty() and theirs.exceptAll(own).isEmpty()


def test_plays_replace_all_that_were_there(spark, tmp_path):
    root = str(tmp_path)
    write_plays(_plays(spark, ["1", "2"]), root)
    write_plays(_plays(spark, ["3"]), root)
    assert {r.game_id for r in read_plays(spark, root).collect()} == {"3"}
    write_plays(_plays(spark, ["3"]).where("false"), root)
    assert read_plays(spark, root).count() == 0


def test_no_process_is_started_for_a_folder(spark, tmp_path):
    """Hadoop starts processes to set permissions wherever it makes a folder for a game."""
    plays = _plays(spark, [str(n) for n in range(40)]).checkpoint()
    os.makedirs(tmp_path / "root")
    before = _started()
    write_plays(plays, f"{tmp_path}/root")
    assert _started() - before < 80 + 40


def _started():
    """Processes and threads that this machine has started so far."""
    with open("/proc/stat") as lines:
        return next(int(line.split()[1]) for line in lines if line.startswith("processes"))
