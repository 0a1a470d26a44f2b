import pytest
from pyspark.sql import functions as F
from huddle.session import configure
from huddle.sources.storage import RAW_PLAYS, has_data, land_documents, read_landed


def test_many_stamps_are_written_and_listed_cheaply(spark, tmp_path):
    """Made-up documents of 150 landing stamps: no checksum files, and fewer listing tasks than folders."""
    root, context = str(tmp_path), configure(spark).sparkContext
    path = F.format_string("raw/plays/game_1_20240910T%06dZ.json", "id")
    land_documents(spark.range(150).select(path.alias("path"), F.lit("{}").alias("body")), root, RAW_PLAYS)
    assert not [p for p in (tmp_path / RAW_PLAYS).glob("*/*") if p.name.endswith(".crc")]
    context.setJobGroup("listing", "documents of many stamps")
    docs = read_landed(spark, root, RAW_PLAYS)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) < 100
    assert docs.distinct().count() == 150


def test_markers_and_hidden_files_are_no_data(spark, tmp_path):
    for name in ("_SUCCESS", "_temporary/0/part-0", ".part-0.crc", "day_$folder$"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x")
    assert not has_data(spark, str(tmp_path)) and not has_data(spark, str(tmp_path / "missing"))
    (tmp_path / "_day=1").mkdir()
    (tmp_path / "_day=1" / "part-0").write_text("x")
    assert has_data(spark, str(tmp_path))
