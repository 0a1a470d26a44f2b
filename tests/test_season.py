"""A season landed day by day, and read back from all runs. All responses are made up."""

import datetime as dt
import json
from huddle.plans.season import land_season_by_day
from huddle.sources.storage import read_landed

NOW = dt.datetime(2024, 10, 1)


def land(spark, root, days, summaries=("1", "2", "3")):
    boards = [(day and dt.date(2024, 9, day), NOW, json.dumps({"events": [{"id": i} for i in ids]})) for day, ids in days]
    feed = spark.createDataFrame(boards, "feed_date date, fetched_at timestamp, body string")
    bodies = [(i, NOW, json.dumps({"header": {"id": i}, "drives": {"previous": [{"plays": [{"id": "p"}]}]}})) for i in summaries]
    found = spark.createDataFrame(bodies, "game_id string, fetched_at timestamp, body string")
    return [(r.feed_date.day, *r[1:]) for r in land_season_by_day(spark, feed, found, root).orderBy("feed_date").collect()]


def documents(spark, root):
    return sorted((r.path, r.body) for d in ("raw/games", "raw/plays") for r in read_landed(spark, root, d).collect())


def test_a_failed_day_lands_nothing_and_repeats_change_nothing(spark, tmp_path):
    root = str(tmp_path)
    days = [(1, ["1", "2", "", None]), (1, ["1", "2", "", None]), (2, ["1", "missing"]), (3, ["1", "3"]), (4, []), (None, ["3"])]
    report = land(spark, root, days)
    assert report == [(1, "landed", 1, 2, 2), (2, "failed", 1, 0, 2), (3, "landed", 1, 2, 3), (4, "landed", 1, 0, 3)]
    first = documents(spark, root)
    assert len(first) == 3 + 4 and not any("20240902" in path for path, _ in first)
    assert land(spark, root, days) == report and documents(spark, root) == first
    land(spark, root, days[3:4])
    assert documents(spark, root) == first
