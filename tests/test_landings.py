"""Rows that land between two runs in one session are seen by the second run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapfold.functions.quotes import text_of_match
from snapfold.functions.tags import parse_tags_text
from snapfold.plans import video
from snapfold.schemas import TABLES

DAY = dt.date(2025, 1, 1)


def snapshot(day, minute=0, views=5, title="t", publish="2025-01-01T00:00:00Z"):
    captured = dt.datetime(2025, 1, day, 23, minute)
    row = {
        "file_name": f"vid_data_2025-01-{day:02d}.csv", "captured_at": captured, "landed_at": captured, "title": title,
        "publish_date": publish, "duration": 60.0, "tags": "[]", "category": "1", "view_count": views, "like_count": 1,
    }
    return tuple(row[f.name] for f in TABLES["video_snapshots"].fields)


def land(spark, folder, *rows):
    spark.createDataFrame(rows, TABLES["video_snapshots"]).write.mode("append").parquet(f"{folder}/video_snapshots.parquet")


def test_a_later_landing_is_loaded(spark, tmp_path):
    land(spark, tmp_path, snapshot(1))
    assert video.snapshot_csv_to_staging(spark, str(tmp_path)).count() == 1
    land(spark, tmp_path, snapshot(2), snapshot(1, minute=3, views=9))
    rows = video.snapshot_csv_to_staging(spark, str(tmp_path)).collect()
    assert sorted((r.extraction_date.day, r.view_count) for r in rows) == [(1, 9), (2, 5)]


def test_a_missing_expected_date_stops_the_load(spark, tmp_path):
    land(spark, tmp_path, snapshot(1))
    video.load_snapshot_staging(spark, str(tmp_path), [DAY])
    with pytest.raises(video.EmptySnapshotError):
        video.load_snapshot_staging(spark, str(tmp_path), [DAY, dt.date(2025, 1, 2)])


def test_a_live_row_without_title_is_ordered_by_its_text(spark, tmp_path):
    land(spark, tmp_path, snapshot(1, title="gone"), snapshot(1, title="a"))
    land(spark, tmp_path, snapshot(2, title="a", publish="2025-01-03T00:00:00Z"), snapshot(2, title=None))
    rows = video.order_by_publish_date(spark, str(tmp_path)).collect()
    assert [(r.title, r.today_publish_text) for r in rows] == [
        (None, "2025-01-01T00:00:00Z"), ("a", "2025-01-03T00:00:00Z"), ("gone", None),
    ]


def test_character_references(spark):
    cases = {">9&#x202F;AM &middot; X": "9 AM · X", ">&amp;#39;&#39;": "&#39;'", ">&#1114112;&#xD800;&#128512;": "&#1114112;&#xD800;\U0001f600"}
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    assert [r[0] for r in df.select(text_of_match(F.col("t"))).collect()] == list(cases.values())


def test_list_literals(spark):
    cases = {r"['a\xa0b']": ["a b"], "['a'] x": None, "[1]": None, "['a',]": ["a"], "[]": [], r"['\U0001f600', 'c\\x41']": ["\U0001f600", r"c\x41"],
             """["it's", 'q"']""": ["it's", 'q"'], "['a' 'b'": None, "": None}
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    assert [r[0] for r in df.select(parse_tags_text(F.col("t"))).collect()] == list(cases.values())
