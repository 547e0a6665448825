"""What the history jobs move and store: lists stay in the tasks that build them."""

from __future__ import annotations

import datetime as dt

import pytest
from snapfold.plans import video
from snapfold.schemas import STAGING, VIDEO_SNAPSHOTS

DAYS = [dt.date(2025, 1, d) for d in (6, 7, 9, 10)]
LISTED = {"A": "1111", "B": "1011", "C": "0100", "D": "1101", "E": "1010", None: "1110"}


@pytest.fixture
def rows(spark):
    """Titles made up for the test, each listed on the days marked 1."""
    listed = [
        (title, f"2025-01-0{k + 1}T00:00:00Z", 10.0 + k, 100 * k, k, day)
        for title, marks in LISTED.items()
        for k, day in enumerate(DAYS)
        if marks[k] == "1"
    ]
    return spark.createDataFrame(listed, STAGING)


def test_namesakes_are_counted_without_copies_of_the_rows(spark, tmp_path):
    spark.createDataFrame([], VIDEO_SNAPSHOTS).write.parquet(str(tmp_path / "video_snapshots.parquet"))
    plan = video.namesake_titles(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Expand" not in plan
