"""Jobs over the snapshots that carry a video id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfold.operators import video_ids as V
from snapfold.sources.tables import video_id_snapshots


def video_id_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's whole view and like history, kept through renames and absences."""
    return V.histories(video_id_snapshots(spark, tables_dir))


def video_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods of each video's title, duration and category, as a dimension table."""
    return V.versions(video_id_snapshots(spark, tables_dir))


def video_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's views for every day, also where a snapshot or the video was missing."""
    return V.daily_series(video_id_snapshots(spark, tables_dir))
