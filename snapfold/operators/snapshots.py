"""Landed snapshot rows to staging rows.

A capture is one ``(file_name, captured_at)`` pair.  Only captures that
started in the scheduled window are accepted, and for each file the latest
accepted capture wins.  Winners are found on the small table of captures
(one row per capture, built with a map-side partial aggregation) and joined
back, so a file holding a large share of all rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions.dates import date_from_file_name, in_capture_window
from snapfold.operators.joins import broadcast_if_bounded



def staging_select() -> list:
    """Landed snapshot columns renamed to the staging columns."""
    return [
        F.col("title"),
        F.col("publish_date"),
        F.col("duration").alias("duration_in_seconds"),
        F.col("view_count"),
        F.col("like_count"),
        F.col("extraction_date"),
    ]


def captures(snapshots: DataFrame) -> DataFrame:
    """One row per capture: ``file_name, captured_at, rows, accepted``."""
    return (
        snapshots.groupBy("file_name", "captured_at")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("accepted", F.coalesce(in_capture_window(F.col("captured_at")), F.lit(False)))
    )


def winning_captures(snapshots: DataFrame, accepted_only: bool = True) -> DataFrame:
    """Per file name, the latest (accepted) capture: ``file_name, captured_at``."""
    caps = captures(snapshots)
    if accepted_only:
        caps = caps.where("accepted")
    return caps.groupBy("file_name").agg(F.max("captured_at").alias("captured_at"))


def winning_rows(snapshots: DataFrame, accepted_only: bool = True) -> DataFrame:
    """All rows of each file's winning capture, exact repeats included."""
    winners = broadcast_if_bounded(winning_captures(snapshots, accepted_only))
    return snapshots.join(winners, ["file_name", "captured_at"], "left_semi")


def staging_rows(snapshots: DataFrame) -> DataFrame:
    """Staging rows: the five snapshot columns plus the date from the file name."""
    return (
        winning_rows(snapshots)
        .withColumn("extraction_date", date_from_file_name(F.col("file_name")))
        .select(*staging_select())
    )


def rows_per_date(staging: DataFrame) -> DataFrame:
    """Rows loaded per extraction date, as a load reports them."""
    return staging.groupBy("extraction_date").agg(F.count(F.lit(1)).alias("rows"))
