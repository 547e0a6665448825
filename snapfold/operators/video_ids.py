"""Histories and versions of videos that are known by their id.

The title keys of the cumulative history restart when a video is renamed or
absent; these tables follow the id instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.dates import date_from_file_name
from snapfold.operators import snapshots as S
from snapfold.operators.history import publish_day, whole_seconds

#: A video listed twice on one date keeps the row that is greatest in this order.
KEPT_ORDER = ["view_count", "like_count", "title", "duration", "category", "publish_date"]

VERSIONED = ["title", "duration", "category"]


def daily_rows(snapshots: DataFrame) -> DataFrame:
    """One row per ``video_id, extraction_date`` of the winning captures.

    Rows without an id, or from a file without a date in its name, are left out.
    The greatest row is found by a partial aggregate, so repeats never gather.
    """
    dated = S.winning_rows(snapshots).withColumn("extraction_date", date_from_file_name(F.col("file_name")))
    return (
        dated.where(F.col("video_id").isNotNull() & F.col("extraction_date").isNotNull())
        .groupBy("video_id", "extraction_date")
        .agg(F.max(F.struct(*KEPT_ORDER)).alias("kept"))
        .select("video_id", "extraction_date", "kept.*")
    )


def histories(snapshots: DataFrame) -> DataFrame:
    """One row per video with all its records, whatever its titles were.

    A video is ``live`` when it was seen on the last date of any winning capture.
    Lists hold one record per date, so their length is bounded by the dates.
    """
    def known(column: Column, pick) -> Column:
        return pick(F.when(column.isNotNull(), F.struct("extraction_date", column.alias("value"))))["value"]

    last = S.winning_captures(snapshots).agg(F.max(date_from_file_name(F.col("file_name"))).alias("last_date"))
    videos = daily_rows(snapshots).groupBy("video_id").agg(
        known(F.col("title"), F.max).alias("title"),
        F.size(F.collect_set("title")).cast("bigint").alias("titles"),
        known(publish_day(F.col("publish_date")), F.min).alias("publish_date"),
        known(whole_seconds(F.col("duration")), F.min).alias("duration_in_seconds"),
        F.min("extraction_date").alias("first_seen"),
        F.max("extraction_date").alias("last_seen"),
        F.array_sort(F.collect_list(F.struct("extraction_date", "view_count", "like_count"))).alias("video_stats"),
    )
    # ``last`` is a single row.
    return videos.join(F.broadcast(last), F.col("last_seen") == F.col("last_date"), "left").select(
        "video_id",
        "title",
        "titles",
        "publish_date",
        "duration_in_seconds",
        "first_seen",
        "last_seen",
        F.col("last_date").isNotNull().alias("live"),
        "video_stats",
    )


def versions(snapshots: DataFrame) -> DataFrame:
    """Periods over which a video's title, duration and category stayed the same.

    ``valid_to`` is the start of the next version, NULL for the current one.
    Dates without the video end no version.
    """
    of_video = Window.partitionBy("video_id").orderBy("extraction_date")
    values = F.struct(*VERSIONED)
    rows = daily_rows(snapshots).select("video_id", "extraction_date", *VERSIONED, F.lag(values).over(of_video).alias("before"))
    # A video's first row has no row before it, which no struct of values equals.
    starts = rows.where(~F.col("before").eqNullSafe(values))
    return starts.select(
        "video_id",
        F.col("extraction_date").alias("valid_from"),
        F.lead("extraction_date").over(of_video).alias("valid_to"),
        *VERSIONED,
    )


def daily_series(snapshots: DataFrame) -> DataFrame:
    """Each video's views for every day from its first to its last known count.

    ``video_id, day, observed, views, view_gain``.  Days without a count lie on the
    straight line between the counts around them.
    """
    counts = daily_rows(snapshots).where(F.col("view_count").isNotNull())
    of_video = Window.partitionBy("video_id").orderBy("extraction_date")
    before = counts.select(
        "video_id",
        F.col("extraction_date").alias("until"),
        "view_count",
        F.lag("extraction_date").over(of_video).alias("since"),
        F.lag("view_count").over(of_video).alias("from_count"),
    )
    # every count brings the days since the one before it
    first = F.coalesce(F.date_add("since", 1), F.col("until"))
    days = before.select("*", F.explode(F.sequence(first, F.col("until"))).alias("day"))
    gain = (F.col("view_count") - F.col("from_count")) / F.date_diff("until", "since")
    observed = F.col("day") == F.col("until")
    between = F.col("from_count") + gain * F.date_diff("day", "since")
    return days.select(
        "video_id",
        "day",
        observed.alias("observed"),
        F.when(observed, F.col("view_count").cast("double")).otherwise(between).alias("views"),
        gain.alias("view_gain"),
    )
