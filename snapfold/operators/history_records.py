"""The title history as single records instead of growing lists.

Every day's history row repeats all earlier records of its title, so stored
lists grow with the square of the days.  Here each record is stored once, under
the run that added it.  A history is known by its title and the run at which it
started; it ends with a record without values, its tombstone.  The partition of
a run holds one record of every title that is live at it, so the next run needs
that partition alone, and writes only its own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.titles import DEFAULT_RULES, TitleRules, classification_columns
from snapfold.operators import history as H
from snapfold.schemas import HISTORY_COLUMNS

RECORDS = (
    "title string, started date, from_run date, stat_date date, view_count bigint, like_count bigint,"
    " publish_date date, duration_in_seconds bigint"
)
RECORD_COLUMNS = [c.split()[0] for c in RECORDS.split(",")]


def _tombstone(started: Column, run: Column) -> list[Column]:
    """The record that ends, at ``run``, the history of a title since ``started``."""
    types = dict(c.split() for c in RECORDS.split(","))
    values = [F.lit(None).cast(types[c]).alias(c) for c in RECORD_COLUMNS[3:]]
    return [F.col("title"), started.alias("started"), run.alias("from_run"), *values]


def _record(day: Column, started: Column) -> list[Column]:
    return [
        F.col("title"),
        started.alias("started"),
        day.alias("from_run"),
        day.alias("stat_date"),
        F.col("view_count").cast("bigint").alias("view_count"),
        F.col("like_count").cast("bigint").alias("like_count"),
        H.publish_day(F.col("publish_date")).alias("publish_date"),
        H.whole_seconds(F.col("duration_in_seconds")).alias("duration_in_seconds"),
    ]


def all_records(deduped: DataFrame, dates: DataFrame) -> DataFrame:
    """The records of every run, in one pass over the deduplicated staging rows.

    The last row of a run also yields the tombstone that ends its history.
    """
    placed = H.consecutive_runs(deduped, dates)
    record = F.struct(*_record(F.col("extraction_date"), F.col("run_start")))
    ended = F.when(
        F.col("run_end") & F.col("next_date").isNotNull(), F.struct(*_tombstone(F.col("run_start"), F.col("next_date")))
    )
    return placed.select(F.inline(F.filter(F.array(record, ended), lambda r: r.isNotNull())))


def records_of_run(today: DataFrame, previous: DataFrame, run_date: _dt.date) -> DataFrame:
    """The records that ``run_date`` adds.

    ``today`` holds its deduplicated staging rows and ``previous`` the records
    that the run before it added.  Rows without a title start anew every day.
    """
    run = F.lit(run_date).cast("date")
    live = previous.where("stat_date IS NOT NULL")
    known = live.select(F.col("title").alias("known"), F.col("started").alias("since"))
    seen = today.join(known, F.col("title") == F.col("known"), "left")
    added = seen.select(*_record(run, F.coalesce("since", run)))
    gone = live.join(today.select(F.col("title").alias("here")), F.col("title") == F.col("here"), "left_anti")
    return added.unionByName(gone.select(*_tombstone(F.col("started"), run)))


def with_last_run(records: DataFrame) -> DataFrame:
    """Add ``to_run``, the run of the tombstone of each record's history; null while it is live."""
    ends = records.where("stat_date IS NULL").select(
        F.col("title").alias("of_title"), F.col("started").alias("of_start"), F.col("from_run").alias("to_run")
    )
    same = F.col("title").eqNullSafe(F.col("of_title")) & (F.col("started") == F.col("of_start"))
    return records.join(ends, same, "left").drop("of_title", "of_start")


def history_of_run(records: DataFrame, run_date: _dt.date, rules: TitleRules = DEFAULT_RULES) -> DataFrame:
    """The history rows of one run, with their lists, from the stored records.

    The run's own records name the histories it has a row for; only these
    are gathered, from the runs up to it.
    """
    run = F.lit(run_date).cast("date")
    present = records.where(F.col("from_run") == run).select(F.col("title").alias("of_title"), F.col("started").alias("of_start"))
    same = F.col("title").eqNullSafe(F.col("of_title")) & (F.col("started") == F.col("of_start"))
    record = F.struct(
        "from_run", F.struct(F.col("stat_date").alias("extraction_date"), "view_count", "like_count").alias("stat"),
        "publish_date", "duration_in_seconds",
    )
    rows = records.where(F.col("from_run") <= run).join(present, same, "left_semi").groupBy("title", "started").agg(
        F.array_sort(F.collect_list(record)).alias("records")
    )
    derived = classification_columns(F.col("title"), rules)
    first_known = lambda c: F.get(F.array_compact(F.col("records")[c]), 0).alias(c)
    return rows.select(
        run.alias("run_date"),
        "title",
        first_known("publish_date"),
        first_known("duration_in_seconds"),
        *[derived[c].alias(c) for c in H.ATTRIBUTE_COLUMNS],
        F.element_at("records", -1)["stat"]["extraction_date"].alias("extraction_date"),
        F.col("records.stat").alias("video_stats"),
    ).select(*HISTORY_COLUMNS)
