"""The nightly load: one day's snapshot into standing staging and history tables.

Both tables are Parquet folders partitioned by date.  A night reads the day's
landed rows and the previous run's partition, and replaces the day's two
partitions; no other date is read or written.

A load that stops between or inside its two writes would leave a day that the
history lacks, and the next night would start every title anew.  Each load
therefore keeps a journal and first completes the days that it shows as
unfinished.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.dates import date_from_file_name
from snapfold.functions.titles import DEFAULT_RULES, TitleRules
from snapfold.operators import history as H
from snapfold.operators import snapshots as S
from snapfold.plans.load_journal import LoadJournal
from snapfold.plans.video import EmptySnapshotError, previous_live_rows, read_staging_date, write_history
from snapfold.schemas import STAGING, STORED_HISTORY
from snapfold.sinks.files import overwrite_partitions


def stored_days(spark: SparkSession, table_path: str) -> set[_dt.date]:
    """The dates that a date-partitioned table has folders for; none without a table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return set()
    names = [status.getPath().getName() for status in files.listStatus(path) if status.isDirectory()]
    return {_dt.date.fromisoformat(m[1]) for m in (re.fullmatch(r"\w+=(\d{4}-\d\d-\d\d)", n) for n in names) if m}


class NightlyLoad:
    """Loads days from ``snapshots`` into the staging and history tables at the given paths.

    The journal lies beside the staging table unless ``journal_path`` names
    another folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshots: DataFrame,
        staging_path: str,
        history_path: str,
        rules: TitleRules = DEFAULT_RULES,
        journal_path: str | None = None,
    ):
        self.spark, self.snapshots, self.rules = spark, snapshots, rules
        self.staging_path, self.history_path = staging_path.rstrip("/"), history_path.rstrip("/")
        self.journal = LoadJournal(spark, journal_path or f"{self.staging_path}_loads")

    def stage(self, day: _dt.date) -> int:
        """Replace the staging rows of ``day``; the number of the load.

        Raises :class:`EmptySnapshotError` before anything is replaced if the
        day has no accepted row.  The rows are counted while they are written.
        """
        rows = S.staging_rows(self.snapshots.where(date_from_file_name(F.col("file_name")) == F.lit(day)))
        if rows.isEmpty():
            raise EmptySnapshotError(f"no accepted snapshot rows for {day}; its stored rows are kept")
        load = self.journal.next_load()
        self.journal.note(day, load, "started")
        written = Observation()
        overwrite_partitions(rows.observe(written, F.count(F.lit(1)).alias("rows")), self.staging_path, ["extraction_date"])
        self.journal.note(day, load, "staged", written.get["rows"])
        return load

    def merge(self, day: _dt.date, load: int) -> None:
        """Replace the history run of ``day``, merged from its staging rows and the run before it."""
        earlier = [d for d in stored_days(self.spark, self.staging_path) if d < day]
        previous = previous_live_rows(self.spark, self.history_path, max(earlier, default=day - _dt.timedelta(days=1)))
        today = H.dedup_titles(read_staging_date(self.spark, self.staging_path, day))
        run = H.daily_merge(today, previous, day, self.rules)
        written = Observation()
        write_history(run.observe(written, F.count(F.lit(1)).alias("rows")), self.history_path)
        self.journal.note(day, load, "merged", written.get["rows"])

    def unfinished(self) -> dict[_dt.date, str]:
        """Days to complete, with the last step done.

        Those the journal shows, and staged days without a history run, which a
        load without a journal may have left.
        """
        lacking = stored_days(self.spark, self.staging_path) - stored_days(self.spark, self.history_path)
        return dict.fromkeys(lacking, "staged") | self.journal.unfinished()

    def complete(self, until: _dt.date) -> None:
        """Complete every unfinished day before ``until``, in date order."""
        for day, step in sorted(self.unfinished().items()):
            if day < until:
                # a write that stopped half way may have left part of the day
                self.merge(day, self.journal.next_load() if step == "staged" else self.stage(day))

    def run(self, day: _dt.date) -> None:
        self.complete(day)
        self.merge(day, self.stage(day))


def load_day(
    spark: SparkSession,
    snapshots: DataFrame,
    staging_path: str,
    history_path: str,
    day: _dt.date,
    rules: TitleRules = DEFAULT_RULES,
) -> None:
    """Load ``day`` from the landed ``snapshots`` into the two standing tables.

    Earlier days whose load stopped half way are completed first, from the same
    ``snapshots`` if their staging rows may be incomplete.  A day without an
    accepted, non-empty snapshot raises :class:`EmptySnapshotError` before any
    of it is replaced, so its stored rows stay.  Loading a day again replaces its
    earlier load.  Days are loaded in order: a day that lands after later ones
    have been loaded changes those too, see
    :func:`snapfold.plans.video.recompute_history_from`.
    """
    NightlyLoad(spark, snapshots, staging_path, history_path, rules).run(day)


def stored_dates(spark: SparkSession, staging_path: str, history_path: str) -> DataFrame:
    """What the standing tables hold per date: staged rows, live rows, tombstones and records.

    ``started`` counts the live rows whose history begins on that date.
    """
    staged = spark.read.schema(STAGING).parquet(staging_path).groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("staged_rows")
    )
    runs = H.records_per_run(spark.read.schema(STORED_HISTORY).parquet(history_path))
    return staged.join(runs, F.col("extraction_date") == F.col("run_date")).drop("run_date")
