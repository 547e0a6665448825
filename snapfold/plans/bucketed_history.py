"""The title history as a table bucketed by title, merged without moving its lists.

A history row carries every record of its title, so the previous run is by far
the larger side of the daily merge.  Its rows lie in buckets by title; the day's
rows are shuffled to those buckets, and each task joins, and writes, one bucket.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.titles import DEFAULT_RULES, TitleRules
from snapfold.operators import history as H
from snapfold.operators import snapshots as S
from snapfold.plans.video import read_run
from snapfold.schemas import HISTORY, HISTORY_COLUMNS
from snapfold.session import new_work_dir
from snapfold.sources.tables import video_snapshots


class BucketedHistory:
    """The history table ``name`` with its files under ``path``.

    A table that the catalog lacks is created, with the runs that the folder
    already holds.  ``buckets`` belongs to the files and must stay as it was at
    first; it should be at least ``spark.sql.shuffle.partitions``, since the
    planner prefers to shuffle both sides over joining in fewer tasks.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int):
        self.spark, self.name = spark, name
        if not spark.catalog.tableExists(name):
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in HISTORY)
            spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
                f" PARTITIONED BY (run_date) CLUSTERED BY (title) INTO {buckets} BUCKETS LOCATION '{path}'"
            )
            spark.catalog.recoverPartitions(name)

    def rows(self) -> DataFrame:
        return self.spark.table(self.name).select(*HISTORY_COLUMNS)

    def live_rows(self, run_date: _dt.date) -> DataFrame:
        """The rows of one run without its tombstones."""
        d = F.lit(run_date)
        return self.rows().where((F.col("run_date") == d) & (F.col("extraction_date") == d))

    def write(self, runs: DataFrame) -> None:
        """Replace the runs present in ``runs``; the others stay."""
        in_order = runs.select(*self.spark.table(self.name).columns)
        in_order.write.insertInto(self.name, overwrite=True)

    def merged(self, today: DataFrame, run_date: _dt.date, prior_date: _dt.date, rules: TitleRules = DEFAULT_RULES) -> DataFrame:
        """The run of ``run_date``: its deduplicated staging rows merged with the run of ``prior_date``."""
        # a day of any size is shuffled to the buckets, never broadcast
        return H.daily_merge(today, self.live_rows(prior_date), run_date, rules, max_today_bytes=-1)


def bucketed_daily_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advance a history bucketed by title by the latest snapshot date; the rows of that run.

    Only the run before it is built and stored, since a merge reads no other.
    """
    rows = H.dedup_titles(S.staging_rows(video_snapshots(spark, tables_dir))).where("extraction_date IS NOT NULL")
    dates = H.latest_prior_date(rows.select("extraction_date").distinct()).orderBy(F.desc("extraction_date")).first()
    if dates is None:
        return spark.createDataFrame([], HISTORY)
    path = new_work_dir(spark, "history-buckets")
    name = "history_" + re.sub(r"\W", "_", path.rstrip("/").rsplit("/", 1)[1])
    history = BucketedHistory(spark, name, path, int(spark.conf.get("spark.sql.shuffle.partitions")))
    before = rows.where(F.col("extraction_date") < F.lit(dates.extraction_date))
    history.write(H.latest_live_rows(before, H.snapshot_dates(before)))
    today = rows.where(F.col("extraction_date") == F.lit(dates.extraction_date))
    history.write(history.merged(today, dates.extraction_date, dates.prior_date))
    spark.sql(f"DROP TABLE {name}")  # the files stay
    return read_run(spark, path, dates.extraction_date)
