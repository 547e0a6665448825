"""A standing store of history records, one partition for each run."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.operators import history as H
from snapfold.operators import history_records as R
from snapfold.operators import snapshots as S
from snapfold.schemas import STAGING
from snapfold.session import new_work_dir
from snapfold.sinks.files import overwrite_partitions
from snapfold.sources.tables import video_snapshots

COLUMNS = ["title", "started", "from_run", "to_run", "stat_date", "view_count", "like_count"]


class RecordStore:
    """History records under ``path``, partitioned by the run that added them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self) -> DataFrame:
        return self.spark.read.schema(R.RECORDS).parquet(self.path).select(*R.RECORD_COLUMNS)

    def rebuild(self, deduped: DataFrame) -> None:
        """Store the records of every run of the deduplicated staging rows."""
        records = R.all_records(deduped, H.snapshot_dates(deduped))
        overwrite_partitions(records.hint("rebalance", "from_run"), self.path, ["from_run"])

    def add_run(self, today: DataFrame, run_date: _dt.date) -> None:
        """Add one run after all stored ones, or replace the last; earlier records are not touched."""
        prior = self.read().where(F.col("from_run") < F.lit(run_date)).agg(F.max("from_run")).first()[0]
        previous = self.read().where(F.col("from_run") == F.lit(prior))
        overwrite_partitions(R.records_of_run(today, previous, run_date), self.path, ["from_run"])

    def history(self, run_date: _dt.date) -> DataFrame:
        """The history rows of one run, lists included."""
        return R.history_of_run(self.read(), run_date)


def history_record_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history record once, with the runs it belongs to.

    All runs but the last are stored in one pass, and the last is added to them
    as a nightly load would.
    """
    found = H.dedup_titles(S.staging_rows(video_snapshots(spark, tables_dir))).where("extraction_date IS NOT NULL")
    path = new_work_dir(spark, "records-rows")
    overwrite_partitions(found, path, ["extraction_date"])  # deduplicated once for all the steps below
    rows = spark.read.schema(STAGING).parquet(path)
    last = rows.agg(F.max("extraction_date")).first()[0]
    if last is None:
        return R.with_last_run(spark.createDataFrame([], R.RECORDS)).select(*COLUMNS)
    store = RecordStore(spark, new_work_dir(spark, "records"))
    store.rebuild(rows.where(F.col("extraction_date") < F.lit(last)))
    store.add_run(rows.where(F.col("extraction_date") == F.lit(last)), last)
    return R.with_last_run(store.read()).select(*COLUMNS)
