"""Streaming snapshot loads and cumulative history over landed snapshot rows.

Landed rows arrive as Parquet files in landing order.  Of each micro-batch the
rows that can still matter are kept: those of accepted captures, in a folder for
each snapshot file with one part for each batch, so a replayed batch replaces
itself.  The files the batch touched are then re-staged from their own folders,
so the latest accepted capture of a file wins even when an earlier one lands
later, and no folder of any other file is listed or read.  For the history,
every run from the earliest date the batch changed is recomputed, continuing
from the stored live rows of the run before it; later runs after a late date are
therefore rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from snapfold import schemas
from snapfold.functions.dates import date_from_file_name, in_capture_window
from snapfold.operators import history as H
from snapfold.operators import snapshots as S
from snapfold.plans.video import read_history, recompute_history_from
from snapfold.sinks.files import overwrite_partitions


# Kept rows: partitioned by a hash of the file name, which is safe in a path, and by batch.
KEPT = StructType([*schemas.VIDEO_SNAPSHOTS.fields, StructField("file_key", StringType()), StructField("batch_id", LongType())])


def read_snapshot_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.VIDEO_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


class SnapshotLoader:
    """``foreachBatch`` handler keeping staging (and optionally history) current."""

    def __init__(self, state_root: str, with_history: bool = False):
        root = state_root.rstrip("/")
        self.kept_path = f"{root}/captures"
        self.staging_path = f"{root}/staging"
        self.history_path = f"{root}/history"
        self.with_history = with_history

    def keep(self, batch: DataFrame, batch_id: int) -> list[str]:
        """Keep the accepted rows of a batch; returns the keys of their files."""
        accepted = batch.where(in_capture_window(F.col("captured_at")))
        keyed = accepted.withColumns({"file_key": F.hex(F.xxhash64("file_name")), "batch_id": F.lit(batch_id)})
        overwrite_partitions(keyed, self.kept_path, ["file_key", "batch_id"])
        # Of the landed files this reads two columns again, where a cache would hold whole rows.
        return [r[0] for r in keyed.select("file_key").distinct().collect()]

    def kept_rows(self, spark: SparkSession, file_keys: list[str]) -> DataFrame:
        """All kept rows of some files, read from their folders alone."""
        folders = [f"{self.kept_path}/file_key={key}" for key in file_keys]
        return spark.read.schema(KEPT).option("basePath", self.kept_path).parquet(*folders)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = self.keep(batch, batch_id)
        if not touched:
            return
        landed = self.kept_rows(spark, touched)
        rows = S.staging_rows(landed)
        changed = (
            S.winning_captures(landed)
            .select(date_from_file_name(F.col("file_name")).alias("extraction_date"))
            .where(F.col("extraction_date").isNotNull())
            .agg(F.min("extraction_date"))
            .first()[0]
        )
        if changed is None:
            return
        overwrite_partitions(rows, self.staging_path, ["extraction_date"])
        if self.with_history:
            staged = spark.read.schema(schemas.STAGING).parquet(self.staging_path)
            recompute_history_from(spark, H.dedup_titles(staged), self.history_path, changed, staged)


def start_snapshot_loader(
    spark: SparkSession,
    landing_path: str,
    state_root: str,
    checkpoint_path: str,
    with_history: bool = False,
    available_now: bool = True,
    processing_time: str = "1 hour",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    stream = read_snapshot_stream(spark, landing_path, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        SnapshotLoader(state_root, with_history)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_staging(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.schema(schemas.STAGING).parquet(f"{state_root.rstrip('/')}/staging").select(
        *schemas.STAGING_COLUMNS
    )


def read_stream_history(spark: SparkSession, state_root: str) -> DataFrame:
    return read_history(spark, f"{state_root.rstrip('/')}/history")
