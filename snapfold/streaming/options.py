"""Streaming option-chain landing audit.

Listing entries arrive as Parquet files.  The audit needs only two small,
mergeable summaries of everything landed so far: the distinct capture days
per underlying, and per expiry directory the CSV count and smallest name.
Each micro-batch summarises its own entries, merges them with the summaries
stored by the previous batch, and writes the merged summaries and the audit
under ``state/batch_id=<id>``.  A replayed batch reads the previous batch's
state again and overwrites its own folder, so it adds nothing; the work per
batch follows the summary size, not the size of the whole listing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapfold import schemas
from snapfold.operators import options as O

PAIRS = "underlying string, run_date date"
COUNTS = "underlying string, expiry_label string, csv_files bigint, first_file string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


class AuditUpdater:
    def __init__(self, state_root: str, config: O.ExpiryPlanConfig = O.DEFAULT_PLAN):
        self.state = f"{state_root.rstrip('/')}/state"
        self.latest = f"{state_root.rstrip('/')}/latest"
        self.config = config

    def folder(self, batch_id: int) -> str:
        return f"{self.state}/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = O.capture_pairs(batch)
        counts = O.csv_counts(batch, self.config)
        if batch_id > 0:
            prev_pairs = _read(spark, f"{self.folder(batch_id - 1)}/pairs", PAIRS)
            prev_counts = _read(spark, f"{self.folder(batch_id - 1)}/counts", COUNTS)
            if prev_pairs is not None:
                pairs = pairs.unionByName(prev_pairs).distinct()
            if prev_counts is not None:
                counts = O.merge_csv_counts(counts, prev_counts)
        here = self.folder(batch_id)
        pairs.write.mode("overwrite").parquet(f"{here}/pairs")
        counts.write.mode("overwrite").parquet(f"{here}/counts")
        stored_pairs = spark.read.schema(PAIRS).parquet(f"{here}/pairs")
        stored_counts = spark.read.schema(COUNTS).parquet(f"{here}/counts")
        O.audit_from(stored_pairs, stored_counts, self.config).write.mode("overwrite").parquet(f"{here}/audit")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(self.latest)


def start_landing_audit(
    spark: SparkSession,
    landing_path: str,
    state_root: str,
    checkpoint_path: str,
    config: O.ExpiryPlanConfig = O.DEFAULT_PLAN,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.EXPIRY_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing_path)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        AuditUpdater(state_root, config)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_audit(spark: SparkSession, state_root: str) -> DataFrame:
    """The audit written by the latest committed batch."""
    root = state_root.rstrip("/")
    latest = spark.read.parquet(f"{root}/latest").first()[0]
    return spark.read.parquet(f"{root}/state/batch_id={latest}/audit")
