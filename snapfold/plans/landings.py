"""Checks of landed files against what their writers reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.operators import snapshots as S
from snapfold.operators import ticks as T
from snapfold.sources.tables import landing_manifest, tick_lines, video_snapshots


def reconcile(manifest: DataFrame, snapshots: DataFrame, tick_rows: DataFrame) -> DataFrame:
    """One row per reported or landed file: rows expected, landed and loaded, and a status.

    A snapshot file is told apart by its capture, a local tick file by its name
    alone.  The statuses ``empty`` and ``missing`` mark the files whose date must
    not be replaced; :func:`snapfold.plans.nightly.load_day` refuses those dates.
    Each side is counted first, so the rows that meet are one per file.
    """
    captures = S.captures(snapshots)
    wins = F.struct("captured_at", F.lit(True).alias("wins"))
    winners = captures.where("accepted").groupBy("file_name").agg(F.max(wins).alias("w")).select("file_name", "w.*")
    landed_snapshots = captures.join(winners, ["file_name", "captured_at"], "left").select(
        "file_name", "captured_at", "rows", F.when(F.col("wins"), F.col("rows")).otherwise(0).alias("loaded")
    )
    local = tick_rows.where(F.col("store") == "local")
    landed_ticks = (
        local.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(T.clean_tick_lines(local).groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded")), "file_name", "left")
        .select("file_name", F.lit(None).cast("timestamp_ntz").alias("captured_at"), "rows", "loaded")
    )
    none = F.lit(None).cast("bigint")
    landed = landed_snapshots.unionByName(landed_ticks).select("*", none.alias("entries"), none.alias("reported"), none.alias("written"))
    reported = manifest.groupBy("file_name", "captured_at").agg(
        F.count(F.lit(1)).alias("entries"), F.count("rows_written").alias("reported"), F.sum("rows_written").alias("written")
    ).select("file_name", "captured_at", none.alias("rows"), none.alias("loaded"), "entries", "reported", "written")

    # Grouping matches a NULL capture with a NULL one.
    files = landed.unionByName(reported).groupBy("file_name", "captured_at").agg(
        *[F.max(c).alias(c) for c in ("rows", "loaded", "entries", "reported", "written")]
    )
    counted = files.select(
        "file_name",
        "captured_at",
        "entries",
        F.when(F.col("entries") == F.col("reported"), F.col("written")).alias("expected_rows"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded_rows"),
    )
    expected, landed_rows = F.col("expected_rows"), F.col("landed_rows")
    status = (
        F.when(F.col("entries").isNull(), "unlisted")
        .when((expected == 0) & (landed_rows == 0), "empty")
        .when(landed_rows == 0, "missing")
        .when(expected.isNull() | (expected != landed_rows), "mismatch")
        .otherwise("complete")
    )
    return counted.withColumn("status", status).drop("entries")


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare reported, landed and loaded rows of every file."""
    return reconcile(
        landing_manifest(spark, tables_dir), video_snapshots(spark, tables_dir), tick_lines(spark, tables_dir)
    )
