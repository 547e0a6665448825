"""Readers for the landed Parquet tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfold import schemas


# Tables whose rows carry heavy per-row parsing (HTML, JSON, text numbers), and
# the columns that spread them evenly when they must be redistributed (see
# read_table).  The keys are columns every job on the table reads anyway, so
# spreading never widens a scan.  Snapshot rows need no parsing and go
# straight into a partial deduplication, so they are read as they are.
SPREAD_KEYS = {
    "api_pages": ["page_id"],
    "quote_pages": ["page_id"],
    "tick_lines": ["file_name", "line_no", "store"],
}


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with its declared schema.

    Declaring the schema skips inference and fixes types (for example
    zoneless timestamps), so a drifting file cannot silently change a job.

    With ``spread``, an input that yields fewer splits than the cluster has
    cores (a few large, unsplittable files) is hash-redistributed over all
    cores, so per-row parsing is not left to a handful of tasks.  Inputs
    made of many files already have enough splits and are read as they are.
    """
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    keys = SPREAD_KEYS.get(name)
    if spread and keys:
        try:
            cores = spark.sparkContext.defaultParallelism
            splits = df.rdd.getNumPartitions()
        except Exception:  # sessions without RDD access (Spark Connect) read as is
            return df
        if splits < cores:
            df = df.repartition(cores, *keys)
    return df


def video_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_snapshots")


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def quote_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_pages")


def tick_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_lines")


def expiry_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "expiry_files")


def market_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_holidays")


def video_id_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_id_snapshots")


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_manifest")
