"""Option-chain capture jobs over the landing-area listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.operators import options as O
from snapfold.sources.tables import expiry_files


def next_weekly_expiries(spark: SparkSession, tables_dir: str, config: O.ExpiryPlanConfig = O.DEFAULT_PLAN) -> DataFrame:
    runs = expiry_files(spark, tables_dir).select(F.to_date("modified_at").alias("run_date")).distinct()
    return O.next_expiries(runs, config).select("run_date", F.col("n").cast("int").alias("n"), "expiry_date")


def expiry_request_plan(spark: SparkSession, tables_dir: str, config: O.ExpiryPlanConfig = O.DEFAULT_PLAN) -> DataFrame:
    return O.request_plan(expiry_files(spark, tables_dir), config)


def option_chain_landing_audit(spark: SparkSession, tables_dir: str, config: O.ExpiryPlanConfig = O.DEFAULT_PLAN) -> DataFrame:
    return O.landing_audit(expiry_files(spark, tables_dir), config)


def option_capture_daily_coverage(spark: SparkSession, tables_dir: str, config: O.ExpiryPlanConfig = O.DEFAULT_PLAN) -> DataFrame:
    return O.daily_coverage(expiry_files(spark, tables_dir), config)


def listing_from_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """A landing-area listing built from the file system, empty files included.

    The directory levels below ``landing_root`` are the underlying and the expiry
    label.  Only metadata is read.  A download writes one file per expiry, so the
    listing is small enough for the driver, which asks the file system for it.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_root)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    listed = spark.createDataFrame(found, "path string, size_bytes bigint, modified bigint")
    level = lambda n: F.element_at(F.split("path", "/"), -n)
    return listed.select(
        "path",
        level(3).alias("underlying"),
        level(2).alias("expiry_label"),
        level(1).alias("file_name"),
        "size_bytes",
        F.timestamp_millis("modified").cast("timestamp_ntz").alias("modified_at"),
    )
