"""Readers for landed files: snapshot CSVs, tick CSVs and listings."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snapfold.schemas import SNAPSHOT_CSV
from snapfold.sinks.files import CSV_READ_OPTIONS

# Header names of a snapshot CSV as the capture job writes them, in file order.
SNAPSHOT_HEADER = ["Title", "Publish Date", "Duration", "Tags", "Category", "View Counts", "Like Counts"]


def with_snapshot_header(rows: DataFrame, keep=()) -> DataFrame:
    """The seven snapshot fields renamed to the file's header names (plus ``keep`` columns).

    Readers apply :data:`snapfold.schemas.SNAPSHOT_CSV` by position, so files
    written this way read back under the schema's own names.
    """
    fields = [f.name for f in SNAPSHOT_CSV.fields]
    return rows.select(*[F.col(c).alias(h) for c, h in zip(fields, SNAPSHOT_HEADER)], *keep)


def read_snapshot_csv(spark: SparkSession, path: str, schema: StructType = SNAPSHOT_CSV) -> DataFrame:
    """Read snapshot CSV file(s) with an explicit schema and CSV quoting.

    Titles holding commas, doubled quotes or line breaks come back as one
    intact value.  Partition columns found in the directory layout (for
    example ``file_name=...``) are kept as extra string columns.
    """
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def read_snapshot_directory(spark: SparkSession, path: str, partition_col: str = "file_name") -> DataFrame:
    """Read every snapshot file under ``path`` at once, tagging rows with their file.

    ``path`` holds one ``{partition_col}=<file name>`` directory per landed
    file, as the snapshot writer lays them out.
    """
    schema = StructType(SNAPSHOT_CSV.fields + [StructField(partition_col, StringType())])
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def read_landed_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every regular file under ``path`` with the file's own name."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(SNAPSHOT_CSV).csv(path).select(
        "*", F.col("_metadata.file_name").alias("file_name")
    )


def read_tick_csv(spark: SparkSession, paths, schema: StructType | None = None) -> DataFrame:
    """Read listed tick CSVs (``datetime,value``) as text, skipping names that do not exist.

    The listed names are grouped per folder into one brace glob
    (``folder/{a.csv,b.csv}``): a glob silently drops alternatives that match
    nothing, so absent files add no rows and raise no error.
    """
    schema = schema or StructType([StructField("datetime", StringType()), StructField("value", StringType())])
    by_dir: dict = {}
    for p in paths:
        folder, _, name = p.rstrip("/").rpartition("/")
        by_dir.setdefault(folder, []).append(name)
    globs = [f"{folder}/{{{','.join(sorted(set(names)))}}}" for folder, names in by_dir.items()]
    frames = []
    for pattern in globs:
        try:
            frames.append(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(pattern))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
