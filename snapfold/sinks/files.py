"""File sinks: snapshot CSVs, partitioned tables, tick CSVs and archives.

CSV options are explicit in both directions: quotes are escaped by doubling
(``escape='"'``), fields keep their edge spaces, and a reader must use
``multiLine`` so quoted line breaks stay inside one value.  NULL is written as
an empty unquoted field and the empty string as ``""``, so both survive a
round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    # An unquoted empty field is NULL and a quoted one ("") the empty string:
    # the parser hands back nullValue only for unquoted empties, so nullValue
    # is a character no field holds and emptyValue stays the empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
}


def overwrite_partitions(df: DataFrame, path: str, partition_cols, fmt: str = "parquet", **options) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    Other partitions are left untouched, which makes reloading one date or
    rerunning one run idempotent.
    """
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def append_partitions(df: DataFrame, path: str, partition_cols, fmt: str = "parquet", **options) -> None:
    writer = df.write.mode("append").partitionBy(*partition_cols).format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def write_csv_per_partition(df: DataFrame, path: str, partition_col: str) -> None:
    """CSV files with a header in a folder per value of ``partition_col``, replacing earlier ones.

    The ``rebalance`` hint brings the rows of a value to one task, which writes
    one file.  Adaptive execution splits what is too large for one task, so such
    a value has several files, each with its header.
    """
    overwrite_partitions(df.hint("rebalance", partition_col), path, [partition_col], fmt="csv", **CSV_WRITE_OPTIONS)


def append_csv_per_partition(df: DataFrame, path: str, partition_col: str) -> None:
    """Append CSV files under ``partition_col=value`` directories; each new file has its header."""
    append_partitions(df, path, [partition_col], fmt="csv", **CSV_WRITE_OPTIONS)
