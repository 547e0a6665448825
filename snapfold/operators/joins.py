"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.work import WorkTables

#: Largest size, as JSON text, that a join side may have to be sent to every task.
MAX_BROADCAST_BYTES = 64 << 20


def stored_side(df: DataFrame) -> tuple[DataFrame, int]:
    """Store a join side in a fresh work folder.

    Returns the stored rows and their size as JSON text, which also counts what
    compression hides, such as one long title repeated.  The side is computed
    once per call and never kept in a cache, so a later job sees rows that have
    landed meanwhile.
    """
    rows = WorkTables(df.sparkSession, "join-side").store(df, "rows")
    size = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return rows, size or 0


def broadcast_if_bounded(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """The stored rows of ``df``, with a broadcast hint if they are at most ``max_bytes``.

    A larger side carries no hint: the planner picks a shuffle join, whose
    skewed partitions adaptive execution can split.
    """
    rows, size = stored_side(df)
    return F.broadcast(rows) if size <= max_bytes else rows
