"""A journal of loads that write more than one table.

Each load notes its steps: that it started, that the day's staging rows are
written, and that its history is.  A load that stops leaves its last step as the
latest note of its day, from which the next load sees what to complete.  Notes
are only ever added, each as one small file, so a stop while noting leaves the
earlier ones whole.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = ("started", "staged", "merged")
NOTE_TYPES = {"extraction_date": "date", "load": "bigint", "step": "string", "rows": "bigint", "noted_at": "timestamp"}
NOTES = ", ".join(f"{c} {t}" for c, t in NOTE_TYPES.items())


@dataclass
class LoadJournal:
    """The notes under ``path``, a folder that the first note creates."""

    spark: SparkSession
    path: str

    def notes(self) -> DataFrame:
        try:
            return self.spark.read.schema(NOTES).parquet(self.path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], NOTES)

    def note(self, day: _dt.date, load: int, step: str, rows: int | None = None) -> None:
        values = {"extraction_date": day, "load": load, "step": step, "rows": rows}
        columns = [F.lit(v).cast(NOTE_TYPES[c]).alias(c) for c, v in values.items()]
        self.spark.range(1, numPartitions=1).select(*columns, F.now().alias("noted_at")).write.mode("append").parquet(self.path)

    def next_load(self) -> int:
        return (self.notes().agg(F.max("load")).first()[0] or 0) + 1

    def unfinished(self) -> dict[_dt.date, str]:
        """The days whose latest load has not merged its history, with its last step."""
        place = F.array_position(F.array(*map(F.lit, STEPS)), F.col("step"))
        last = self.notes().groupBy("extraction_date").agg(F.max_by("step", F.struct("load", place)).alias("step"))
        return {r.extraction_date: r.step for r in last.where(F.col("step") != STEPS[-1]).collect()}
