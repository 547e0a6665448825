"""Work tables: intermediate results that one run of a job stores for itself.

They are Parquet tables under the shared folder the cluster names in
``spark.checkpoint.dir``.  A stored table cuts the lineage, survives a lost
executor, is read with column pruning, and has a size the planner knows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfold.session import new_work_dir


class WorkTables:
    """A fresh folder for one run, with the tables that run stores in it."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_work_dir(spark, label)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return the stored rows."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def bytes_of(self, name: str) -> int:
        """Stored size of table ``name``."""
        return self._file_system().getContentSummary(self._hadoop_path(name)).getLength()

    def drop(self, name: str) -> None:
        """Remove table ``name``, which this run stored and no longer needs."""
        self._file_system().delete(self._hadoop_path(name), True)

    def _hadoop_path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))

    def _file_system(self):
        return self._hadoop_path("_").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
