"""Streaming tick jobs over landed quote pages.

Both streams read Parquet files of polled pages as they land and apply the
same stateless gate chain as the batch job, so late or reordered pages get
the same answer.  Progress lives in the checkpoint; the file sink's commit log
and the batch-id-keyed fan-out make replays add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from snapfold import schemas
from snapfold.operators import ticks as T
from snapfold.sinks.databases import to_warehouse_columns
from snapfold.sinks.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS


def read_page_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.QUOTE_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def start_tick_ingest(
    spark: SparkSession,
    landing_path: str,
    holidays: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append clean ticks to a table partitioned by trade date."""
    pages = read_page_stream(spark, landing_path, max_files_per_trigger)
    out = T.quote_pages_to_ticks(pages, holidays).withColumn("trade_date", F.to_date("datetime"))
    writer = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("trade_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(table_path)


TICK_TABLE = StructType(schemas.TICKS.fields + [StructField("trade_date", DateType())])


def read_tick_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(TICK_TABLE).parquet(table_path).select("page_id", "symbol", "datetime", "value")


class TickFanout:
    """``foreachBatch`` handler delivering each batch to three sinks, in order.

    1. the daily tick CSV (every tick),
    2. the warehouse table (non-zero values only; strict mode fails instead),
    3. the archive (every tick).

    Each sink writes the batch under ``batch_id=<id>`` with overwrite, so a
    replayed batch replaces its own output instead of adding rows.
    """

    def __init__(self, sink_root: str, strict: bool = False):
        self.sink_root = sink_root.rstrip("/")
        self.strict = strict

    def path(self, sink: str) -> str:
        return f"{self.sink_root}/{sink}"

    def _write(self, df: DataFrame, sink: str, batch_id: int, fmt: str, partition: str | None = None) -> None:
        target = f"{self.path(sink)}/batch_id={batch_id}"
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.options(**CSV_WRITE_OPTIONS)
        if partition:
            writer = writer.partitionBy(partition)
        writer.save(target)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            with_day = batch.withColumn("trade_date", F.to_date("datetime"))
            self._write(with_day, "csv", batch_id, "csv", "trade_date")
            live = T.present_ticks(batch, self.strict)
            self._write(to_warehouse_columns(live), "warehouse", batch_id, "parquet")
            self._write(batch, "archive", batch_id, "parquet")
        finally:
            batch.unpersist()


def start_tick_fanout(
    spark: SparkSession,
    landing_path: str,
    holidays: DataFrame,
    sink_root: str,
    checkpoint_path: str,
    strict: bool = False,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    pages = read_page_stream(spark, landing_path, max_files_per_trigger)
    out = T.quote_pages_to_ticks(pages, holidays)
    writer = out.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(TickFanout(sink_root, strict))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_fanout(spark: SparkSession, sink_root: str) -> DataFrame:
    """The three sinks' contents as ``sink, page_id, symbol, datetime, value``."""
    root = sink_root.rstrip("/")
    csv_schema = StructType(
        schemas.TICKS.fields + [StructField("batch_id", LongType()), StructField("trade_date", DateType())]
    )
    csv = spark.read.options(**CSV_READ_OPTIONS).schema(csv_schema).csv(f"{root}/csv")
    wh = spark.read.parquet(f"{root}/warehouse").withColumnRenamed("index_value", "value")
    ar = spark.read.parquet(f"{root}/archive")
    cols = ["page_id", "symbol", "datetime", "value"]
    return (
        csv.select(F.lit("csv").alias("sink"), *cols)
        .unionByName(wh.select(F.lit("warehouse").alias("sink"), *cols))
        .unionByName(ar.select(F.lit("archive").alias("sink"), *cols))
    )
