"""Database sinks: JDBC tick tables and a warehouse staging table.

Both append only.  JDBC writes go out in batches from every partition in
parallel (``batchsize`` rows per round trip, ``numPartitions`` connections
at most).  The warehouse sink takes any Spark data source format (for
example a warehouse connector) and its options; the value column is renamed
to the warehouse's name first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    table: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 10_000
    max_connections: int = 16


def append_jdbc(df: DataFrame, target: JdbcTarget) -> None:
    """Append rows to a JDBC table in batches."""
    (
        df.write.format("jdbc")
        .option("url", target.url)
        .option("dbtable", target.table)
        .option("batchsize", str(target.batch_size))
        .option("numPartitions", str(target.max_connections))
        .options(**target.properties)
        .mode("append")
        .save()
    )


@dataclass(frozen=True)
class WarehouseTarget:
    format: str
    options: dict = field(default_factory=dict)
    value_column: str = "index_value"


def to_warehouse_columns(ticks: DataFrame, value_column: str = "index_value") -> DataFrame:
    return ticks.withColumnRenamed("value", value_column)


def append_warehouse(ticks: DataFrame, target: WarehouseTarget) -> None:
    """Append ticks to the warehouse table with the value column renamed."""
    (
        to_warehouse_columns(ticks, target.value_column)
        .write.format(target.format)
        .options(**target.options)
        .mode("append")
        .save()
    )
