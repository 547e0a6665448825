"""Tick jobs: quote pages to ticks, tick-file loads, archives and reports.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
the ones that deliver to a sink write under a fresh folder in the session's
shared checkpoint folder and return what the sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from snapfold.functions import quotes as Q
from snapfold.functions.dates import at_time, date_from_file_name, is_weekday
from snapfold.functions.numbers import parse_grouped_number
from snapfold.operators import ticks as T
from snapfold.operators.options import next_expiries
from snapfold.operators.joins import broadcast_if_bounded
from snapfold.session import new_work_dir
from snapfold.sinks.databases import JdbcTarget, WarehouseTarget, append_jdbc, append_warehouse, to_warehouse_columns
from snapfold.sinks.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, append_csv_per_partition, append_partitions, overwrite_partitions
from snapfold.sources.tables import market_holidays, quote_pages, tick_lines
from snapfold.work import WorkTables


def ticks(spark: SparkSession, tables_dir: str, session: T.Session = T.DEFAULT_SESSION) -> DataFrame:
    return T.quote_pages_to_ticks(quote_pages(spark, tables_dir), market_holidays(spark, tables_dir), session)


def quote_pages_to_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticks(spark, tables_dir)


def extract_quote_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = quote_pages(spark, tables_dir)
    return pages.select(
        "page_id",
        Q.price_text(F.col("html")).alias("price_text"),
        Q.time_text(F.col("html")).alias("time_text"),
    )


def parse_grouped_number_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = extract_quote_fields(spark, tables_dir)
    return fields.select("page_id", parse_grouped_number(F.col("price_text")).alias("value"))


def parse_quote_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = quote_pages(spark, tables_dir)
    text = Q.time_text(F.col("html"))
    return pages.select("page_id", Q.quote_time(text, F.col("fetched_at")).alias("quote_time"))


def filter_trading_session(spark: SparkSession, tables_dir: str, session: T.Session = T.DEFAULT_SESSION) -> DataFrame:
    pages = quote_pages(spark, tables_dir)
    return pages.where(T.in_session(F.col("fetched_at"), session)).select("page_id", "fetched_at")


def filter_weekday_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls and option captures inside their cron schedules (weekdays, hours 9-15 / 9-16)."""
    from snapfold.sources.tables import expiry_files

    quotes = quote_pages(spark, tables_dir).where(T.weekday_hours(F.col("fetched_at"), 9, 15)).select(
        F.lit("quote").alias("kind"), F.col("page_id").cast("string").alias("id"), F.col("fetched_at").alias("at")
    )
    options = (
        expiry_files(spark, tables_dir)
        .where(F.col("file_name").isNotNull() & T.weekday_hours(F.col("modified_at"), 9, 16))
        .select(F.lit("option").alias("kind"), F.col("path").alias("id"), F.col("modified_at").alias("at"))
    )
    return quotes.unionByName(options)


def filter_stale_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = T.parsed_fields(quote_pages(spark, tables_dir))
    return parsed.where(
        F.col("quote_time").isNotNull() & T.not_stale(F.col("quote_time"), F.col("fetched_at"))
    ).select("page_id", "quote_time")


def filter_usable_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = T.parsed_fields(quote_pages(spark, tables_dir).where(F.col("status_code") == 200))
    return pages.where(
        F.col("price_text").isNotNull()
        & F.col("time_text").isNotNull()
        & F.col("value").isNotNull()
        & F.col("quote_time").isNotNull()
    ).select("page_id", "value", "quote_time")


def exclude_market_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = T.with_trade_date(quote_pages(spark, tables_dir)).select("page_id", "trade_date")
    return T.exclude_holidays(pages, market_holidays(spark, tables_dir))


def filter_present_ticks(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return T.present_ticks(ticks(spark, tables_dir), strict).select("page_id", "datetime", "value")


def format_tick_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ticks(spark, tables_dir)
    return t.select(
        "page_id",
        Q.tick_text(F.col("datetime")).alias("tick_text"),
        Q.truncate_to("second", F.col("datetime")).alias("tick_second"),
        F.to_date("datetime").alias("trade_date"),
    )


def quote_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.reject_report(quote_pages(spark, tables_dir), market_holidays(spark, tables_dir))


def trading_calendar(spark: SparkSession, tables_dir: str, session: T.Session = T.DEFAULT_SESSION) -> DataFrame:
    """Every day of the polled span: trading or not, and its session bounds."""
    span = quote_pages(spark, tables_dir).agg(
        F.min(F.to_date("fetched_at")).alias("lo"), F.max(F.to_date("fetched_at")).alias("hi")
    )
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    hol = broadcast_if_bounded(
        T.holiday_dates(market_holidays(spark, tables_dir)).withColumnRenamed("holiday_date", "day")
        .withColumn("holiday", F.lit(True))
    )
    joined = days.join(hol, "day", "left").withColumn("holiday", F.coalesce("holiday", F.lit(False)))
    trading = is_weekday(F.col("day")) & ~F.col("holiday")
    return joined.select(
        "day",
        trading.alias("is_trading"),
        "holiday",
        F.when(trading, at_time(F.col("day"), *session.open)).alias("session_open"),
        F.when(trading, at_time(F.col("day"), *session.close)).alias("session_close"),
    )


def tick_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.daily_summary(ticks(spark, tables_dir))


def tick_session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.session_gaps(ticks(spark, tables_dir))


def tick_gap_runs(spark: SparkSession, tables_dir: str, longer_than: int = 5) -> DataFrame:
    """Stretches of more than ``longer_than`` session minutes in which an instrument has no tick."""
    days = T.polled_trading_days(quote_pages(spark, tables_dir), market_holidays(spark, tables_dir))
    return T.gap_runs(ticks(spark, tables_dir), days, longer_than)


def realised_volatility(spark: SparkSession, tables_dir: str, step: int = 5) -> DataFrame:
    """Each instrument's volatility per day, from prices ``step`` minutes apart; not annualised."""
    return T.realised_volatility(ticks(spark, tables_dir), step)


def approx_tick_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.value_quantiles(ticks(spark, tables_dir))


def tick_value_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.value_outliers(ticks(spark, tables_dir))


# --------------------------------------------------------------------------
# Sinks for ticks
# --------------------------------------------------------------------------

TICK_CSV_SCHEMA = StructType(
    [StructField("datetime", StringType()), StructField("value", DoubleType())]
)


def tick_csv_rows(t: DataFrame) -> DataFrame:
    """Ticks in the daily CSV layout: whole-second text and value, by trade date."""
    return t.select(
        F.to_date("datetime").alias("trade_date"),
        Q.tick_text(F.col("datetime")).alias("datetime"),
        "value",
    )


def append_tick_csv_batch(t: DataFrame, path: str) -> None:
    """Append a batch of ticks to the per-trade-date CSV files (each new file has a header)."""
    append_csv_per_partition(tick_csv_rows(t), path, "trade_date")


def read_tick_csv_dir(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType(TICK_CSV_SCHEMA.fields + [StructField("trade_date", StringType())])
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path).select(
        F.to_date("trade_date").alias("trade_date"), "datetime", "value"
    )


def append_tick_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append ticks in two batches (split by fetch time) and read the daily files back."""
    t = T.quote_pages_to_ticks(
        quote_pages(spark, tables_dir), market_holidays(spark, tables_dir), keep=("fetched_at",)
    )
    t = WorkTables(spark, "tick-batches").store(t, "ticks")  # the pages are parsed once for both batches
    cut = t.agg(F.percentile_approx("fetched_at", 0.5, 10000)).first()[0]
    path = new_work_dir(spark, "tick-csv")
    if cut is not None:
        append_tick_csv_batch(t.where(F.col("fetched_at") <= F.lit(cut)), path)
        append_tick_csv_batch(t.where(F.col("fetched_at") > F.lit(cut)), path)
    try:
        return read_tick_csv_dir(spark, path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], "trade_date date, datetime string, value double")
        raise


def append_ticks_jdbc(spark: SparkSession, tables_dir: str, target: JdbcTarget | None = None) -> DataFrame:
    """Rows a relational tick table receives: present, non-zero ticks, appended in batches.

    With a ``target`` the rows go through JDBC; without one they are appended
    to a Parquet table in the shared folder, which is then read back.
    """
    rows = T.present_ticks(ticks(spark, tables_dir)).select("symbol", "datetime", "value")
    if target is not None:
        append_jdbc(rows, target)
        return rows
    path = new_work_dir(spark, "tick-table")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def append_ticks_warehouse(
    spark: SparkSession, tables_dir: str, target: WarehouseTarget | None = None, strict: bool = False
) -> DataFrame:
    """Ticks for the warehouse staging table, with ``value`` under its warehouse name."""
    rows = T.present_ticks(ticks(spark, tables_dir), strict).select("symbol", "datetime", "value")
    if target is not None:
        append_warehouse(rows, target)
        return to_warehouse_columns(rows, target.value_column)
    path = new_work_dir(spark, "warehouse")
    to_warehouse_columns(rows).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# Landed tick files
# --------------------------------------------------------------------------


def clean_tick_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.clean_tick_lines(tick_lines(spark, tables_dir)).select("store", "file_name", "line_no", "datetime", "value")


def local_lines(spark: SparkSession, tables_dir: str, file_names=None) -> DataFrame:
    """Local tick lines of the listed files (all local files when ``file_names`` is None).

    ``file_names`` is a list of names or a one-column DataFrame of them; it is
    joined as a left semi join, so names without local lines simply match
    nothing, and a long manifest is never inlined into the plan.
    """
    lines = tick_lines(spark, tables_dir).where(F.col("store") == "local")
    if file_names is None:
        return lines
    if isinstance(file_names, DataFrame):
        names = file_names.select(F.col(file_names.columns[0]).alias("file_name")).distinct()
    else:
        names = spark.createDataFrame([(n,) for n in file_names], "file_name string")
    return lines.join(broadcast_if_bounded(names), "file_name", "left_semi")


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest naming every tick file known to either store (some have no local copy)."""
    return tick_lines(spark, tables_dir).select("file_name").distinct()


def scan_tick_manifest(spark: SparkSession, tables_dir: str, file_names=None) -> DataFrame:
    names = manifest(spark, tables_dir) if file_names is None else file_names
    return local_lines(spark, tables_dir, names).select("file_name", "line_no", "datetime", "value")


def tick_backfill(spark: SparkSession, tables_dir: str, file_names=None, target: JdbcTarget | None = None) -> DataFrame:
    """Load listed local tick files into the tick table; report rows per file.

    Lines are cleaned as in :func:`snapfold.operators.ticks.clean_tick_lines`
    (no calendar gate).  The load goes to ``target`` through JDBC in batches,
    or else to a Parquet tick table in the shared folder, with the rows loaded
    per file in ``rows_loaded`` beside it.
    """
    clean = T.clean_tick_lines(local_lines(spark, tables_dir, file_names)).select(
        "file_name", "line_no", "datetime", "value"
    )
    if target is not None:
        append_jdbc(clean, target)
        return clean
    path = new_work_dir(spark, "tick-backfill")
    clean.write.parquet(f"{path}/ticks")
    loaded = spark.read.parquet(f"{path}/ticks")
    loaded.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{path}/rows_loaded")
    return loaded


def load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each load reports: per snapshot file (winning capture) and per local tick file."""
    from snapfold.operators import snapshots as S
    from snapfold.sources.tables import video_snapshots

    snaps = video_snapshots(spark, tables_dir)
    caps = S.captures(snaps)
    won = S.winning_captures(snaps).withColumn("won", F.lit(True))
    snap_counts = (
        caps.join(won, ["file_name", "captured_at"], "left")
        .groupBy("file_name")
        .agg(F.sum(F.when(F.col("won"), F.col("rows")).otherwise(0)).alias("rows"))
        .select(F.lit("snapshot").alias("kind"), "file_name", F.col("rows").cast("bigint"))
    )
    local = tick_lines(spark, tables_dir).where(F.col("store") == "local")
    kept = T.clean_tick_lines(local).groupBy("file_name").agg(F.count(F.lit(1)).alias("kept"))
    tick_counts = (
        local.select("file_name").distinct()
        .join(kept, "file_name", "left")
        .select(F.lit("tick").alias("kind"), "file_name", F.coalesce("kept", F.lit(0)).cast("bigint").alias("rows"))
    )
    return snap_counts.unionByName(tick_counts)


def default_archive_file(spark: SparkSession, tables_dir: str) -> str | None:
    """The file a single-file archive query reads when none is named: the first by name."""
    return tick_lines(spark, tables_dir).agg(F.min("file_name")).first()[0]


def scan_archive_or_empty(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """A day's archived tick lines, or an empty table with the same columns."""
    f = file_name or default_archive_file(spark, tables_dir)
    lines = tick_lines(spark, tables_dir)
    return lines.where((F.col("store") == "archive") & (F.col("file_name") == F.lit(f))).select(
        "line_no", "datetime", "value"
    )


def union_tick_archive(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Bag union by name of a file's archived and local lines; duplicates stay."""
    f = file_name or default_archive_file(spark, tables_dir)
    lines = tick_lines(spark, tables_dir).where(F.col("file_name") == F.lit(f))
    archived = lines.where(F.col("store") == "archive").select("datetime", "value")
    local = lines.where(F.col("store") == "local").select("datetime", "value")
    return archived.unionByName(local, allowMissingColumns=True)


#: An archive has one ``file_date=`` folder for each date in the tick files' names.
ARCHIVE_LINE = StructType([StructField(c, StringType()) for c in ("file_name", "datetime", "value")])
ARCHIVE = StructType(
    [StructField("file_name", StringType()), StructField("origin", StringType()), StructField("line_no", IntegerType())]
    + ARCHIVE_LINE.fields[1:]
)


def dated_archive(rows: DataFrame) -> DataFrame:
    """``rows`` with the archive folder they go to, spread so that few tasks write each one.

    The ``rebalance`` hint lets adaptive execution split a date that is too large
    for one task and pack small dates together.
    """
    return rows.withColumn("file_date", date_from_file_name(F.col("file_name"))).hint("rebalance", "file_date")


def read_archive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path).select(*schema.names)


def tick_daily_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite each date's archive with the archived lines of its files and their local lines."""
    lines = tick_lines(spark, tables_dir).withColumnRenamed("store", "origin").select(*ARCHIVE.names)
    path = new_work_dir(spark, "tick-archive")
    overwrite_partitions(dated_archive(lines), path, ["file_date"], fmt="csv", **CSV_WRITE_OPTIONS)
    return read_archive(spark, path, ARCHIVE)


def new_archive_lines(archive: DataFrame, local: DataFrame) -> DataFrame:
    """Local lines not yet in the archive, counting copies.

    Per file and line text, the archive holding ``a`` copies and the local
    file ``l`` copies means ``l - a`` copies are new.  Both sides are
    aggregated first (map-side partial counts), so a line repeated many times
    never gathers in one task, and exactly the new copies are emitted.
    """
    key = ["file_name", "datetime", "value"]
    have = archive.groupBy(*key).agg(F.count(F.lit(1)).alias("archived"))
    want = local.groupBy(*key).agg(F.count(F.lit(1)).alias("local"))
    joined = want.join(have, [want[k].eqNullSafe(have[k]) for k in key], "left").select(
        *[want[k] for k in key], "local", F.coalesce(have["archived"], F.lit(0)).alias("archived")
    )
    fresh = joined.where(F.col("local") > F.col("archived"))
    return fresh.select(*key, F.explode(F.sequence(F.lit(1), (F.col("local") - F.col("archived")).cast("int"))).alias("copy")).drop("copy")


def rewrite_tick_archive(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Run the archive job ``runs`` times; each run appends only lines not yet archived.

    The archive starts with the table's archived lines.
    """
    lines = tick_lines(spark, tables_dir)
    path = new_work_dir(spark, "tick-archive-rewrite")

    def append(rows: DataFrame) -> None:
        append_partitions(dated_archive(rows.select(*ARCHIVE_LINE.names)), path, ["file_date"], fmt="csv", **CSV_WRITE_OPTIONS)

    append(lines.where(F.col("store") == "archive"))
    local = lines.where(F.col("store") == "local").select(*ARCHIVE_LINE.names)
    for _ in range(runs):
        append(new_archive_lines(read_archive(spark, path, ARCHIVE_LINE), local))
    return read_archive(spark, path, ARCHIVE_LINE)


def tick_series_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tick series per instrument from archive, local files and polled pages, stored as one table."""
    path = new_work_dir(spark, "tick-series")
    T.consolidated(tick_lines(spark, tables_dir), ticks(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def moves_to_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each instrument moved, and usually moves, until the next weekly expiries."""
    kept = T.quote_pages_to_ticks(quote_pages(spark, tables_dir), market_holidays(spark, tables_dir), keep=("fetched_at",))
    days = kept.select(F.to_date("datetime").alias("run_date")).distinct()
    return T.moves_to_expiry(kept, next_expiries(days).withColumnRenamed("run_date", "trade_date"))
