"""Video-history jobs: staging loads, the cumulative history and its reports.

Each public function takes ``(spark, tables_dir)``, reads the landed tables
under ``tables_dir`` and returns a DataFrame.  Jobs that write (staging
loads, history partitions, archives) write under a fresh folder inside the
session's shared checkpoint folder and return the table read back.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from snapfold.functions.dates import date_from_file_name, snapshot_file_key
from snapfold.functions.tags import parse_tags_text as tags_literal_to_list
from snapfold.functions.titles import DEFAULT_RULES, TitleRules, classification_columns
from snapfold.operators import history as H
from snapfold.operators import snapshots as S
from snapfold.schemas import HISTORY, HISTORY_COLUMNS, SNAPSHOT_CSV, STAGING, STAGING_COLUMNS, STORED_HISTORY
from snapfold.session import new_work_dir
from snapfold.sinks.files import CSV_READ_OPTIONS, overwrite_partitions, write_csv_per_partition
from snapfold.sources.files import read_snapshot_directory, with_snapshot_header
from snapfold.sources.tables import video_snapshots


# --------------------------------------------------------------------------
# Shared inputs
# --------------------------------------------------------------------------


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.staging_rows(video_snapshots(spark, tables_dir))


def deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.dedup_titles(staging(spark, tables_dir))


def _dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot dates numbered in order, from the small table of winning captures.

    Every winning capture holds at least one row, so its file's date is a
    staging date; this avoids scanning the rows themselves.
    """
    return H.snapshot_dates(captured_days(video_snapshots(spark, tables_dir)))


def captured_days(snapshots: DataFrame) -> DataFrame:
    """The dates that the staging rows of landed ``snapshots`` have, without reading those rows."""
    winners = S.winning_captures(snapshots)
    return winners.select(date_from_file_name(F.col("file_name")).alias("extraction_date"))


class EmptySnapshotError(ValueError):
    """A load would replace a date with no rows."""


def require_loaded_dates(expected_dates: DataFrame, loaded: DataFrame) -> None:
    """Fail when an expected date has no rows in ``loaded``, before anything is written."""
    missing = expected_dates.join(loaded.select("extraction_date").distinct(), "extraction_date", "left_anti")
    first = missing.limit(5).collect()
    if first:
        raise EmptySnapshotError(f"snapshot dates with no rows: {[r[0] for r in first]}")


# --------------------------------------------------------------------------
# Staging loads
# --------------------------------------------------------------------------


def winning_load_report(snapshots: DataFrame) -> DataFrame:
    """Rows each date's load will bring, from the small table of captures.

    ``extraction_date, file_name, captured_at, rows``: one row per file with
    an accepted capture.  Computed before anything is written, so an empty
    load can be refused up front.
    """
    caps = S.captures(snapshots).where("accepted")
    winners = caps.groupBy("file_name").agg(F.max("captured_at").alias("captured_at"))
    return caps.join(winners, ["file_name", "captured_at"]).select(
        date_from_file_name(F.col("file_name")).alias("extraction_date"), "file_name", "captured_at", "rows"
    )


def load_snapshot_staging(spark: SparkSession, tables_dir: str, expected_dates: Iterable[_dt.date] = ()) -> str:
    """Load every file's winning in-window capture into a date-partitioned staging table.

    The rows-per-date report is written next to the staging table.  A date in
    ``expected_dates`` without any accepted row stops the load before any
    write.  Returns the staging table's folder.
    """
    snaps = video_snapshots(spark, tables_dir)
    base = new_work_dir(spark, "staging")
    report = winning_load_report(snaps).where(F.col("extraction_date").isNotNull())
    report = report.groupBy("extraction_date").agg(F.sum("rows").alias("rows"))
    expected = set(expected_dates)
    if expected:
        missing = expected - {r["extraction_date"] for r in report.where("rows > 0").collect()}
        if missing:
            raise EmptySnapshotError(f"snapshot dates with no rows: {sorted(missing)}")
    report.write.parquet(f"{base}/rows_loaded")
    overwrite_partitions(S.staging_rows(snaps), f"{base}/staging", ["extraction_date"])
    return f"{base}/staging"


def snapshot_csv_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table after loading every snapshot file, read back."""
    path = load_snapshot_staging(spark, tables_dir)
    return spark.read.schema(STAGING).parquet(path).select(*STAGING_COLUMNS)


def replace_staging_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every accepted capture in capture order, each replacing its file's date.

    Captures are loaded in rounds: round k holds the k-th accepted capture of
    every file, so each round is one partitioned write and later captures
    replace earlier ones.  The last round is loaded twice to show a reload
    changes nothing.
    """
    snaps = video_snapshots(spark, tables_dir)
    caps = S.captures(snaps).where("accepted")
    caps = caps.withColumn(
        "round", F.row_number().over(Window.partitionBy("file_name").orderBy("captured_at"))
    )
    rounds = caps.agg(F.max("round")).first()[0] or 0
    path = new_work_dir(spark, "staging-reloads")
    order = list(range(1, rounds + 1)) + ([rounds] if rounds else [])
    for k in order:
        chosen = caps.where(F.col("round") == k).select("file_name", "captured_at")
        load = (
            snaps.join(F.broadcast(chosen), ["file_name", "captured_at"], "left_semi")
            .withColumn("extraction_date", date_from_file_name(F.col("file_name")))
            .select(*S.staging_select())
        )
        expected = chosen.select(date_from_file_name(F.col("file_name")).alias("extraction_date"))
        require_loaded_dates(expected.where(F.col("extraction_date").isNotNull()), load)
        overwrite_partitions(load, path, ["extraction_date"])
    if not rounds:
        return spark.createDataFrame([], STAGING)
    return spark.read.schema(STAGING).parquet(path).select(*STAGING_COLUMNS)


def dedup_snapshot_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduped(spark, tables_dir)


def cast_snapshot_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging(spark, tables_dir).select(
        "title",
        H.publish_day(F.col("publish_date")).alias("publish_day"),
        H.whole_seconds(F.col("duration_in_seconds")).alias("duration_whole"),
        "view_count",
        "like_count",
        "extraction_date",
    )


def classify_titles(spark: SparkSession, tables_dir: str, rules: TitleRules = DEFAULT_RULES) -> DataFrame:
    titles = video_snapshots(spark, tables_dir).select("title").distinct()
    derived = classification_columns(F.col("title"), rules)
    return titles.select("title", *[derived[c].alias(c) for c in H.ATTRIBUTE_COLUMNS])


def parse_tags_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    tags = video_snapshots(spark, tables_dir).select("tags").distinct()
    lst = tags_literal_to_list(F.col("tags"))
    return tags.select("tags", lst.alias("tag_list"), F.size(lst).cast("int").alias("tag_count")).withColumn(
        "tag_count", F.when(F.col("tag_list").isNotNull(), F.col("tag_count"))
    )


def stamp_extraction_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = video_snapshots(spark, tables_dir).select("file_name").distinct()
    return names.select("file_name", date_from_file_name(F.col("file_name")).alias("extraction_date"))


def filter_snapshot_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.captures(video_snapshots(spark, tables_dir)).select("file_name", "captured_at", "rows", "accepted")


def local_business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    caps = video_snapshots(spark, tables_dir).select("captured_at").distinct()
    day = F.to_date("captured_at")
    return caps.select(
        "captured_at",
        day.alias("business_date"),
        F.date_sub(day, 1).alias("previous_date"),
        snapshot_file_key(day).alias("file_key"),
    )


def latest_prior_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.latest_prior_date(_dates(spark, tables_dir).select("extraction_date"))


def snapshot_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = S.rows_per_date(staging(spark, tables_dir)).where(F.col("extraction_date").isNotNull())
    ordered = Window.orderBy("extraction_date")
    prev = F.lag("extraction_date").over(ordered)
    return rows.select(
        "extraction_date",
        F.row_number().over(ordered).cast("int").alias("seq"),
        prev.alias("previous_date"),
        F.datediff("extraction_date", prev).cast("int").alias("gap_days"),
        "rows",
    )


def snapshot_date_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dates in the span without an accepted, non-empty snapshot."""
    caps = S.captures(video_snapshots(spark, tables_dir)).withColumn(
        "d", date_from_file_name(F.col("file_name"))
    )
    per_date = caps.where(F.col("d").isNotNull()).groupBy("d").agg(
        F.max(F.col("accepted") & (F.col("rows") > 0)).alias("loaded")
    )
    span = per_date.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    joined = days.join(per_date, "d", "left")
    return joined.where(~F.coalesce(F.col("loaded"), F.lit(False))).select(
        F.col("d").alias("missing_date"),
        F.when(F.col("loaded").isNull(), "no_file").otherwise("outside_window").alias("reason"),
    )


def namesake_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles carried by several rows of a day.

    Equal rows are counted first, then those of each publish date, so that every
    step groups by plain columns and holds each distinct row once.
    """
    full_rows = staging(spark, tables_dir).groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    published = full_rows.groupBy("title", "extraction_date", "publish_date").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return (
        published.groupBy("title", "extraction_date")
        .agg(
            F.sum("rows").alias("rows"),
            F.count("publish_date").alias("distinct_publish"),
            F.sum("distinct_rows").alias("distinct_rows"),
        )
        .where(F.col("rows") > 1)
        .select(
            "title",
            "extraction_date",
            "rows",
            "distinct_publish",
            (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        )
    )


def approx_distinct_titles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging(spark, tables_dir).groupBy("extraction_date").agg(
        F.approx_count_distinct("title", 0.01).alias("distinct_titles")
    )


def approx_view_quantiles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = F.percentile_approx("view_count", [0.5, 0.9, 0.99], 10000)
    return (
        deduped(spark, tables_dir)
        .groupBy("extraction_date")
        .agg(q.alias("q"))
        .select(
            "extraction_date",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def channel_daily_totals(spark: SparkSession, tables_dir: str, rules: TitleRules = DEFAULT_RULES) -> DataFrame:
    d = deduped(spark, tables_dir)
    derived = classification_columns(F.col("title"), rules)
    return d.groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("view_count").alias("views"),
        F.sum("like_count").alias("likes"),
        F.count_if(derived["main_episode"]).alias("main_titles"),
        F.count_if(derived["mma_episode"]).alias("mma_titles"),
        F.count_if(derived["toon_episode"]).alias("toon_titles"),
    )


def top_titles_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed titles per date (a partial top-k runs before the shuffle)."""
    d = deduped(spark, tables_dir).where(F.col("title").isNotNull())
    w = Window.partitionBy("extraction_date").orderBy(F.col("view_count").desc_nulls_last(), F.col("title"))
    return (
        d.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("extraction_date", F.col("rank").cast("int").alias("rank"), "title", "view_count")
    )


def _view_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title's change since the preceding snapshot date, ``days`` earlier, if it was listed then."""
    d = deduped(spark, tables_dir).where(F.col("title").isNotNull())
    seq = d.join(F.broadcast(_dates(spark, tables_dir).select("extraction_date", "seq")), "extraction_date")
    before = F.lag(F.struct("seq", "extraction_date", "view_count", "like_count")).over(
        Window.partitionBy("title").orderBy("seq")
    )
    return seq.withColumn("before", before).where(F.col("before.seq") == F.col("seq") - 1).select(
        "title",
        "extraction_date",
        "publish_date",
        F.datediff("extraction_date", "before.extraction_date").alias("days"),
        (F.col("view_count") - F.col("before.view_count")).alias("view_gain"),
        (F.col("like_count") - F.col("before.like_count")).alias("like_gain"),
    )


def daily_view_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view_gains(spark, tables_dir).select("title", "extraction_date", "view_gain", "like_gain")


def view_gain_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical daily view gain of titles at each age in days since publication.

    The median is exact.  Equal gains of an age are counted first; the middle is
    then found by a running count over them, so no age's gains are held in memory.
    """
    age = F.datediff("extraction_date", H.publish_day(F.col("publish_date")))
    gains = _view_gains(spark, tables_dir).select(
        age.alias("age_days"), "title", (F.col("view_gain") / F.col("days")).alias("gain")
    ).where(F.col("age_days").isNotNull())
    sizes = gains.groupBy("age_days").agg(
        F.count(F.lit(1)).alias("gains"), F.count("gain").alias("known"), F.count_distinct("title").alias("titles")
    )
    upto = Window.partitionBy("age_days").orderBy("gain").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = gains.where(F.col("gain").isNotNull()).groupBy("age_days", "gain").agg(F.count(F.lit(1)).alias("copies"))
    ranked = counted.withColumn("upto", F.sum("copies").over(upto)).join(sizes.select("age_days", "known"), "age_days")
    # Places of the middle two, which are one place when their number is odd.
    low, high = F.floor((F.col("known") + 1) / 2), F.floor(F.col("known") / 2) + 1
    holds = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("copies") < place)
    middle = ranked.groupBy("age_days").agg(
        ((F.max(F.when(holds(low), F.col("gain"))) + F.max(F.when(holds(high), F.col("gain")))) / 2).alias("median_gain")
    )
    return sizes.join(middle, "age_days", "left").select("age_days", "gains", "titles", "median_gain")


def title_rename_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that vanished at a run beside those first seen at it with the same publish text and duration.

    Every such pair is given; ``history_days`` is the length of the history that
    the rename cut off.
    """
    placed = H.run_positions(deduped(spark, tables_dir), _dates(spark, tables_dir)).where(F.col("title").isNotNull())
    vanished = placed.where(F.col("run_end") & (F.col("seq") < F.col("n"))).select(
        F.col("next_date").alias("run_date"),
        F.col("title").alias("old_title"),
        F.col("publish_text").alias("publish_date"),
        F.col("duration").alias("duration_in_seconds"),
        F.col("stats_days").alias("history_days"),
        F.col("view_count").alias("old_views"),
    )
    new = placed.where("first_seen").select(
        F.col("extraction_date").alias("run_date"),
        F.col("title").alias("new_title"),
        F.col("publish_text").alias("publish_date"),
        F.col("duration").alias("duration_in_seconds"),
        F.col("view_count").alias("new_views"),
    )
    return vanished.join(new, ["run_date", "publish_date", "duration_in_seconds"]).select(
        "run_date", "old_title", "new_title", "publish_date", "duration_in_seconds", "history_days", "old_views", "new_views"
    )


def title_history_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = H.title_runs(deduped(spark, tables_dir), _dates(spark, tables_dir))
    return runs.select(
        "title",
        "run_start",
        "run_end",
        "snapshots",
        (F.col("end_seq") < F.col("n")).alias("ends_with_tombstone"),
    )


# --------------------------------------------------------------------------
# The cumulative history
# --------------------------------------------------------------------------


def history_rows(
    spark: SparkSession, tables_dir: str, rules: TitleRules = DEFAULT_RULES, whole_lists: bool = True
) -> DataFrame:
    """Every run of the history as a lazy plan (nothing written)."""
    return H.fold_history(deduped(spark, tables_dir), rules, dates=_dates(spark, tables_dir), whole_lists=whole_lists)


#: How rows that lie in the order of their titles are stored: the second Parquet version
#: then keeps of a title, or a count, what differs from the one before.  Row groups are
#: small, since a task that writes many dates has one open for each.
SORTED_FILES = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "compression": "zstd",
}

#: Dates that one task of such a write keeps open at once.
OPEN_DATES = 200


def _write_dates(rows: DataFrame, path: str, date_column: str) -> None:
    """Replace the partitions of the dates in ``rows``, written by the tasks that built them.

    A task keeps a file open for each date, which saves it from sorting its rows
    by date; only past ``OPEN_DATES`` dates does it sort what is left.
    """
    conf, key = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, OPEN_DATES)
    try:
        overwrite_partitions(rows, path, [date_column], **SORTED_FILES)
    finally:
        conf.set(key, before)


def write_history(history: DataFrame, path: str) -> None:
    """Replace the history partitions of the runs present in ``history``.

    The rows hold either what their run added, with ``since``, or whole lists.
    """
    if "since" not in history.columns:
        history = history.withColumn("since", F.lit(None).cast("date"))
    _write_dates(history, path, "run_date")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every run of a stored history, with whole lists."""
    return H.with_whole_lists(spark.read.schema(STORED_HISTORY).parquet(path))


def cumulative_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold every snapshot date into the history in one job and store it by run date."""
    path = new_work_dir(spark, "history")
    write_history(history_rows(spark, tables_dir, whole_lists=False), path)
    return read_history(spark, path)


def _stored_run(spark: SparkSession, history_path: str, run_date: _dt.date) -> DataFrame:
    """One run's rows as they are stored, read from its partition folder alone.

    Opening the single ``run_date=`` folder skips listing every partition of
    a long history.  A run never stored gives an empty table.
    """
    body = StructType([f for f in STORED_HISTORY.fields if f.name != "run_date"])
    folder = f"{history_path.rstrip('/')}/run_date={run_date.isoformat()}"
    try:
        rows = spark.read.schema(body).parquet(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], STORED_HISTORY)
    return rows.withColumn("run_date", F.lit(run_date).cast("date")).select(*STORED_HISTORY.names)


def read_runs(spark: SparkSession, history_path: str, first: _dt.date, last: _dt.date) -> DataFrame:
    """The history rows of the runs from ``first`` to ``last``, read from the partitions since their oldest list began."""
    stored = spark.read.schema(STORED_HISTORY).parquet(history_path).where(F.col("run_date") <= F.lit(last))
    runs = stored.where(F.col("run_date") >= F.lit(first))
    oldest = runs.agg(F.min("since")).first()[0]
    if oldest is None:
        return runs.select(*HISTORY_COLUMNS)
    return H.runs_with_whole_lists(stored.where(F.col("run_date") >= F.lit(min(oldest, first))), first)


def read_run(spark: SparkSession, history_path: str, run_date: _dt.date) -> DataFrame:
    """One run's history rows."""
    return read_runs(spark, history_path, run_date, run_date)


def previous_live_rows(spark: SparkSession, history_path: str, prior_date: _dt.date) -> DataFrame:
    """Live rows of the run at ``prior_date``, selected by their extraction date, for the next run to continue.

    Live rows of a run carry the run's own date as ``extraction_date``, so
    only that run's partition needs reading.  Their lists stay where they are stored.
    """
    d = F.lit(prior_date).cast("date")
    return H.continued(_stored_run(spark, history_path, prior_date).where(F.col("extraction_date") == d))


def run_daily_merge(
    spark: SparkSession,
    deduped_rows: DataFrame,
    history_path: str,
    run_date: _dt.date,
    prior_date: _dt.date,
    rules: TitleRules = DEFAULT_RULES,
) -> None:
    """One daily step: merge ``run_date`` into the stored history, replacing that run."""
    today = deduped_rows.where(F.col("extraction_date") == F.lit(run_date).cast("date"))
    prev = previous_live_rows(spark, history_path, prior_date)
    out = H.daily_merge(today, prev, run_date, rules)
    write_history(out, history_path)


def _date_list(dates: DataFrame) -> list:
    return [r[0] for r in dates.select("extraction_date").orderBy("extraction_date").collect()]


def cumulative_daily_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advance the stored history by the latest snapshot date.

    Only the run before it is built and stored, since a merge reads no other.
    Returns the rows of the latest run.
    """
    d = deduped(spark, tables_dir)
    numbered = _dates(spark, tables_dir)
    dates = _date_list(numbered)
    if not dates:
        return spark.createDataFrame([], HISTORY)
    path = new_work_dir(spark, "history-daily")
    last = dates[-1]
    prior = last - _dt.timedelta(days=1)
    if len(dates) > 1:
        prior = dates[-2]
        before_last = F.col("extraction_date") < F.lit(last).cast("date")
        earlier_dates = H.snapshot_dates(numbered.where(before_last).select("extraction_date"))
        write_history(H.latest_live_rows(d.where(before_last), earlier_dates), path)
    run_daily_merge(spark, d, path, last, prior)
    return read_run(spark, path, last)


def write_insights_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily merge for every date twice, in order, against one stored table."""
    d = deduped(spark, tables_dir)
    path = new_work_dir(spark, "history-reruns")
    staged = f"{path}/_deduped"
    _write_dates(d, staged, "extraction_date")
    d = spark.read.schema(STAGING).parquet(staged)
    history_path = f"{path}/history"
    prior = None
    staged_dates = d.select("extraction_date").where(F.col("extraction_date").isNotNull()).distinct()
    for day in _date_list(staged_dates):
        before = prior or day - _dt.timedelta(days=1)
        for _ in range(2):
            run_daily_merge(spark, d, history_path, day, before)
        prior = day
    return read_history(spark, history_path)


def cumulative_latest_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.latest_only(deduped(spark, tables_dir), dates=_dates(spark, tables_dir))


def history_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = cumulative_backfill(spark, tables_dir)
    return h.select(
        "run_date",
        "title",
        F.col("extraction_date").alias("row_date"),
        F.posexplode("video_stats").alias("pos", "s"),
    ).select(
        "run_date",
        "title",
        "row_date",
        (F.col("pos") + 1).cast("int").alias("pos"),
        F.col("s.extraction_date").alias("stat_date"),
        F.col("s.view_count").alias("view_count"),
        F.col("s.like_count").alias("like_count"),
    )


def tombstone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tombstones per run date, from run aggregates (no history lists needed).

    A tombstone follows every run of a title that ends before the last date,
    at the next date; NULL titles get one after every snapshot but the last.
    """
    d = deduped(spark, tables_dir)
    dates = _dates(spark, tables_dir)
    runs = H.title_runs(d, dates).where(F.col("end_seq") < F.col("n"))
    nxt = F.broadcast(dates.select(F.col("seq").alias("end_seq"), F.col("next_date")))
    named = runs.join(nxt, "end_seq").select(
        F.col("next_date").alias("run_date"),
        "title",
        F.col("snapshots").alias("history_days"),
        F.col("last_views"),
    )
    nulls = (
        d.where(F.col("title").isNull())
        .join(F.broadcast(dates.select("extraction_date", "next_date")), "extraction_date")
        .where(F.col("next_date").isNotNull())
        .select(
            F.col("next_date").alias("run_date"),
            "title",
            F.lit(1).alias("history_days"),
            F.col("view_count").alias("last_views"),
        )
    )
    return named.unionByName(nulls).select(
        "run_date", "title", F.col("history_days").cast("int"), F.col("last_views").cast("bigint")
    )


def guest_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = cumulative_latest_only(spark, tables_dir)
    named = latest.where(F.col("guest_name").isNotNull() & ~F.col("guest_name").isin("", "-"))
    return named.groupBy("guest_name").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("view_count").alias("total_views"),
        F.min("publish_date").alias("first_published"),
    )


def late_snapshot_recompute(spark: SparkSession, tables_dir: str, landed_until=None) -> DataFrame:
    """Build the history from rows landed by ``landed_until``, then absorb the rest.

    Only runs from the earliest changed snapshot date on are recomputed,
    continuing from the stored live rows of the run just before it.
    ``landed_until`` defaults to the median landing time.
    """
    snaps = video_snapshots(spark, tables_dir)
    if landed_until is None:
        landed_until = snaps.agg(F.percentile_approx("landed_at", 0.5, 10000)).first()[0]
    early = snaps.where(F.col("landed_at") <= F.lit(landed_until))
    path = new_work_dir(spark, "history-late")
    before = H.dedup_titles(S.staging_rows(early))
    write_history(H.fold_history(before, dates=H.snapshot_dates(captured_days(early)), whole_lists=False), path)
    return absorb_late_rows(spark, early, snaps, path)


def changed_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Snapshot dates whose winning capture differs between two landed row sets."""
    def winners(rows):
        return S.winning_captures(rows).select(
            date_from_file_name(F.col("file_name")).alias("extraction_date"), "file_name", "captured_at"
        )

    a, b = winners(before).alias("a"), winners(after).alias("b")
    joined = a.join(b, ["file_name"], "full_outer")
    differs = ~F.col("a.captured_at").eqNullSafe(F.col("b.captured_at"))
    return joined.where(differs).select(
        F.coalesce(F.col("b.extraction_date"), F.col("a.extraction_date")).alias("extraction_date")
    ).where(F.col("extraction_date").isNotNull()).distinct()


def absorb_late_rows(spark: SparkSession, landed_before: DataFrame, landed_now: DataFrame, history_path: str) -> DataFrame:
    """Recompute the stored history from the earliest date changed by newly landed rows."""
    first_changed = changed_dates(landed_before, landed_now).agg(F.min("extraction_date")).first()[0]
    if first_changed is not None:
        rows = H.dedup_titles(S.staging_rows(landed_now))
        recompute_history_from(spark, rows, history_path, first_changed, captured_days(landed_now))
    return read_history(spark, history_path)


def recompute_history_from(
    spark: SparkSession, deduped_rows: DataFrame, history_path: str, first_changed, days: DataFrame | None = None
) -> None:
    """Rewrite every run from ``first_changed`` on, seeded by the run before it.

    ``days`` may pass the ``extraction_date`` values of the rows, repeats
    included, from where they are cheaper to read than after deduplication.
    """
    d0 = F.lit(first_changed).cast("date")
    days = deduped_rows if days is None else days
    prior = days.where(F.col("extraction_date") < d0).agg(F.max("extraction_date")).first()[0]
    later = deduped_rows.where(F.col("extraction_date") >= d0)
    dates = H.snapshot_dates(days.where(F.col("extraction_date") >= d0))
    seed = None if prior is None else previous_live_rows(spark, history_path, prior)
    runs = H.fold_history(later, seed=seed, seed_date=prior, dates=dates, whole_lists=False)
    write_history(runs, history_path)


def latest_landed_day(snapshots: DataFrame) -> _dt.date | None:
    """The date whose winning capture took longest from its start to its last landed row."""
    landed = S.winning_rows(snapshots).groupBy("file_name", "captured_at").agg(F.max("landed_at").alias("landed_at"))
    delay = F.col("landed_at") - F.col("captured_at")
    slowest = landed.select(date_from_file_name(F.col("file_name")).alias("day"), delay.alias("delay")).where("day IS NOT NULL")
    first = slowest.orderBy(F.desc("delay"), "day").first()
    return first and first.day


def history_changes(rows: DataFrame, day: _dt.date, rules: TitleRules = DEFAULT_RULES) -> DataFrame:
    """The history rows that the snapshot of ``day`` ``added``, ``removed`` or ``changed``.

    ``rows`` holds the deduplicated staging rows of every date.  The histories
    with and without ``day`` are compared by where each list starts and how many
    records it has: both take them from the same days but for ``day``, so lists
    that agree in these are equal.  Only the rows that differ get their lists,
    each a stretch of its title's records.
    """
    others = rows.where(F.col("extraction_date") != F.lit(day))
    key, values = ["run_date", "title", "extraction_date"], ["publish_date", "duration_in_seconds", "run_start", "stats_days"]
    old, new = (
        H.history_outline(part, H.snapshot_dates(part))
        .where(F.col("run_date") >= F.lit(day))
        .select(F.struct(*key, *values).alias(name))
        for part, name in ((others, "old"), (rows, "new"))
    )
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in key]
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    found = old.join(new, same, "full_outer").select(change.alias("change"), F.coalesce("new", "old").alias("row"))
    return H.with_lists(found.where("change IS NOT NULL").select("change", "row.*"), rows, rules).select("change", *HISTORY_COLUMNS)


def history_change_feed(spark: SparkSession, tables_dir: str, day: _dt.date | None = None) -> DataFrame:
    """The history rows that the late snapshot of ``day`` added, removed or changed.

    ``day`` defaults to the one that took longest to land.
    """
    day = day or latest_landed_day(video_snapshots(spark, tables_dir))
    if day is None:
        return spark.createDataFrame([], StructType([StructField("change", StringType()), *HISTORY.fields]))
    path = f"{new_work_dir(spark, 'late-day')}/rows"
    overwrite_partitions(deduped(spark, tables_dir).where("extraction_date IS NOT NULL"), path, ["extraction_date"])
    return history_changes(spark.read.schema(STAGING).parquet(path), day)


def view_growth_forecast(spark: SparkSession, tables_dir: str, horizons: int = 3) -> DataFrame:
    """Forecast each live title's views at the next snapshot dates.

    Fits a least-squares line of views against the day number over the
    title's whole current run (closed-form sums, so it is a plain
    aggregation), and projects it to the next ``horizons`` dates,
    spaced by the run's average gap.  Forecasts never fall below the latest
    count, since view counts only grow.
    """
    d = deduped(spark, tables_dir)
    dates = _dates(spark, tables_dir)
    rows = H.run_positions(d, dates).where(F.col("title").isNotNull())
    x = F.datediff("extraction_date", F.lit("1970-01-01").cast("date")).cast("double")
    y = F.col("view_count").cast("double")
    # A run's rows share the date number before its first row.
    fit = rows.groupBy("title", (F.col("seq") - F.col("stats_days")).alias("run")).agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
        F.max("extraction_date").alias("last_date"),
        F.min("extraction_date").alias("first_date"),
        F.max_by("view_count", "seq").alias("last_views"),
        (F.max("seq") == F.max("n")).alias("is_live"),
    ).where("is_live")
    n = F.col("points").cast("double")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / n
    gap = F.when(
        F.col("points") > 1,
        F.datediff("last_date", "first_date") / (F.col("points") - 1),
    ).otherwise(F.lit(1.0))
    fitted = fit.select("title", "last_date", "last_views", "points", slope.alias("slope"), intercept.alias("intercept"), gap.alias("gap"))
    out = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon"))
    target = F.date_add("last_date", F.round(F.col("horizon") * F.col("gap")).cast("int"))
    tx = F.datediff(target, F.lit("1970-01-01").cast("date")).cast("double")
    pred = F.greatest(F.col("intercept") + F.col("slope") * tx, F.col("last_views").cast("double"))
    return out.select(
        "title",
        F.col("horizon").cast("int").alias("horizon"),
        target.alias("forecast_date"),
        F.round(pred).cast("bigint").alias("predicted_views"),
        F.col("slope").alias("views_per_day"),
        F.col("points").cast("int").alias("fitted_points"),
    )


# --------------------------------------------------------------------------
# Landed files and archives
# --------------------------------------------------------------------------


def archive_snapshots(rows: DataFrame, archive_path: str) -> None:
    """Write one CSV per ``archive_date``, replacing an earlier copy of that date."""
    write_csv_per_partition(with_snapshot_header(rows, ["archive_date"]), archive_path, "archive_date")


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    schema = StructType(SNAPSHOT_CSV.fields + [StructField("archive_date", DateType())])
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(archive_path)


def snapshot_raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy each date's winning raw capture to a dated archive and read it back."""
    snaps = video_snapshots(spark, tables_dir)
    rows = S.winning_rows(snaps).select(
        date_from_file_name(F.col("file_name")).alias("archive_date"),
        *[f.name for f in SNAPSHOT_CSV.fields],
    )
    path = new_work_dir(spark, "snapshot-archive")
    archive_snapshots(rows, path)
    return read_archive(spark, path).select("archive_date", *[f.name for f in SNAPSHOT_CSV.fields])


def land_snapshot_files(snapshot_rows: DataFrame, landing_path: str) -> None:
    """Write snapshot rows as one CSV per ``file_name`` directory (the landing layout)."""
    write_csv_per_partition(with_snapshot_header(snapshot_rows, ["file_name"]), landing_path, "file_name")


def scan_snapshot_directory(spark: SparkSession, landing_path: str) -> DataFrame:
    """Every landed snapshot file at once, with the date from its file name."""
    rows = read_snapshot_directory(spark, landing_path)
    return rows.select(
        "file_name",
        date_from_file_name(F.col("file_name")).alias("extraction_date"),
        "title",
        "view_count",
    )



# --------------------------------------------------------------------------
# Reads of stored tables
# --------------------------------------------------------------------------


def read_staging_date(spark: SparkSession, staging_path: str, day: _dt.date) -> DataFrame:
    """One extraction date of a stored staging table; the date filter prunes to its partition."""
    stored = spark.read.schema(STAGING).parquet(staging_path)
    return stored.where(F.col("extraction_date") == F.lit(day).cast("date")).select(*STAGING_COLUMNS)


def scan_table_for_date(spark: SparkSession, tables_dir: str, day: _dt.date | None = None) -> DataFrame:
    """Load one date (the latest when none is given) into staging and read it back by partition."""
    if day is None:
        day = _dates(spark, tables_dir).agg(F.max("extraction_date")).first()[0]
    if day is None:
        return spark.createDataFrame([], STAGING)
    snaps = video_snapshots(spark, tables_dir)
    of_day = snaps.where(date_from_file_name(F.col("file_name")) == F.lit(day))
    path = new_work_dir(spark, "staging-date")
    overwrite_partitions(S.staging_rows(of_day), path, ["extraction_date"])
    return read_staging_date(spark, path, day)


def previous_snapshot_asof(spark: SparkSession, tables_dir: str, rules: TitleRules = DEFAULT_RULES) -> DataFrame:
    """For every run after the first, the previous run's live rows it merges with.

    The previous run is the latest earlier snapshot date, skipping calendar
    gaps; its rows are the live ones (non-NULL extraction date).
    """
    live = H.run_positions(deduped(spark, tables_dir), _dates(spark, tables_dir))
    return live.where(F.col("next_date").isNotNull()).select(
        F.col("next_date").alias("run_date"),
        F.col("extraction_date").alias("prior_date"),
        "title",
        classification_columns(F.col("title"), rules)["guest_name"].alias("guest_name"),
        "publish_date",
        "duration_in_seconds",
        F.col("stats_days").cast("int").alias("stats_days"),
        F.col("view_count").alias("last_views"),
    )


def order_by_publish_date(spark: SparkSession, tables_dir: str, day: _dt.date | None = None) -> DataFrame:
    """A run's rows in the order of that day's publish text; vanished titles come last.

    The rows are those listed on ``day`` (the latest snapshot date when none is
    given) and those whose run ended on the date before.  The sort is a
    distributed range sort, so ordering a large run does not pull it into one
    task.  Ties are broken by title.
    """
    dates = _dates(spark, tables_dir)
    rows = deduped(spark, tables_dir)
    if day is not None:
        dates = H.snapshot_dates(dates.where(F.col("extraction_date") <= F.lit(day)).select("extraction_date"))
    placed = H.run_positions(rows, dates)
    listed = F.col("seq") == F.col("n")
    run = placed.where(listed | ((F.col("seq") == F.col("n") - 1) & F.col("run_end"))).select(
        F.when(listed, F.col("extraction_date")).otherwise(F.col("next_date")).alias("run_date"),
        "title",
        F.when(listed, F.col("publish_text")).alias("today_publish_text"),
        "publish_date",
        F.when(listed, F.col("extraction_date")).alias("extraction_date"),
        # A vanished title's history ends with one more, empty record.
        F.when(listed, F.col("stats_days")).otherwise(F.col("stats_days") + 1).cast("int").alias("stats_days"),
    )
    # Live rows without publish text still come before the vanished ones.
    return run.orderBy(
        F.col("today_publish_text").asc_nulls_last(), F.col("extraction_date").isNull(), F.col("title").asc_nulls_last()
    )
