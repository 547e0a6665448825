"""Sink round trips and idempotent reloads in fresh folders."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from snapfold.plans import ticks, video
from snapfold.schemas import TICKS, SNAPSHOT_CSV, STAGING
from snapfold.sinks.files import CSV_READ_OPTIONS, overwrite_partitions, write_csv_per_partition
from snapfold.sources.files import read_snapshot_csv

# Made-up snapshot rows with awkward text for the test.
AWKWARD = [
    ("Title, with comma", "2025-01-01T00:00:00Z", 1.5, "['a', \"it's\"]", "22", 1, 0),
    ('Quote "inside" here', "2025-01-01T00:00:00Z", 2.0, "[]", "22", 2, 1),
    ("Line\nbreak", None, None, None, None, None, None),
    ("  edge spaces  ", "2025-01-01T00:00:00Z", 3.0, "[]", "10", 3, 3),
    ("ünï cödé 😀", "2025-01-01T00:00:00Z", 4.0, "[]", "10", 4, 4),
    ("", "2025-01-01T00:00:00Z", 5.0, "[]", "10", 5, 5),
    (None, "2025-01-01T00:00:00Z", 6.0, "[]", "10", 6, 6),
    ("Title, with comma", "2025-01-01T00:00:00Z", 1.5, "['a', \"it's\"]", "22", 1, 0),
]


def test_snapshot_csv_round_trip(spark, tmp_path):
    rows = spark.createDataFrame(AWKWARD, SNAPSHOT_CSV).withColumn("file_name", F.lit("vid_data_2025-01-01.csv"))
    path = str(tmp_path / "landing")
    video.land_snapshot_files(rows, path)
    back = read_snapshot_csv(spark, f"{path}/file_name=vid_data_2025-01-01.csv")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(AWKWARD, key=repr)
    files = glob.glob(f"{path}/file_name=*/*.csv")
    assert len(files) == 1


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    days = F.when(F.col("id") < 10, "2025-01-01").otherwise("2025-01-02").cast("date").alias("day")
    rows = spark.range(0, 40000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), days)
    limit = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "200000")
    try:
        write_csv_per_partition(rows, str(tmp_path / "days"), "day")
    finally:
        spark.conf.set(limit, before)
    assert len(glob.glob(f"{tmp_path}/days/day=2025-01-01/*.csv")) == 1
    assert len(glob.glob(f"{tmp_path}/days/day=2025-01-02/*.csv")) > 1
    back = spark.read.options(**CSV_READ_OPTIONS).schema("text string, day date").csv(str(tmp_path / "days"))
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()


def test_snapshot_directory_scan(spark, tmp_path):
    rows = spark.createDataFrame(AWKWARD, SNAPSHOT_CSV)
    both = rows.withColumn("file_name", F.lit("vid_data_2025-01-01.csv")).unionByName(
        rows.withColumn("file_name", F.lit("vid_data_2025-01-02.csv"))
    )
    path = str(tmp_path / "landing")
    video.land_snapshot_files(both, path)
    got = video.scan_snapshot_directory(spark, path)
    counts = {r["extraction_date"]: r["count"] for r in got.groupBy("extraction_date").count().collect()}
    assert counts == {dt.date(2025, 1, 1): len(AWKWARD), dt.date(2025, 1, 2): len(AWKWARD)}


def test_reloading_a_date_replaces_only_it(spark, tmp_path):
    path = str(tmp_path / "staging")
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    first = spark.createDataFrame([("a", "x", 1.0, 1, 1, d1), ("b", "x", 1.0, 1, 1, d2)], STAGING)
    overwrite_partitions(first, path, ["extraction_date"])
    reload = spark.createDataFrame([("c", "x", 1.0, 1, 1, d1)], STAGING)
    overwrite_partitions(reload, path, ["extraction_date"])
    overwrite_partitions(reload, path, ["extraction_date"])
    got = sorted((r["title"], r["extraction_date"]) for r in spark.read.schema(STAGING).parquet(path).collect())
    assert got == [("b", d2), ("c", d1)]


def test_empty_load_is_rejected_before_writing(spark, tmp_path):
    expected = spark.createDataFrame([(dt.date(2025, 1, 3),)], "extraction_date date")
    loaded = spark.createDataFrame([], STAGING)
    with pytest.raises(video.EmptySnapshotError):
        video.require_loaded_dates(expected, loaded)


def test_history_rerun_replaces_its_run(spark, small_dir):
    once = video.cumulative_backfill(spark, small_dir)
    again = video.write_insights_partition(spark, small_dir)
    key = ["run_date", "title", "extraction_date"]
    assert again.groupBy(*key).count().where("count > 1").count() == 0
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_late_rows_recompute_matches_backfill(spark, small_dir):
    late = video.late_snapshot_recompute(spark, small_dir)
    full = video.cumulative_backfill(spark, small_dir)
    assert late.exceptAll(full).count() == 0 and full.exceptAll(late).count() == 0


def test_tick_csv_files_have_one_header(spark, small_dir):
    out = ticks.append_tick_csv(spark, small_dir)
    assert out.where(F.col("datetime") == "datetime").count() == 0
    assert out.count() == ticks.quote_pages_to_ticks(spark, small_dir).count()


def test_archive_rewrite_is_idempotent(spark, small_dir):
    twice = ticks.rewrite_tick_archive(spark, small_dir, runs=2)
    once = ticks.rewrite_tick_archive(spark, small_dir, runs=1)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_work_folders_live_in_the_shared_folder(spark):
    from snapfold.session import new_work_dir, shared_dir

    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))
    assert not os.path.exists(a.replace("file:", ""))


def test_tick_files_read_skips_missing(spark, tmp_path):
    from snapfold.sources.files import read_tick_csv

    for name, lines in (("a.csv", ["2025-01-02 09:15:00,1.5"]), ("b.csv", ["2025-01-02 09:16:00,2.5", "2025-01-02 09:17:00,3"])):
        (tmp_path / name).write_text("datetime,value\n" + "\n".join(lines) + "\n")
    got = read_tick_csv(spark, [str(tmp_path / n) for n in ("a.csv", "b.csv", "missing.csv")])
    assert sorted(r["value"] for r in got.collect()) == ["1.5", "2.5", "3"]
    none = read_tick_csv(spark, [str(tmp_path / "missing.csv")])
    assert none.count() == 0


def test_listing_from_landing_folders(spark, tmp_path):
    from snapfold.operators import options as O
    from snapfold.plans import options as plans_options

    root = tmp_path / "option_chain"
    for underlying, label, name in (("U", "06-Feb-2025", "a.csv"), ("U", "06-Feb-2025", "b.csv.crdownload"),
                                    ("U", "13-Feb-2025", "x.CSV")):
        folder = root / underlying / label
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("strike,bid\n1,2\n")
    (root / "U" / "13-Feb-2025" / "empty.csv").touch()
    listing = plans_options.listing_from_files(spark, str(root))
    names = sorted(r["file_name"] for r in listing.collect())
    assert names == ["a.csv", "b.csv.crdownload", "empty.csv", "x.CSV"]
    assert {r["underlying"] for r in listing.collect()} == {"U"}
    counts = {(r["expiry_label"], r["csv_files"]) for r in O.csv_counts(listing).collect()}
    assert counts == {("06-Feb-2025", 1), ("13-Feb-2025", 1)}


def test_ticks_are_appended_to_a_warehouse_table(spark, tmp_path):
    from snapfold.sinks.databases import WarehouseTarget, append_warehouse

    at = dt.datetime(2025, 1, 2, 9, 15)
    target = WarehouseTarget("parquet", {"path": str(tmp_path / "ticks")}, value_column="level")
    for page, value in ((1, 1.5), (2, 2.5)):
        append_warehouse(spark.createDataFrame([(page, "A", at, value)], TICKS), target)
    rows = spark.read.parquet(str(tmp_path / "ticks")).orderBy("page_id").collect()
    assert [r.asDict() for r in rows] == [{"page_id": p, "symbol": "A", "datetime": at, "level": v} for p, v in ((1, 1.5), (2, 2.5))]


def test_backfill_reports_the_rows_of_each_file(spark, small_dir):
    loaded = ticks.tick_backfill(spark, small_dir)
    folder = os.path.dirname(os.path.dirname(loaded.inputFiles()[0]))
    reported = {r["file_name"]: r["rows"] for r in spark.read.parquet(f"{folder}/rows_loaded").collect()}
    wanted = {r["file_name"]: r["rows"] for r in ticks.load_row_counts(spark, small_dir).where("kind = 'tick' AND rows > 0").collect()}
    assert reported == wanted
