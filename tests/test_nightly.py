"""The nightly load into standing tables, and the checks around it."""

from __future__ import annotations

import datetime as dt

import pytest
from snapfold.operators import ticks as T
from snapfold.operators import video_ids as V
from snapfold.plans import nightly
from snapfold.plans.landings import reconcile
from snapfold.plans.video import EmptySnapshotError
from snapfold.schemas import LANDING_MANIFEST, STAGING, TICK_LINES, VIDEO_ID_SNAPSHOTS, VIDEO_SNAPSHOTS
from snapfold.session import new_work_dir

DAYS = [dt.date(2025, 1, d) for d in (1, 2, 4)]


def capture(day: dt.date, hour: int = 23) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, 1)


def landed(day, title, views, hour=23, publish="2024-12-30T00:00:00Z"):
    at = capture(day, hour)
    return (f"vid_data_{day}.csv", at, at, title, publish, 61.5, "[]", "1", views, 1)


@pytest.fixture(scope="module")
def snapshots(spark):
    first, second, third = DAYS
    return spark.createDataFrame(
        [
            landed(first, "stays", 1), landed(first, "leaves", 2), landed(first, None, 3),
            landed(second, "stays", 4), landed(second, "stays", 4), landed(second, "comes", 5),
            landed(third, "stays", 6), landed(third, "leaves", 7), landed(third, None, 8),
            landed(dt.date(2025, 1, 5), "too early in the day", 9, hour=12),
        ],
        VIDEO_SNAPSHOTS,
    )


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_day_without_accepted_rows_replaces_nothing(spark, snapshots):
    base = new_work_dir(spark, "nightly-test")
    nightly.load_day(spark, snapshots, f"{base}/s", f"{base}/h", DAYS[0])
    stored = nightly.stored_dates(spark, f"{base}/s", f"{base}/h").collect()
    for day, rows in ((dt.date(2025, 1, 5), snapshots), (DAYS[0], snapshots.limit(0))):
        with pytest.raises(EmptySnapshotError):
            nightly.load_day(spark, rows, f"{base}/s", f"{base}/h", day)
    assert nightly.stored_dates(spark, f"{base}/s", f"{base}/h").collect() == stored


class Stopped(Exception):
    pass


def stop_at(monkeypatch, name, after):
    """Make the first call of ``nightly.<name>`` stop, before it, half way, or after it."""
    real, calls = getattr(nightly, name), []

    def stopping(rows, *args, **kwargs):
        if calls:
            return real(rows, *args, **kwargs)
        calls.append(after)
        if after != "nothing":
            # half a write: some rows of the day have replaced the others
            real(rows if after == "all" else rows.limit(1), *args, **kwargs)
        raise Stopped

    monkeypatch.setattr(nightly, name, stopping)


def test_reconciliation_statuses(spark, snapshots):
    name = "vid_data_{}.csv".format
    manifest = [
        (1, name(DAYS[0]), capture(DAYS[0]), 1), (2, name(DAYS[0]), capture(DAYS[0]), 2),
        (3, name(DAYS[1]), capture(DAYS[1]), None), (4, "vid_data_2025-01-07.csv", capture(DAYS[0]), 0),
        (5, "vid_data_2025-01-08.csv", capture(DAYS[0]), 4), (6, "ticks_A_2025-01-01.csv", None, 2),
    ]
    lines = [("ticks_A_2025-01-01.csv", i, "2025-01-01 09:15:00", v, "local") for i, v in ((2, "1.5"), (3, "NaN"))]
    out = reconcile(
        spark.createDataFrame(manifest, LANDING_MANIFEST), snapshots, spark.createDataFrame(lines, TICK_LINES)
    )
    assert {(r.file_name, r.expected_rows, r.landed_rows, r.loaded_rows, r.status) for r in out.collect()} == {
        (name(DAYS[0]), 3, 3, 3, "complete"), (name(DAYS[1]), None, 3, 3, "mismatch"),
        (name(DAYS[2]), None, 3, 3, "unlisted"), (name("2025-01-05"), None, 1, 0, "unlisted"),
        (name("2025-01-07"), 0, 0, 0, "empty"), (name("2025-01-08"), 4, 0, 0, "missing"),
        ("ticks_A_2025-01-01.csv", 2, 2, 1, "complete"),
    }


def test_a_renamed_video_keeps_its_history_and_gains_a_version(spark):
    def row(day, title, views, duration=60.0):
        return (f"vid_data_{day}.csv", capture(day), 7, title, "2024-12-30", duration, "1", views, 0)

    rows = [row(DAYS[0], "old", 1), row(DAYS[1], "new", 2), row(DAYS[1], "new", 3), row(DAYS[2], "old", 4), row(DAYS[2], None, 1)]
    table = spark.createDataFrame(rows, VIDEO_ID_SNAPSHOTS)
    video = V.histories(table).first()
    assert (video.title, video.titles, video.live, [s.view_count for s in video.video_stats]) == ("old", 2, True, [1, 3, 4])
    periods = V.versions(table).orderBy("valid_from").collect()
    assert [(v.valid_from, v.valid_to, v.title) for v in periods] == [
        (DAYS[0], DAYS[1], "old"), (DAYS[1], DAYS[2], "new"), (DAYS[2], None, "old")
    ]


def test_gaps_and_volatility_of_a_day(spark):
    day = dt.date(2025, 1, 6)
    at = lambda h, m, s=0: dt.datetime(2025, 1, 6, h, m, s)
    ticks = spark.createDataFrame(
        [(1, "A", at(9, 15), 100.0), (2, "A", at(9, 21), 110.0), (3, "A", at(9, 24), 121.0), (4, "A", at(15, 30), 121.0)],
        "page_id long, symbol string, datetime timestamp_ntz, value double",
    )
    days = spark.createDataFrame([("A", day), ("B", day)], "symbol string, trade_date date")
    gaps = {(g.symbol, g.gap_start, g.gap_end, g.minutes) for g in T.gap_runs(ticks, days, 4).collect()}
    assert gaps == {("A", at(9, 16), at(9, 20), 5), ("A", at(9, 25), at(15, 29), 365), ("B", at(9, 15), at(15, 30), 376)}
    assert sum(g.minutes for g in T.gap_runs(ticks, days, 0).where("symbol = 'A'").collect()) == T.session_gaps(ticks).first().missing
    row = T.realised_volatility(ticks).first()
    assert row.marks == 76 and abs(row.volatility - 0.19062035960864984) < 1e-12  # ln(121 / 100)
