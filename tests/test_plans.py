"""Plan checks: no Python in the hot path, pruning reaches the scans, skew guards exist."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from snapfold.plans import options, ticks, video
from snapfold.schemas import STAGING
from snapfold.sinks.files import overwrite_partitions


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "fn",
    [
        video.dedup_snapshot_titles,
        video.history_rows,
        video.cumulative_latest_only,
        video.channel_daily_totals,
        ticks.quote_pages_to_ticks,
        ticks.quote_reject_report,
        ticks.tick_daily_summary,
        options.option_chain_landing_audit,
    ],
)
def test_no_python_udfs(spark, small_dir, fn):
    text = plan_text(fn(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_dedup_limits_groups_before_the_shuffle(spark, small_dir):
    text = plan_text(video.dedup_snapshot_titles(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_titles_limit_before_the_shuffle(spark, small_dir):
    text = plan_text(video.top_titles_per_day(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_snapshot_scan_prunes_columns(spark, small_dir):
    text = plan_text(video.channel_daily_totals(spark, small_dir))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("tags" not in s and "category" not in s and "landed_at" not in s for s in schemas)


def test_status_gate_reaches_the_scan(spark, small_dir):
    text = plan_text(ticks.quote_pages_to_ticks(spark, small_dir))
    assert "EqualTo(status_code,200)" in text


def test_one_date_read_prunes_partitions(spark, tmp_path):
    path = str(tmp_path / "staging")
    rows = [("a", "x", 1.0, 1, 1, dt.date(2025, 1, d)) for d in (1, 2, 3)]
    overwrite_partitions(spark.createDataFrame(rows, STAGING), path, ["extraction_date"])
    df = video.read_staging_date(spark, path, dt.date(2025, 1, 2))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(extraction_date" in text
    assert [r["title"] for r in df.collect()] == ["a"]


def test_winning_captures_are_broadcast_not_windowed(spark, small_dir):
    text = plan_text(video.staging(spark, small_dir))
    assert "BroadcastHashJoin LeftSemi" in text
    assert "Window" not in text
