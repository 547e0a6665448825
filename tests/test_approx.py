"""Sketch-based reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from snapfold.plans import ticks, video
from tests.oracle import duckdb_rows, sql_text


def _rank_ok(values, q, picked):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_view_quantiles_within_rank_error(spark, medium_dir):
    got = {r["extraction_date"]: r for r in video.approx_view_quantiles_per_day(spark, medium_dir).collect()}
    dedup = sql_text("dedup_snapshot_titles")
    rows = duckdb_rows(f"SELECT extraction_date, list(view_count ORDER BY view_count) FROM ({dedup}) "
                       "WHERE view_count IS NOT NULL GROUP BY 1", medium_dir)
    assert rows
    for d, values in rows:
        r = got[d]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, r[col]), (d, col)


def test_tick_quartiles_within_rank_error(spark, medium_dir):
    got = {r["symbol"]: r for r in ticks.approx_tick_value_quantiles(spark, medium_dir).collect()}
    t = sql_text("quote_pages_to_ticks")
    rows = duckdb_rows(f"SELECT symbol, list(value ORDER BY value) FROM ({t}) GROUP BY 1", medium_dir)
    assert rows
    for sym, values in rows:
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(values, q, got[sym][col]), (sym, col)
