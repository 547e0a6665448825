"""Reports without a fixed output, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from snapfold.operators import ticks as T
from snapfold.plans import video
from snapfold.schemas import TICKS


def test_view_forecast_matches_least_squares(spark, small_dir):
    got = video.view_growth_forecast(spark, small_dir).where("horizon = 1").collect()
    assert got
    d = video.deduped(spark, small_dir).where(F.col("title").isNotNull()).toPandas()
    dates = sorted(d["extraction_date"].dropna().unique())
    seq = {x: i + 1 for i, x in enumerate(dates)}
    d["seq"] = d["extraction_date"].map(seq)
    last = len(dates)
    checked = 0
    for row in got[:25]:
        rows = d[d["title"] == row["title"]].sort_values("seq")
        s = rows["seq"].tolist()
        assert s[-1] == last
        start = len(s) - 1
        while start > 0 and s[start - 1] == s[start] - 1:
            start -= 1
        run = rows.iloc[start:]
        x = np.array([(v - dt.date(1970, 1, 1)).days for v in run["extraction_date"]], dtype=float)
        y = run["view_count"].to_numpy(dtype=float)
        slope = np.polyfit(x, y, 1)[0] if len(x) > 1 and len(set(x)) > 1 else 0.0
        assert abs(row["views_per_day"] - slope) <= 1e-6 * max(1.0, abs(slope))
        assert row["predicted_views"] >= int(y[-1])
        checked += 1
    assert checked


def test_wrong_prices_are_flagged_and_nothing_else(spark):
    """Wrong prices close together, and among a day's first ticks, all show.  They are made up for the test."""
    rng = np.random.default_rng(5)
    rows, wrong = [], set()
    for sym, level in (("AAA", 100.0), ("BBB", 2500.0)):
        for day in (3, 4):
            for i in range(120):
                v = level + rng.normal(0, level / 2000)
                if i in (2, 50, 60, 70):
                    v = 0.0 if i == 70 else level * 100
                    wrong.add(len(rows))
                rows.append((len(rows), sym, dt.datetime(2025, 2, day, 9, 15) + dt.timedelta(minutes=i), float(v)))
    found = T.value_outliers(spark.createDataFrame(rows, TICKS)).collect()
    assert len(found) == len(rows)
    assert {r["page_id"] for r in found if r["is_outlier"]} == wrong
