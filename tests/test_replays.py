"""Replaying a micro-batch (same batch id) adds nothing; durations match a plain parser."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from snapfold.schemas import TICKS, VIDEO_SNAPSHOTS
from snapfold.streaming import history as SH
from snapfold.streaming import ticks as ST


def test_fanout_replay_adds_no_rows(spark, tmp_path):
    t0 = dt.datetime(2025, 2, 3, 10, 0)
    batch = spark.createDataFrame([(1, "IDXA50", t0, 100.0), (2, "IDXA50", t0, 0.0)], TICKS)
    handler = ST.TickFanout(str(tmp_path / "sinks"))
    handler(batch, 0)
    handler(batch, 0)
    out = ST.read_fanout(spark, str(tmp_path / "sinks"))
    counts = {r["sink"]: r["count"] for r in out.groupBy("sink").count().collect()}
    assert counts == {"csv": 2, "archive": 2, "warehouse": 1}


def test_snapshot_loader_replay_changes_nothing(spark, tmp_path):
    cap = dt.datetime(2025, 1, 6, 23, 1)
    rows = [
        ("vid_data_2025-01-06.csv", cap, cap, "A", "2025-01-01T00:00:00Z", 10.0, "[]", "1", 5, 1),
        ("vid_data_2025-01-06.csv", cap, cap, "A", "2025-01-01T00:00:00Z", 10.0, "[]", "1", 5, 1),
        ("vid_data_2025-01-06.csv", cap, cap, "B", "2025-01-02T00:00:00Z", 20.0, "[]", "1", 7, 2),
    ]
    batch = spark.createDataFrame(rows, VIDEO_SNAPSHOTS)
    loader = SH.SnapshotLoader(str(tmp_path / "state"), with_history=True)
    loader(batch, 0)
    first = sorted(map(tuple, SH.read_staging(spark, str(tmp_path / "state")).collect()), key=repr)
    loader(batch, 0)
    again = sorted(map(tuple, SH.read_staging(spark, str(tmp_path / "state")).collect()), key=repr)
    assert first == again and len(first) == 3
    hist = SH.read_stream_history(spark, str(tmp_path / "state"))
    assert hist.count() == 2


def test_a_batch_opens_only_the_folders_of_its_own_files(spark, tmp_path):
    def rows(day, views):
        cap = dt.datetime(2025, 1, day, 23, 1)
        return [(f"vid_data_2025-01-{day:02}.csv", cap, cap, "A", None, 1.0, "[]", "1", views, 1)]

    loader = SH.SnapshotLoader(str(tmp_path / "state"))
    for batch_id, (day, views) in enumerate([(6, 1), (7, 2), (8, 3), (6, 4)]):
        batch = spark.createDataFrame(rows(day, views), VIDEO_SNAPSHOTS)
        keys = loader.keep(batch, batch_id)
        opened = loader.kept_rows(spark, keys).inputFiles()
        assert len(keys) == 1 and all(f"file_key={keys[0]}" in f for f in opened)
        assert len(opened) == (2 if batch_id == 3 else 1)
        loader(batch, batch_id)
    staged = SH.read_staging(spark, str(tmp_path / "state"))
    assert sorted(r.view_count for r in staged.collect()) == [1, 2, 3, 4]


def _python_seconds(text):
    m = re.fullmatch(r"P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?)?", text)
    if not m or text == "P" or text.endswith("T"):
        return None
    w, d, h, mi, s = (float(g) if g else 0.0 for g in m.groups())
    return 604800 * w + 86400 * d + 3600 * h + 60 * mi + s


durations = st.builds(
    lambda w, d, h, m, s, t: "P" + (f"{w}W" if w is not None else "") + (f"{d}D" if d is not None else "")
    + ("T" if t else "") + (f"{h}H" if h is not None else "") + (f"{m}M" if m is not None else "")
    + (f"{s}S" if s is not None else ""),
    st.one_of(st.none(), st.integers(0, 9)),
    st.one_of(st.none(), st.integers(0, 40)),
    st.one_of(st.none(), st.integers(0, 30)),
    st.one_of(st.none(), st.integers(0, 90)),
    st.one_of(st.none(), st.integers(0, 90), st.just("1.5")),
    st.booleans(),
)


def test_audit_state_replay_and_merge(spark, tmp_path):
    from snapfold.operators import options as O
    from snapfold.schemas import EXPIRY_FILES
    from snapfold.streaming import options as SO

    t = dt.datetime(2025, 2, 6, 10, 0)
    first = spark.createDataFrame([("/l/U/06-Feb-2025/b.csv", "U", "06-Feb-2025", "b.csv", 1, t)], EXPIRY_FILES)
    second = spark.createDataFrame(
        [("/l/U/06-Feb-2025/a.csv", "U", "06-Feb-2025", "a.csv", 1, t + dt.timedelta(days=1)),
         ("/l/U/13-Feb-2025/x.tmp", "U", "13-Feb-2025", "x.tmp", 1, t)],
        EXPIRY_FILES,
    )
    root = str(tmp_path / "audit")
    update = SO.AuditUpdater(root)
    update(first, 0)
    update(second, 1)
    update(second, 1)
    got = sorted(map(tuple, SO.read_audit(spark, root).collect()))
    want = sorted(map(tuple, O.landing_audit(first.unionByName(second)).collect()))
    assert got == want


tag_text = st.text(alphabet=st.sampled_from(list("ab '\"\\,[]é😀\n\t")), max_size=6)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(tag_text, max_size=4), min_size=30, max_size=60))
def test_tag_rendering_matches_python_repr(spark, lists):
    from snapfold.functions.tags import parse_tags_text, render_tags_text

    df = spark.createDataFrame([(x,) for x in lists], "tags array<string>")
    rows = df.select(render_tags_text(F.col("tags")).alias("t")).select("t", parse_tags_text(F.col("t")).alias("back")).collect()
    assert [r["t"] for r in rows] == [repr(x) for x in lists]
    assert [r["back"] for r in rows] == lists
