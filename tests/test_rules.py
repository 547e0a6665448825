"""Hand-made edge cases for the column rules and gates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapfold.functions import quotes as Q
from snapfold.functions.dates import date_from_file_name, first_weekday_on_or_after, in_capture_window
from snapfold.functions.numbers import finite_number, parse_grouped_number
from snapfold.functions.tags import parse_tags_text, render_tags_text
from snapfold.functions.titles import TitleRules, classification_columns
from snapfold.operators import options as O
from snapfold.operators import ticks as T
from snapfold.schemas import MARKET_HOLIDAYS, QUOTE_PAGES, TICK_LINES

TITLE_CASES = [
    ("Late Lantern Show #2001 - Ada Stone", "Ada Stone", True, False, False),
    ("Late Lantern Show #2002 - Jean-Luc Moor", "Jean", True, False, False),
    ("Late Lantern Shows #12 - Bo Lake", "Bo Lake", True, False, False),
    ("late lantern show #5 - Cy Hill", "-", True, False, False),
    ("Late Lantern Show #7", "", True, False, False),
    ("Late Lantern Show - Ringside Companion - May 1", "Ringside Companion", False, True, False),
    ("LLS Fight Night #40 with Di Rowe", "Di Rowe", False, True, False),
    ("LLS Fight Night #41 with Al Goldwith Jr", "Al Gold", False, True, False),
    ("LLS Fight Night #42 With Ed Park", "", False, True, False),
    ("LLS Ringside Companion 9", "-", False, True, False),
    ("Clip - LLS Toons", "-", False, False, True),
    ("Best of #8571", "-", True, False, False),
    (None, "-", False, False, False),
]


def test_title_rules(spark):
    df = spark.createDataFrame([(t[0],) for t in TITLE_CASES], "title string")
    derived = classification_columns(F.col("title"))
    got = {
        r["title"]: (r["guest_name"], r["main_episode"], r["mma_episode"], r["toon_episode"])
        for r in df.select("title", *[v.alias(k) for k, v in derived.items()]).collect()
    }
    for title, guest, main, mma, toon in TITLE_CASES:
        assert got[title] == (guest, main, mma, toon), title


def test_title_rules_are_configurable(spark):
    rules = TitleRules(guest_rules=(("Show", ":"),), main_prefixes_ignore_case=("show",), main_contains=(),
                       mma_prefixes=(), mma_contains=(), toon_contains=())
    df = spark.createDataFrame([("Show: Guest",)], "title string")
    d = classification_columns(F.col("title"), rules)
    row = df.select(d["guest_name"], d["main_episode"], d["mma_episode"]).first()
    assert tuple(row) == ("Guest", True, False)


def test_numbers(spark):
    cases = [("23,361.05", 23361.05), ("0.00", 0.0), ("n/a", None), ("—", None), ("", None),
             (None, None), ("NaN", None), ("Infinity", None), ("1e999", None)]
    df = spark.createDataFrame(cases, "t string, want double")
    for t, want, got in df.select("t", "want", parse_grouped_number(F.col("t"))).collect():
        assert got == want, t
    row = spark.createDataFrame([("12",)], "t string").select(finite_number(F.col("t"))).first()
    assert row[0] == 12.0


def test_quote_time_parsing(spark):
    fetched = dt.datetime(2025, 2, 3, 9, 15)
    cases = [
        ("Feb 3, 9:15:00 AM GMT+5:30 · XIDX · Terms", dt.datetime(2025, 2, 3, 9, 15)),
        ("Feb 3, 10:00:00 AM GMT+5:30 · XIDX · Terms", dt.datetime(2025, 2, 3, 10, 0)),
        ("Feb 3, 3:30:00  PM GMT+5:30 · XIDX · Terms", dt.datetime(2025, 2, 3, 15, 30)),
        ("--:-- · XIDX · Terms", None),
        ("Market data unavailable · XIDX · Terms", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c[0], fetched) for c in cases], "t string, f timestamp_ntz")
    got = [r[0] for r in df.select(Q.quote_time(F.col("t"), F.col("f"))).collect()]
    assert got == [c[1] for c in cases]


def test_element_text(spark):
    # Made-up page markup for the test.
    html = (
        '<main><div class="px-val">x</div><div class="px-val lg">1,2<b>3</b>.5 &amp; co</div>'
        '<div class="px-time">Feb 3, 9:15:00 AM GMT+5:30 · XIDX</div></main>'
    )
    df = spark.createDataFrame([(html,), ("<p>none</p>",), (None,)], "html string")
    rows = df.select(Q.price_text(F.col("html")), Q.time_text(F.col("html"))).collect()
    assert tuple(rows[0]) == ("1,23.5 & co", "Feb 3, 9:15:00 AM GMT+5:30 · XIDX")
    assert tuple(rows[1]) == (None, None)
    assert tuple(rows[2]) == (None, None)


def _page(pid, fetched, html_time, price="23,361.05", status=200):
    # Made-up quote page for the test.
    html = f'<div class="px-val lg">{price}</div><div class="px-time">{html_time} GMT+5:30 · XIDX · Terms</div>'
    return (pid, "https://quotes.example.test/quote/IDXA50:XIDX", fetched, status, html)


def test_quote_gates(spark):
    D = dt.datetime
    pages = [
        _page(1, D(2025, 2, 3, 9, 15), "Feb 3, 9:15:00 AM"),
        _page(2, D(2025, 2, 3, 9, 14, 59), "Feb 3, 9:14:59 AM"),
        _page(3, D(2025, 2, 3, 15, 30), "Feb 3, 3:30:00 PM"),
        _page(4, D(2025, 2, 3, 15, 30, 0, 1), "Feb 3, 3:30:00 PM"),
        _page(5, D(2025, 2, 4, 9, 15), "Feb 3, 3:30:00 PM"),
        _page(6, D(2025, 2, 8, 10, 0), "Feb 8, 10:00:00 AM"),
        _page(7, D(2025, 2, 26, 10, 0), "Feb 26, 10:00:00 AM"),
        _page(8, D(2025, 2, 3, 10, 0), "Feb 3, 10:00:00 AM", status=503),
        _page(9, D(2025, 2, 3, 10, 0), "Feb 3, 10:00:00 AM", price="n/a"),
        _page(10, D(2025, 2, 3, 10, 0), "Feb 3, 10:00:00 AM"),
        _page(11, D(2025, 2, 3, 10, 0), "Feb 3, 10:00:00 AM", price="0.00"),
        _page(12, D(2025, 1, 1, 9, 15), "Dec 31, 3:30:00 PM"),
    ]
    df = spark.createDataFrame(pages, QUOTE_PAGES)
    hol = spark.createDataFrame([(dt.date(2025, 2, 26), "a"), (dt.date(2025, 2, 26), "b")], MARKET_HOLIDAYS)
    ticks = {r["page_id"]: (r["datetime"], r["value"]) for r in T.quote_pages_to_ticks(df, hol).collect()}
    assert sorted(ticks) == [1, 3, 10, 11, 12]
    assert ticks[1] == (D(2025, 2, 3, 9, 15), 23361.05)
    assert ticks[12][0] == D(2025, 12, 31, 15, 30)
    assert ticks[11][1] == 0.0
    reasons = {r["page_id"]: r["reason"] for r in T.gate_reasons(df, hol).collect()}
    assert reasons == {1: "kept", 2: "session", 3: "kept", 4: "session", 5: "stale", 6: "weekend",
                       7: "holiday", 8: "status", 9: "bad_price", 10: "kept", 11: "kept", 12: "kept"}
    live = T.present_ticks(T.quote_pages_to_ticks(df, hol))
    assert sorted(r["page_id"] for r in live.collect()) == [1, 3, 10, 12]
    with pytest.raises(ValueError):
        T.present_ticks(T.quote_pages_to_ticks(df, hol), strict=True)


def test_clean_tick_lines(spark):
    rows = [
        ("f.csv", 2, "2025-01-02 09:15:00", "100.5", "local"),
        ("f.csv", 3, "junk", "100.5", "local"),
        ("f.csv", 4, "2025-01-02 09:16:00", "", "local"),
        ("f.csv", 5, "2025-01-02 09:17:00", "0", "local"),
        ("f.csv", 6, "2025-01-02 09:15:00", "100.5", "local"),
        ("f.csv", 7, "2025-02-30 09:15:00", "1", "local"),
        ("f.csv", 8, "2025-01-02T09:15:00", "1", "local"),
        ("f.csv", 9, "2025-01-02 09:18:00", "NaN", "local"),
        ("f.csv", 10, None, "1", "local"),
        ("f.csv", 11, "datetime", "value", "local"),
    ]
    df = spark.createDataFrame(rows, TICK_LINES)
    kept = sorted(r["line_no"] for r in T.clean_tick_lines(df).collect())
    assert kept == [2, 5, 6]


def test_capture_window(spark):
    times = [dt.datetime(2025, 1, 1, 22, 59, 59), dt.datetime(2025, 1, 1, 23, 0), dt.datetime(2025, 1, 1, 23, 5, 59, 999999),
             dt.datetime(2025, 1, 1, 23, 6)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert [r[0] for r in df.select(in_capture_window(F.col("t"))).collect()] == [False, True, True, False]


def test_file_name_dates(spark):
    names = [("vid_data_2025-02-06.csv", dt.date(2025, 2, 6)), ("vid_data_2025-02-30.csv", None),
             ("nodate.csv", None), ("a_b_2024-12-01.tar.gz", dt.date(2024, 12, 1))]
    df = spark.createDataFrame(names, "n string, want date")
    for n, want, got in df.select("n", "want", date_from_file_name(F.col("n"))).collect():
        assert got == want, n


def test_weekly_expiries(spark):
    runs = spark.createDataFrame([(dt.date(2025, 2, 6),), (dt.date(2025, 12, 19),)], "run_date date")
    got = {}
    for r in O.next_expiries(runs).collect():
        got.setdefault(r["run_date"], []).append(r["expiry_date"])
    assert sorted(got[dt.date(2025, 2, 6)]) == [dt.date(2025, 2, 6), dt.date(2025, 2, 13), dt.date(2025, 2, 20)]
    assert sorted(got[dt.date(2025, 12, 19)]) == [dt.date(2025, 12, 25), dt.date(2026, 1, 1), dt.date(2026, 1, 8)]
    one = spark.createDataFrame([(dt.date(2025, 2, 7),)], "d date").select(first_weekday_on_or_after(F.col("d"))).first()[0]
    assert one == dt.date(2025, 2, 13)


def test_landing_audit_suffix_rules(spark):
    from snapfold.schemas import EXPIRY_FILES

    t = dt.datetime(2025, 2, 6, 10, 0)
    rows = [
        ("/l/U/06-Feb-2025/x.csv", "U", "06-Feb-2025", "x.csv", 10, t),
        ("/l/U/06-Feb-2025/a.csv", "U", "06-Feb-2025", "a.csv", 0, t),
        ("/l/U/13-Feb-2025/x.tmp", "U", "13-Feb-2025", "x.tmp", 10, t),
        ("/l/U/13-Feb-2025/x.CSV", "U", "13-Feb-2025", "x.CSV", 10, t),
        ("/l/U/20-Feb-2025", "U", "20-Feb-2025", None, None, t),
    ]
    audit = {r["expiry_label"]: (r["landed"], r["csv_files"], r["first_file"])
             for r in O.landing_audit(spark.createDataFrame(rows, EXPIRY_FILES)).collect()}
    assert audit == {"06-Feb-2025": (True, 2, "a.csv"), "13-Feb-2025": (False, 0, None), "20-Feb-2025": (False, 0, None)}


def test_tags_round_trip(spark):
    # Made-up tag lists for the test.
    lists = [["a", "it's b", "say \"hi\"", "back\\slash", "a, b"], [], ["ünï", "😀"]]
    df = spark.createDataFrame([(x,) for x in lists], "tags array<string>")
    text = df.select(render_tags_text(F.col("tags")).alias("t"))
    assert [r[0] for r in text.collect()][1] == "[]"
    assert text.first()[0] == repr(lists[0])
    back = [r[0] for r in text.select(parse_tags_text(F.col("t"))).collect()]
    assert back == lists
    bad = spark.createDataFrame([("nope",), (None,)], "t string").select(parse_tags_text(F.col("t")))
    assert [r[0] for r in bad.collect()] == [None, None]


def test_every_character_name_is_resolved_once(spark):
    page = '<div class="px-val lg">1&eacute;&nbsp;&lt;<b>2</b>&amp;lt;&#8239;&#x41;&nosuchname;&Sigma;&</div>'
    text = spark.range(1).select(Q.element_text(F.lit(page), Q.PRICE_CLASS)).first()[0]
    assert text == "1é <2&lt; A&nosuchname;Σ&"
