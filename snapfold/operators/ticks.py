"""Quote pages to ticks, tick-file cleaning and tick reports.

Every gate is a per-row ``Column`` predicate, so the same chain serves batch
jobs and streams.  The cheap calendar gates run first; the regular
expressions only see pages that passed them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions import quotes as Q
from snapfold.functions.dates import is_weekday, within_time_of_day
from snapfold.functions.numbers import finite_number, parse_grouped_number
from snapfold.operators.joins import broadcast_if_bounded

TICK_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Reasons a page is rejected, in the order the gates are checked.
REJECT_REASONS = (
    "weekend",
    "holiday",
    "session",
    "status",
    "missing_element",
    "bad_price",
    "bad_time",
    "stale",
)


@dataclass(frozen=True)
class Session:
    """Trading session bounds, inclusive, as (hour, minute, second)."""

    open: tuple = (9, 15, 0)
    close: tuple = (15, 30, 0)

    @property
    def minutes(self) -> int:
        return (self.close[0] * 60 + self.close[1]) - (self.open[0] * 60 + self.open[1]) + 1


DEFAULT_SESSION = Session()


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct non-NULL holiday dates (a date listed twice counts once)."""
    return holidays.where(F.col("holiday_date").isNotNull()).select("holiday_date").distinct()


def with_trade_date(pages: DataFrame, ts: str = "fetched_at") -> DataFrame:
    return pages.withColumn("trade_date", F.to_date(F.col(ts)))


def exclude_holidays(pages: DataFrame, holidays: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Drop rows whose ``date_col`` is a holiday (anti-join with a checked broadcast)."""
    days = broadcast_if_bounded(holiday_dates(holidays))
    return pages.join(days, F.col(date_col) == F.col("holiday_date"), "left_anti")


def in_session(ts: Column, session: Session = DEFAULT_SESSION) -> Column:
    return within_time_of_day(ts, session.open, session.close)


def weekday_hours(ts: Column, first_hour: int, last_hour: int) -> Column:
    """Monday to Friday with the hour in ``first_hour..last_hour``."""
    return is_weekday(ts) & F.hour(ts).between(first_hour, last_hour)


def parsed_fields(pages: DataFrame) -> DataFrame:
    """Add ``price_text, time_text, value, quote_time`` to quote pages.

    The two page scans run inside a generator, which filters are never pushed
    below: a later ``where`` on the parsed columns then reuses one scan per
    page instead of re-running the regular expressions inside the filter.
    """
    scanned = pages.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    Q.element_match(F.col("html"), Q.PRICE_CLASS).alias("_price_match"),
                    Q.element_match(F.col("html"), Q.TIME_CLASS).alias("_time_match"),
                )
            )
        ),
    )
    return (
        scanned.withColumn("price_text", Q.text_of_match(F.col("_price_match")))
        .withColumn("time_text", Q.text_of_match(F.col("_time_match")))
        .drop("_price_match", "_time_match")
        .withColumn("value", parse_grouped_number(F.col("price_text")))
        .withColumn("quote_time", Q.quote_time(F.col("time_text"), F.col("fetched_at")))
    )


def not_stale(quote_ts: Column, fetched_at: Column) -> Column:
    """A quote dated on or after its fetch date (later dates pass)."""
    return F.to_date(quote_ts) >= F.to_date(fetched_at)


def quote_pages_to_ticks(
    pages: DataFrame, holidays: DataFrame, session: Session = DEFAULT_SESSION, keep: tuple = ()
) -> DataFrame:
    """Clean ticks ``page_id, symbol, datetime, value`` from polled pages.

    ``keep`` names further page columns to carry along.

    A page is kept when fetched Monday-Friday, not on a holiday, within the
    session, with status 200, both quote elements present, a finite price
    and a parseable quote time not dated before the fetch date.  Zero prices
    stay.
    """
    gated = with_trade_date(
        pages.where(is_weekday(F.col("fetched_at")) & in_session(F.col("fetched_at"), session))
    )
    gated = exclude_holidays(gated, holidays).where(F.col("status_code") == 200)
    parsed = parsed_fields(gated)
    return parsed.where(
        F.col("value").isNotNull()
        & F.col("quote_time").isNotNull()
        & not_stale(F.col("quote_time"), F.col("fetched_at"))
    ).select(
        "page_id",
        Q.symbol_from_url(F.col("url")).alias("symbol"),
        Q.truncate_to("second", F.col("quote_time")).alias("datetime"),
        "value",
        *keep,
    )


def gate_reasons(pages: DataFrame, holidays: DataFrame, session: Session = DEFAULT_SESSION) -> DataFrame:
    """Each page with ``trade_date`` and the first gate it fails (``'kept'`` if none)."""
    days = broadcast_if_bounded(holiday_dates(holidays).withColumn("is_holiday", F.lit(True)))
    flagged = with_trade_date(pages).join(days, F.col("trade_date") == F.col("holiday_date"), "left")
    fa = F.col("fetched_at")
    # Only pages that pass the gates before parsing are parsed.
    usable = is_weekday(fa) & F.col("is_holiday").isNull() & in_session(fa, session) & (F.col("status_code") == 200)
    parsed = parsed_fields(flagged.withColumn("html", F.when(usable, F.col("html"))))
    reason = (
        F.when(~is_weekday(fa), "weekend")
        .when(F.col("is_holiday").isNotNull(), "holiday")
        .when(~in_session(fa, session), "session")
        .when(F.col("status_code") != 200, "status")
        .when(F.col("price_text").isNull() | F.col("time_text").isNull(), "missing_element")
        .when(F.col("value").isNull(), "bad_price")
        .when(F.col("quote_time").isNull(), "bad_time")
        .when(~not_stale(F.col("quote_time"), fa), "stale")
        .otherwise("kept")
    )
    return parsed.select("page_id", "trade_date", reason.alias("reason"))


def reject_report(pages: DataFrame, holidays: DataFrame, session: Session = DEFAULT_SESSION) -> DataFrame:
    """Pages per ``(trade_date, reason)``."""
    return (
        gate_reasons(pages, holidays, session)
        .groupBy("trade_date", "reason")
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def present_ticks(ticks: DataFrame, strict: bool = False) -> DataFrame:
    """Ticks fit for a live database: time present and value non-zero.

    In strict mode a batch holding any unfit tick raises instead.
    """
    fit = F.col("datetime").isNotNull() & F.col("value").isNotNull() & (F.col("value") != 0)
    if strict:
        bad = ticks.where(~F.coalesce(fit, F.lit(False))).limit(1).count()
        if bad:
            raise ValueError("batch holds ticks with a missing time or a zero or missing value")
        return ticks
    return ticks.where(fit)


def clean_tick_lines(lines: DataFrame) -> DataFrame:
    """Landed tick lines with parsed ``datetime`` and ``value``; unusable lines dropped.

    A time must be exactly ``yyyy-MM-dd HH:mm:ss`` and valid; a value must be
    non-empty text holding a finite number.  Zeros and repeated lines stay.
    """
    dt_text = F.col("datetime")
    parsed_dt = F.when(
        dt_text.rlike(TICK_TIME_TEXT),
        F.try_to_timestamp(dt_text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"),
    )
    return (
        lines.withColumn("datetime", parsed_dt)
        .withColumn("value", finite_number(F.col("value")))
        .dropna(subset=["datetime", "value"])
    )


def daily_summary(ticks: DataFrame) -> DataFrame:
    """Per ``(symbol, trade_date)``: count, open, close, low, high.

    Open and close come from ``min_by`` / ``max_by`` on ``(datetime,
    page_id)``, a map-side partial aggregate, so a busy symbol cannot skew it.
    """
    order = F.struct("datetime", "page_id")
    return (
        ticks.withColumn("trade_date", F.to_date("datetime"))
        .groupBy("symbol", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.min_by("value", order).alias("open"),
            F.max_by("value", order).alias("close"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )


def session_gaps(ticks: DataFrame, session: Session = DEFAULT_SESSION) -> DataFrame:
    """Per ``(symbol, trade_date)`` with ticks: covered and missing session minutes."""
    minute = Q.truncate_to("minute", F.col("datetime"))
    with_min = ticks.select(
        "symbol", F.to_date("datetime").alias("trade_date"), minute.alias("minute")
    )
    in_sess = in_session(F.col("minute"), session)
    covered = F.count_distinct(F.when(in_sess, F.col("minute")))
    return (
        with_min.groupBy("symbol", "trade_date")
        .agg(covered.cast("int").alias("covered"))
        .withColumn("missing", (F.lit(session.minutes) - F.col("covered")).cast("int"))
    )


def polled_trading_days(pages: DataFrame, holidays: DataFrame) -> DataFrame:
    """``symbol, trade_date``: the trading days from each instrument's first poll to its last."""
    spans = pages.groupBy(Q.symbol_from_url(F.col("url")).alias("symbol")).agg(
        F.min(F.to_date("fetched_at")).alias("first_day"), F.max(F.to_date("fetched_at")).alias("last_day")
    )
    days = spans.select("symbol", F.explode(F.sequence("first_day", "last_day")).alias("trade_date"))
    return exclude_holidays(days.where(is_weekday(F.col("trade_date"))), holidays)


def gap_runs(ticks: DataFrame, days: DataFrame, longer_than: int = 5, session: Session = DEFAULT_SESSION) -> DataFrame:
    """Runs of more than ``longer_than`` consecutive session minutes without a tick.

    ``days`` holds the ``symbol, trade_date`` pairs to look at.  Each gets a
    covered minute just before the session and one just after it, so every gap
    lies between two neighbouring covered minutes and a day without ticks is one
    gap.  Repeated minutes are removed before the window, which leaves at most
    one row per session minute in it.
    """
    opening = session.open[0] * 60 + session.open[1]
    minute = F.hour("datetime") * 60 + F.minute("datetime") - opening
    covered = (
        ticks.select("symbol", F.to_date("datetime").alias("trade_date"), minute.alias("minute"))
        .where(F.col("minute").between(0, session.minutes - 1))
        .distinct()
    )
    edges = days.select("symbol", "trade_date", F.explode(F.array(F.lit(-1), F.lit(session.minutes))).alias("minute"))
    of_day = Window.partitionBy("symbol", "trade_date").orderBy("minute")
    neighbours = edges.unionByName(covered).select(
        "symbol",
        "trade_date",
        "minute",
        F.lag("minute").over(of_day).alias("before"),
        F.first("minute").over(of_day).alias("first_minute"),
    )
    missing = F.col("minute") - F.col("before") - 1
    # Ticks on a day that is not looked at have no edge before them.
    gaps = neighbours.where((F.col("first_minute") == -1) & (missing > longer_than))

    def clock(minute: Column) -> Column:
        total = minute + opening
        day = F.col("trade_date")
        return F.make_timestamp_ntz(
            F.year(day), F.month(day), F.dayofmonth(day), F.floor(total / 60).cast("int"), total % 60, F.lit(0)
        )

    return gaps.select(
        "symbol",
        "trade_date",
        clock(F.col("before") + 1).alias("gap_start"),
        clock(F.col("minute") - 1).alias("gap_end"),
        missing.cast("int").alias("minutes"),
    )


def realised_volatility(ticks: DataFrame, step: int = 5, session: Session = DEFAULT_SESSION) -> DataFrame:
    """Volatility per instrument and day from prices at marks ``step`` minutes apart.

    The price at a mark is that of the latest tick of the day up to it.  Each
    tick is counted to the first mark it can price, and the latest one per mark
    is kept by a partial aggregate.  A mark without a tick of its own repeats the
    price before it and adds nothing to the sum, so such marks are only counted.
    Days with fewer than two priced marks give no row.
    """
    last_mark = (session.minutes - 1) // step
    open_second = session.open[0] * 3600 + session.open[1] * 60 + session.open[2]
    second = F.hour("datetime") * 3600 + F.minute("datetime") * 60 + F.second("datetime")
    mark = F.greatest(F.ceil((second - open_second) / (step * 60)), F.lit(0)).cast("int")
    priced = (
        ticks.where(F.col("value") > 0)
        .select("symbol", F.to_date("datetime").alias("trade_date"), mark.alias("mark"), "datetime", "page_id", "value")
        .where(F.col("mark") <= last_mark)
        .groupBy("symbol", "trade_date", "mark")
        .agg(F.max_by("value", F.struct("datetime", "page_id")).alias("price"))
    )
    before = F.lag("price").over(Window.partitionBy("symbol", "trade_date").orderBy("mark"))
    steps = priced.withColumn("change", F.log(F.col("price") / before))
    return (
        steps.groupBy("symbol", "trade_date")
        .agg(
            (last_mark + 1 - F.min("mark")).cast("int").alias("marks"),
            F.sqrt(F.coalesce(F.sum(F.col("change") * F.col("change")), F.lit(0.0))).alias("volatility"),
        )
        .where("marks >= 2")
    )


def value_quantiles(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of tick values per symbol (mergeable sketches)."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return ticks.groupBy("symbol").agg(q.alias("q")).select(
        "symbol",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def value_outliers(
    ticks: DataFrame, lookback: int = 30, min_history: int = 5, limit: float = 6.0, rel_limit: float = 0.05
) -> DataFrame:
    """Flag ticks far from the instrument's recent behaviour.

    The baseline is the median of the previous ``lookback`` positive ticks of
    the same symbol and trade date, and the spread their median absolute
    deviation, scaled to a standard deviation; neither is moved by a few wrong
    prices.  The first ticks of a day are held against the median of the
    instrument's previous day, or of the day itself where there is none.  A
    tick is an outlier when it departs by more than ``limit`` spreads *and* by
    more than ``rel_limit`` of the baseline, or when it is zero or negative.
    """
    dated = ticks.withColumn("trade_date", F.to_date("datetime"))
    positive = F.when(F.col("value") > 0, F.col("value"))
    days = dated.groupBy("symbol", "trade_date").agg(F.percentile_approx(positive, 0.5).alias("own"))
    before = F.lag("own").over(Window.partitionBy("symbol").orderBy("trade_date"))
    days = days.select("symbol", "trade_date", F.coalesce(before, "own").alias("opening"))

    w = Window.partitionBy("symbol", "trade_date").orderBy("datetime", "page_id").rowsBetween(-lookback, -1)
    median = lambda values: F.get(F.array_sort(values), F.floor(F.size(values) / 2).cast("int"))
    recent = dated.withColumn("recent", F.collect_list(positive).over(w)).withColumn("middle", median(F.col("recent")))
    enough = F.size("recent") >= min_history
    away = F.transform("recent", lambda v: F.abs(v - F.col("middle")))
    base = recent.join(days, ["symbol", "trade_date"]).select(
        "page_id",
        "symbol",
        "datetime",
        "value",
        F.when(enough, F.col("middle")).otherwise(F.col("opening")).alias("baseline"),
        F.when(enough, 1.4826 * median(away)).alias("spread"),
    )
    dev = F.abs(F.col("value") - F.col("baseline"))
    far = (dev > limit * F.coalesce("spread", F.lit(0.0))) & (dev > rel_limit * F.col("baseline"))
    return base.select(
        "*",
        F.when(F.col("spread") > 0, dev / F.col("spread")).alias("z_score"),
        F.coalesce((F.col("value") <= 0) | far, F.lit(False)).alias("is_outlier"),
    )


def consolidated(lines: DataFrame, ticks: DataFrame) -> DataFrame:
    """One row per instrument, time and value of landed tick lines and of ticks from pages.

    ``copies`` counts its lines and ticks, ``in_archive``, ``in_local`` and
    ``in_pages`` tell where it occurs, and ``conflict`` whether the same time has
    another value.  Values of 0 are left out, and so are lines whose file name
    has no instrument between two underscores.
    """
    symbol = F.regexp_extract("file_name", "(?s)^[^_]*_(.*)_[^_]*$", 1)
    from_files = clean_tick_lines(lines).where(F.length(F.regexp_replace("file_name", "[^_]", "")) >= 2)
    rows = from_files.select(symbol.alias("symbol"), "datetime", "value", F.col("store").alias("place")).unionByName(
        ticks.select("symbol", "datetime", "value", F.lit("pages").alias("place"))
    )
    found = lambda place: F.coalesce(F.max(F.col("place") == place), F.lit(False)).alias(f"in_{place}")
    merged = rows.where("value <> 0").groupBy("symbol", "datetime", "value").agg(
        F.count(F.lit(1)).alias("copies"), found("archive"), found("local"), found("pages")
    )
    values = F.count(F.lit(1)).over(Window.partitionBy("symbol", "datetime"))
    return merged.withColumn("conflict", values > 1)


def moves_to_expiry(ticks: DataFrame, expiries: DataFrame) -> DataFrame:
    """How far prices moved from each trading day to its next expiries, and usually move.

    ``ticks`` have ``fetched_at``; ``expiries`` gives ``trade_date, n, expiry_date``.
    ``move`` is the logarithm of the closing price at expiry over that of the day;
    ``usual_move`` the root mean square of the moves over as many days that had
    ended before.
    """
    day = F.to_date("datetime")
    closes = (
        ticks.where((F.col("value") > 0) & (day == F.to_date("fetched_at")))
        .groupBy("symbol", day.alias("trade_date"))
        .agg(F.max_by("value", F.struct("datetime", "page_id")).alias("close"))
    )
    following = F.lead("trade_date").over(Window.partitionBy("symbol").orderBy("trade_date"))
    # a close holds until the day before the next one
    held = closes.withColumn("until", F.coalesce(F.date_sub(following, 1), F.col("trade_date")))
    at_expiry = held.select(
        F.col("symbol").alias("of"), F.explode(F.sequence("trade_date", "until")).alias("on"), F.col("close").alias("last_close")
    )
    rows = closes.join(expiries, "trade_date")
    same = F.col("symbol").eqNullSafe(F.col("of")) & (F.col("expiry_date") == F.col("on"))
    rows = rows.join(at_expiry, same, "left").select(
        "symbol", "trade_date", "n", "expiry_date", F.date_diff("expiry_date", "trade_date").alias("days"), "close",
        F.log(F.col("last_close") / F.col("close")).alias("move"),
    )
    # Trade dates with equal days to expiry are whole weeks apart, so the n-th
    # expiry of one lies before another that is at least n weeks later.
    order = Window.partitionBy("symbol", "n", "days").orderBy(F.unix_date("trade_date"))
    longest = 3

    def earlier(value: Column) -> Column:
        by_n = [F.when(F.col("n") == n, value.over(order.rangeBetween(Window.unboundedPreceding, -7 * n))) for n in range(1, longest + 1)]
        return F.coalesce(*by_n)

    past = F.coalesce(earlier(F.count(F.lit(1))), F.lit(0))
    return rows.select("*", past.alias("past"), F.sqrt(earlier(F.avg(F.col("move") * F.col("move")))).alias("usual_move"))
