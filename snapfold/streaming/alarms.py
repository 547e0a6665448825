"""Alarms for instruments that fall silent during the trading session.

An instrument is heard whenever a page of it gives a usable quote.  The stream
keeps, per instrument, since when it has been silent, and sets a timer for the
moment at which that has lasted too long.  Stream time follows the polls of all
instruments, so a timer also fires for one that is no longer polled at all.

An alarm is one row when it is raised and another when the instrument is heard
again that day; :func:`read_alarms` joins the two.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from snapfold.operators import ticks as T
from snapfold.streaming.ticks import read_page_stream

ALARMS = "symbol string, silent_since timestamp_ntz, raised_at timestamp_ntz, heard_at timestamp_ntz"
#: How far stream time stays behind the latest poll, so that polls of the same moment are never late.
DELAY = "1 second"
_TIMES = ("silent_since", "raised_at", "heard_at")
_EPOCH = _dt.datetime(1970, 1, 1)


def _millis(at: _dt.datetime) -> int:
    """Milliseconds up to ``at``, rounded up, so that a timer never fires early."""
    return -((_EPOCH - at) // _dt.timedelta(milliseconds=1))


@dataclass(frozen=True)
class SilenceRules:
    """How long an instrument may be silent, and when it is watched."""

    longest: _dt.timedelta
    holidays: frozenset[_dt.date]
    session: T.Session = T.DEFAULT_SESSION

    def opening(self, day: _dt.date) -> _dt.datetime:
        return _dt.datetime.combine(day, _dt.time(*self.session.open))

    def closing(self, day: _dt.date) -> _dt.datetime:
        return _dt.datetime.combine(day, _dt.time(*self.session.close))

    def next_opening(self, after: _dt.date) -> _dt.datetime:
        day = after + _dt.timedelta(days=1)
        while day.weekday() >= 5 or day in self.holidays:
            day += _dt.timedelta(days=1)
        return self.opening(day)

    def due(self, since: _dt.datetime) -> _dt.datetime | None:
        """When a silence becomes an alarm; None if the session ends first."""
        at = since + self.longest
        return at if at < self.closing(since.date()) else None


@dataclass
class Watch:
    """One instrument: since when it is silent, and whether that has been raised."""

    rules: SilenceRules
    since: _dt.datetime
    raised: bool = False

    def pass_time(self, now: _dt.datetime) -> Iterator[tuple]:
        """Raise every alarm due before ``now``, moving on to later days as they open."""
        while True:
            due = self.rules.due(self.since)
            if not self.raised and due is not None:
                if due >= now:
                    return
                self.raised = True
                yield self.since, due, None
            opening = self.rules.next_opening(self.since.date())
            if opening >= now:
                return
            self.since, self.raised = opening, False

    def hear(self, at: _dt.datetime) -> Iterator[tuple]:
        yield from self.pass_time(at)
        if self.raised and at.date() == self.since.date():
            yield self.since, self.rules.due(self.since), at
        self.since, self.raised = at, False

    def timer(self) -> _dt.datetime:
        """When this instrument is to be looked at again."""
        due = None if self.raised else self.rules.due(self.since)
        return due or self.rules.next_opening(self.since.date()) + self.rules.longest


def _watch(rules: SilenceRules):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        watch = None
        if state.exists:
            micros, raised = state.get
            watch = Watch(rules, _EPOCH + _dt.timedelta(microseconds=micros), raised)
        if state.hasTimedOut:
            rows += watch.pass_time(_EPOCH + _dt.timedelta(milliseconds=state.getCurrentWatermarkMs()))
        heard = sorted({at for batch in batches for at in batch["heard_at"]})
        for at in map(pd.Timestamp.to_pydatetime, heard):
            if watch is None:
                watch = Watch(rules, at)
            elif at > watch.since:
                rows += watch.hear(at)
        state.update(((watch.since - _EPOCH) // _dt.timedelta(microseconds=1), watch.raised))
        # stream time may have passed the timer already; the next moment will do then
        state.setTimeoutTimestamp(max(_millis(watch.timer()), state.getCurrentWatermarkMs() + 1))
        if rows:
            times = {c: pd.Series([r[i] for r in rows], dtype="datetime64[us]") for i, c in enumerate(_TIMES)}
            yield pd.DataFrame({"symbol": [key[0]] * len(rows), **times})

    return update


def silences(pages: DataFrame, holidays: DataFrame, minutes: int = 5, session: T.Session = T.DEFAULT_SESSION) -> DataFrame:
    """Alarm rows of a stream of quote pages that come in the order they were fetched."""
    days = frozenset(r[0] for r in T.holiday_dates(holidays).collect())
    rules = SilenceRules(_dt.timedelta(minutes=minutes), days, session)
    timed = pages.withColumn("stream_time", F.col("fetched_at").cast("timestamp")).withWatermark("stream_time", DELAY)
    # The stream's clock runs on all pages: filters are not pushed below a generator,
    # so none is left out before its time is seen.
    timed = timed.select("stream_time", F.inline(F.array(F.struct(*pages.columns))))
    heard = T.quote_pages_to_ticks(timed, holidays, session, keep=("fetched_at", "stream_time"))
    return (
        heard.where("symbol IS NOT NULL")
        .select("symbol", F.col("fetched_at").alias("heard_at"), "stream_time")
        .groupBy("symbol")
        .applyInPandasWithState(
            _watch(rules), ALARMS, "since_micros bigint, raised boolean", "append", GroupStateTimeout.EventTimeTimeout
        )
    )


def start_silence_alarms(
    spark: SparkSession,
    landing_path: str,
    holidays: DataFrame,
    table_path: str,
    checkpoint_path: str,
    minutes: int = 5,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append an alarm for every silence of more than ``minutes`` while it lasts.

    Pages must land in the order they were fetched, in batches of any size, and
    the session's time zone must be UTC.
    """
    pages = read_page_stream(spark, landing_path, max_files_per_trigger)
    writer = silences(pages, holidays, minutes).writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.outputMode("append").start(table_path)


def read_alarms(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per alarm, with the time at which the instrument was heard again that day, if it was."""
    rows = spark.read.schema(ALARMS).parquet(table_path)
    return rows.groupBy("symbol", "silent_since", "raised_at").agg(F.max("heard_at").alias("heard_at"))
