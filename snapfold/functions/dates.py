"""Date rules: file-name dates, local business dates, weekly expiries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def date_from_file_name(file_name: Column) -> Column:
    """Date written in a file name after its last ``_`` and before the next ``.``.

    ``vid_data_2025-02-06.csv`` gives 2025-02-06; NULL when that text is not a
    valid ``yyyy-MM-dd`` date.
    """
    text = F.substring_index(F.substring_index(file_name, "_", -1), ".", 1)
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def snapshot_file_key(business_date: Column, prefix: str = "vid_data_", suffix: str = ".csv") -> Column:
    """Dated snapshot file name, such as ``vid_data_2025-02-06.csv``."""
    return F.concat(F.lit(prefix), F.date_format(business_date, "yyyy-MM-dd"), F.lit(suffix))


def in_capture_window(ts: Column, hour: int = 23, first_minute: int = 0, last_minute: int = 5) -> Column:
    """True when a capture started within ``hour:first_minute`` to ``hour:last_minute:59.999999``."""
    return (F.hour(ts) == hour) & F.minute(ts).between(first_minute, last_minute)


def is_weekday(ts_or_date: Column) -> Column:
    """Monday to Friday."""
    return F.weekday(ts_or_date) < 5


def at_time(day: Column, hour: int, minute: int, second: int = 0) -> Column:
    """A zoneless timestamp at a wall-clock time on ``day``."""
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(minute), F.lit(second)
    )


def within_time_of_day(ts: Column, start: tuple, end: tuple) -> Column:
    """``start <= time(ts) <= end`` at microsecond precision; bounds are (h, m, s)."""
    return (ts >= at_time(ts, *start)) & (ts <= at_time(ts, *end))


def first_weekday_on_or_after(day: Column, weekday: str = "THU") -> Column:
    """The first ``weekday`` on or after ``day`` (the day itself when it matches)."""
    return F.next_day(F.date_sub(day, 1), weekday)


def expiry_label(day: Column) -> Column:
    """``06-Feb-2025`` style label with an English month abbreviation."""
    return F.date_format(day, "dd-MMM-yyyy")
