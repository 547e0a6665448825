"""Silence alarms: what one instrument's watch raises as time passes."""

from __future__ import annotations

import datetime as dt

from snapfold.streaming.alarms import SilenceRules, Watch

FRIDAY, MONDAY, TUESDAY = dt.date(2025, 1, 3), dt.date(2025, 1, 6), dt.date(2025, 1, 7)
RULES = SilenceRules(dt.timedelta(minutes=5), frozenset({MONDAY}))


def at(day, hour, minute, second=0):
    return dt.datetime(day.year, day.month, day.day, hour, minute, second)


def test_exactly_the_longest_silence_is_no_alarm():
    watch = Watch(RULES, at(FRIDAY, 10, 0))
    assert list(watch.hear(at(FRIDAY, 10, 5))) == []
    since, due, heard = at(FRIDAY, 10, 5), at(FRIDAY, 10, 10), at(FRIDAY, 10, 10, 1)
    assert list(watch.hear(heard)) == [(since, due, None), (since, due, heard)]


def test_an_alarm_is_raised_once_while_the_silence_lasts():
    watch = Watch(RULES, at(FRIDAY, 10, 0))
    assert list(watch.pass_time(at(FRIDAY, 10, 5))) == [] and watch.timer() == at(FRIDAY, 10, 5)
    assert list(watch.pass_time(at(FRIDAY, 10, 6))) == [(at(FRIDAY, 10, 0), at(FRIDAY, 10, 5), None)]
    assert list(watch.pass_time(at(FRIDAY, 12, 0))) == []


def test_silences_end_with_the_session_and_skip_closed_days():
    watch = Watch(RULES, at(FRIDAY, 15, 25))
    opening = at(TUESDAY, 9, 15)
    assert watch.timer() == at(TUESDAY, 9, 20)
    heard = at(TUESDAY, 9, 30)
    assert list(watch.hear(heard)) == [(opening, at(TUESDAY, 9, 20), None), (opening, at(TUESDAY, 9, 20), heard)]
