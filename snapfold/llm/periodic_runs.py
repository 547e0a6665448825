"""Find and collapse word sequences that a text repeats over and over.

A run is a stretch of words that repeats with a period at least four times and
that no neighbouring word continues, such as a menu or a loop of generated
text.  Every word of a run occurs in it once a period, so a word that a segment
holds fewer than four times cannot be part of one: it splits the segment.
Splitting changes the counts and goes on until nothing splits.

What survives is scanned lag by lag.  A run with period q covers three periods
from some multiple of q on; these are compared with the same stretch one period
later by hash, so all lags of n words take n log n comparisons.  Hits are then
extended word by word.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from snapfold.llm.text import with_text_results
from snapfold.llm.word_hashes import BASES, WordValues, mixed, powers_of

#: Periods that a run covers at least, and words that it has at least.
MIN_PERIODS = 4
MIN_WORDS = 6
#: Words that are split into segments together.
GROUP_WORDS = 1 << 18

RUN = T.StructType([T.StructField(f, T.LongType()) for f in ("start", "length", "period")])
FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(RUN)),
        T.StructField("collapsed", T.StringType()),
    ]
)


def surviving_segments(words: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int]]:
    """The stretches (start, end) of ``words`` that may hold runs; ``texts`` numbers the text of each word."""
    place, segment = np.arange(len(words)), texts
    _, number = np.unique(words, return_inverse=True)
    while len(place):
        _, key = np.unique(segment * (len(words) + 1) + number[place], return_inverse=True)
        often = np.bincount(key)[key] >= MIN_PERIODS
        changed = np.zeros(int(segment.max()) + 1, bool)
        changed[segment[~often]] = True
        stable = ~changed[segment]
        edges = np.flatnonzero(np.diff(segment[stable])) + 1
        for part in np.split(place[stable], edges):
            if len(part) >= MIN_WORDS:
                yield int(part[0]), int(part[-1]) + 1
        left = often & ~stable
        place, segment = place[left], segment[left]
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1] + 1) | (segment[1:] != segment[:-1])
        segment = np.cumsum(new) - 1
        long = np.bincount(segment)[segment] >= MIN_WORDS if len(place) else new
        place, segment = place[long], segment[long]


def _same_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many of the first elements of ``a`` and ``b`` are equal in turn."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        end = min(at + step, n)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, step * 2
    return n


def _repeating_places(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """(lag, start) of places from which three lags repeat, by lag and then start.

    Starts are multiples of the lag; of neighbouring ones only the first counts.
    """
    n = len(words)
    powers = powers_of(BASES[0], n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mixed(words) * powers[:n], out=sums[1:], dtype=np.uint64)
    first, most = 1, n // MIN_PERIODS
    while first <= most:
        lags = np.arange(first, min(2 * first, most + 1))
        starts = np.arange(n // first)[None, :] * lags[:, None]
        inside = starts + 3 * lags[:, None] <= n
        starts = np.where(inside, starts, 0)
        here = sums[starts + 2 * lags[:, None]] - sums[starts]
        later = sums[starts + 3 * lags[:, None]] - sums[starts + lags[:, None]]
        same = inside & (here * powers[lags][:, None] == later)
        same[:, 1:] &= ~same[:, :-1]
        which, step = np.nonzero(same)
        yield from zip(lags[which].tolist(), (lags[which] * step).tolist(), strict=True)
        first *= 2


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in ``words``, given as 64-bit values."""
    found: dict[int, tuple[list[int], list[int]]] = {}
    runs = []
    for lag, at in _repeating_places(words):
        # a run whose period divides the lag repeats at the lag too
        if any(
            lag % period == 0 and (i := bisect_right(starts, at)) and ends[i - 1] >= at + 3 * lag
            for period, (starts, ends) in found.items()
        ):
            continue
        start = at - _same_length(words[:at][::-1], words[: at + lag][::-1])
        end = at + lag + _same_length(words[at:], words[at + lag :])
        if end - start >= max(MIN_WORDS, MIN_PERIODS * lag):
            starts, ends = found.setdefault(lag, ([], []))
            starts.append(start)
            ends.append(end)
            runs.append((start, end - start, lag))
    return runs


def _runs_of_texts(texts: list[list[bytes]], known: WordValues) -> list[list[tuple[int, int, int]]]:
    sizes = np.array([len(t) for t in texts])
    words = np.concatenate([known.of(t) for t in texts])
    firsts = np.cumsum(sizes) - sizes
    numbers = np.repeat(np.arange(len(texts)), sizes)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end in surviving_segments(words, numbers):
        text = numbers[start]
        offset = start - int(firsts[text])
        found[text] += [(offset + s, length, period) for s, length, period in runs_of(words[start:end])]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats after its first period."""
    if runs:
        flags = np.zeros(len(words) + 1, np.int64)
        np.add.at(flags, [start + period for start, _, period in runs], 1)
        np.add.at(flags, [start + length for start, length, _ in runs], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(flags)[:-1] == 0).tolist()]
    return b" ".join(words)


def _judge():
    known = WordValues()

    def judge(texts: list[bytes | None]) -> pa.Array:
        n_words, runs, collapsed, group, used = [], [], [], [], 0
        for i, text in enumerate(texts):
            group.append((text or b"").split())
            used += len(group[-1])
            if used >= GROUP_WORDS or i == len(texts) - 1:
                found = _runs_of_texts(group, known)
                n_words += map(len, group)
                runs += [[dict(zip(RUN.names, run, strict=True)) for run in of_text] for of_text in found]
                collapsed += [_collapsed(w, r).decode() for w, r in zip(group, found, strict=True)]
                group, used = [], 0
        run = pa.struct([(f, pa.int64()) for f in RUN.names])
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())], FOUND.names
        )

    return judge


def find_periodic_runs(docs: DataFrame, name: str = "periodic", carry: list[str] | None = None) -> DataFrame:
    """Find the runs of repeated words in every text of ``docs``.

    Adds struct column ``name``: n_words; runs, each with its first word
    (numbered from 0), length and smallest period in words, by start and then
    period; and collapsed, the words joined by one space without those that
    stand in a run after its first period.  Runs may overlap by less than their
    periods.  A null or empty text has no words and collapses to the empty
    string.  Rows are judged one by one, so repeated rows get equal results; a
    very long text takes time in proportion to its length, but for a logarithm.
    ``carry`` names the columns to keep, by default all; a column called
    ``name`` is replaced.
    """
    return with_text_results(docs, name, FOUND, _judge(), carry=carry)
