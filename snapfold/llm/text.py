"""Text handling shared by the corpus operators.

Columns of native functions first, then the bridge that hands batches of whole
texts to Python code as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bytes that separate words when only white space does.
SPACES = b" \t\n\x0b\x0c\r"

#: Lower-cases A-Z and leaves every other byte of a UTF-8 text.
LOWER_BYTES = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())

#: The same, and turns every ASCII byte that is no letter or digit into a space.
LOWER_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII stay as they are."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words_of(text: Column) -> Column:
    """Words of ASCII letters and digits and of all that is not ASCII, A-Z lower-cased."""
    pieces = F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1)
    return F.filter(pieces, lambda w: w != "")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Elements that are summed, or cut from a text, together; keeps long arrays linear.
_BLOCK = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` has it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values`` (integers from 0), all earlier ones joined, starting from 0.

    Joined block by block, so that the time grows with the length of the array.
    """
    joined = lambda part: F.aggregate(part, F.lit(0), join)
    blocks = lambda v: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(v) - 1, F.lit(0)) / _BLOCK).cast("int")),
        lambda b: joined(F.slice(v, b * _BLOCK + 1, F.lit(_BLOCK))),
    )
    before = lambda sums: F.transform(sums, lambda _, b: joined(F.slice(sums, F.lit(1), b)))

    def each(v: Column, starts: Column) -> Column:
        block = lambda i: F.floor(i / _BLOCK).cast("int")
        return F.transform(
            v, lambda _, i: join(F.get(starts, block(i)), joined(F.slice(v, block(i) * _BLOCK + 1, i % _BLOCK)))
        )

    return let(values, lambda v: let(let(blocks(v), before), lambda starts: each(v, starts)))


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` with their places.

    An array of (start, end, found, before, after) in code points, ``end``
    exclusive; ``before`` and ``after`` have up to ``context`` characters around
    the match, as far as the matches next to it.  The pattern must not match the empty string.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>")
    # The pieces between matches come in the same order as the matches; the
    # last piece has no match after it.
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(
        F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("found"), F.slice(gaps, 2, F.size(found)).alias("next")
    )

    def span(pair: Column, at: Column) -> Column:
        start = at + F.length(pair["gap"])
        return F.struct(
            start.alias("start"),
            (start + F.length(pair["found"])).alias("end"),
            pair["found"].alias("found"),
            (F.substring(pair["gap"], -context, context) if context else F.lit("")).alias("before"),
            (F.substring(pair["next"], 1, context) if context else F.lit("")).alias("after"),
        )

    lengths = lambda p: F.transform(p, lambda m: F.length(m["gap"]) + F.length(m["found"]))
    placed = let(
        pairs,
        lambda p: let(running(lengths(p), lambda a, b: a + b), lambda at: F.transform(p, lambda m, i: span(m, F.get(at, i)))),
    )
    return F.when(F.size(found) > 0, placed).otherwise(none)


def span_list(kinds: dict[str, Column], by_start: bool) -> Column:
    """``kind:start:end`` of all spans, comma-joined.

    ``kinds`` maps each kind to its array of spans.  The list goes by start and
    then by kind in the order given, or with ``by_start`` false by kind first.
    """
    def tag(rank: int, kind: str) -> Callable[[Column], Column]:
        order = (lambda start: [start, F.lit(rank)]) if by_start else (lambda start: [F.lit(rank), start])
        return lambda s: F.struct(
            *[c.alias(f"order{i}") for i, c in enumerate(order(s["start"]))],
            s["end"].alias("end"), F.lit(kind).alias("kind"), s["start"].alias("start"),
        )

    tagged = [F.transform(spans, tag(rank, kind)) for rank, (kind, spans) in enumerate(kinds.items())]
    ordered = F.array_sort(F.concat(*tagged))
    return F.array_join(
        F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def cut_spans(text: Column, spans: Column, instead: str) -> Column:
    """``text`` with each of ``spans`` replaced by ``instead``.

    Spans are (start, end) in code points; they may overlap and come in any
    order.  Overlapping or touching spans are replaced once.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def pieces(spans: Column, reached: Column) -> Column:
        """The stretches of text between spans, also an empty one before the first."""
        between = F.transform(
            spans, lambda s, i: F.struct(F.get(reached, i).alias("start"), s["start"].alias("end"), (i == 0).alias("first"))
        )
        last = F.greatest(F.array_max(spans["end"]), F.lit(0))
        rest = F.struct(last.alias("start"), F.greatest(F.length(text), last).alias("end"), F.lit(True).alias("first"))
        return F.concat(F.filter(between, lambda p: (p["end"] > p["start"]) | p["first"]), F.array(rest))

    def cut_block(pieces: Column, b: Column) -> Column:
        """A block of pieces, cut from the stretch of text that holds them all."""
        some = F.slice(pieces, b * _BLOCK + 1, F.lit(_BLOCK))
        low, high = F.get(some, F.lit(0))["start"], F.element_at(some, -1)["end"]
        held = F.substring(text, low + 1, high - low)
        return let(
            F.struct(held.alias("text"), low.alias("low")),
            lambda h: F.transform(some, lambda p: F.substring(h["text"], p["start"] - h["low"] + 1, p["end"] - p["start"])),
        )

    kept = let(ordered, lambda o: let(running(o["end"], lambda a, b: F.greatest(a, b)), lambda reached: pieces(o, reached)))
    parts = let(
        kept,
        lambda k: F.flatten(
            F.transform(F.sequence(F.lit(0), F.floor((F.size(k) - 1) / _BLOCK).cast("int")), lambda b: cut_block(k, b))
        ),
    )
    return F.when(F.size(spans) > 0, F.array_join(parts, instead)).otherwise(text)


def with_text_results(
    docs: DataFrame,
    name: str,
    result: T.StructType,
    judge: Callable[..., pa.Array],
    text: str = "text",
    carry: list[str] | None = None,
    also: str | None = None,
) -> DataFrame:
    """Add struct column ``name``, worked out in Python from batches of whole texts.

    ``judge`` gets the texts of a batch as UTF-8 bytes (None for null) and
    returns an Arrow struct array of the same length; with ``also``, it gets
    that column's values as a second list.  The columns in ``carry`` (by default
    all) are passed through; one called ``name`` is replaced.
    """
    kept = [c for c in (docs.columns if carry is None else carry) if c != name]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(name, result)])
    quoted = [F.col(f"`{c}`") for c in kept]
    inputs = [F.col(f"`{text}`").cast("binary").alias("_bytes"), *([F.col(f"`{also}`").alias("_also")] if also else [])]
    source = docs.select(*quoted, *inputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i) for i in range(len(kept))]
            found = judge(*(batch.column(i).to_pylist() for i in range(len(kept), batch.num_columns)))
            yield pa.RecordBatch.from_arrays([*columns, found], [*kept, name])

    return source.mapInArrow(run, schema)
