"""Cut passages that an earlier document has already.

A window is a number of consecutive words of one document.  Every word inside a
window that also starts in a document with a smaller id is cut.  Three passes
find these windows without moving the texts:

1. A count-min sketch counts windows.  Each window is counted under its anchor,
   the run of words inside it with the lowest hash: neighbouring windows share
   theirs, so about one in eighteen words is counted, and equal windows have
   equal anchors, so no count comes out too low.  Tasks count their own
   documents, and the counts are added up.
2. Windows whose anchor may have been counted twice are grouped exactly, by 95
   bits of hash.  What a batch of documents can settle by itself is settled
   there, so a passage that a third of all documents share reaches its group
   once per batch.  All windows in a group but those of the smallest id go.
3. The places found are joined to the documents, whose words are cut.

The sketch has a fixed largest size.  Beyond it more windows are grouped than
need be, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold.llm.text import with_text_results
from snapfold.llm.word_hashes import BASES, WordValues, lowest_of_next, mixed, stretch_hashes

WINDOW_WORDS = 50
#: Words of an anchor as a share of its window.
ANCHOR_SHARE = 3
#: Rows of the sketch: a window counts as repeated if all of them say so.
SKETCH_ROWS = 2
#: Bytes of text for each cell in a row of the sketch: some three cells for every anchor.
BYTES_PER_CELL = 32
#: Cells in a row of the sketch at most; tasks get one bit for each.
MAX_CELLS = 1 << 30
#: Words whose hashes are worked out together.
GROUP_WORDS = 1 << 19

CUT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("kept", T.StringType()),
    ]
)


def _groups(texts: list[bytes | None]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of ``texts`` in groups of bounded size, with the number of the first text."""
    first, group, used = 0, [], 0
    for i, text in enumerate(texts):
        group.append((text or b"").split())
        used += len(group[-1])
        if used >= GROUP_WORDS or i == len(texts) - 1:
            yield first, group
            first, group, used = i + 1, [], 0


class _Windows:
    """The windows of a group of texts: text, place and anchor of each."""

    def __init__(self, group: list[list[bytes]], window: int, known: WordValues):
        sizes = np.array([len(words) for words in group])
        self.window = window
        self.values = np.concatenate([known.of(words) for words in group])
        ends = np.repeat(np.cumsum(sizes), sizes)
        self.at = np.flatnonzero(ends - np.arange(len(ends)) >= window)
        self.text = np.repeat(np.arange(len(group)), sizes)[self.at]
        self.place = self.at - (np.cumsum(sizes) - sizes)[self.text]
        size = max(window // ANCHOR_SHARE, 1)
        runs = mixed(stretch_hashes(self.values, size))
        self.anchor = lowest_of_next(runs, window - size + 1)[self.at] if len(self.at) else np.zeros(0, np.uint64)

    def anchors(self) -> np.ndarray:
        """The anchors, once for each stretch of neighbouring windows that share one."""
        new = np.ones(len(self.at), bool)
        new[1:] = (self.anchor[1:] != self.anchor[:-1]) | (self.text[1:] != self.text[:-1])
        return self.anchor[new]


def _cells(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each anchor in every row of the sketch; rows lie one after another."""
    low = np.uint64(cells - 1)
    return [(mixed(anchors, row + 1) & low).astype(np.int64) + row * cells for row in range(SKETCH_ROWS)]


def repeated_cells(texts: DataFrame, window: int, cells: int) -> np.ndarray:
    """One bit for every cell of the sketch that counted two windows or more.

    ``texts`` has one binary column.  The cells are counted as rows, with
    partial sums in each task; only bits reach the driver, 4 KiB a row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordValues()
        for batch in batches:
            for _, group in _groups(batch.column(0).to_pylist()):
                found = _cells(_Windows(group, window, known).anchors(), cells)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["cell"])

    # bitmap functions number their positions from one
    twice = texts.mapInArrow(count, "cell bigint").groupBy((F.col("cell") + 1).alias("cell")).count().where("count > 1")
    pages = twice.groupBy(F.bitmap_bucket_number("cell").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    )
    page_bytes = 4096
    bits = np.zeros(max(SKETCH_ROWS * cells // 8, page_bytes), np.uint8)
    for row in pages.toLocalIterator():
        at = (row.page - 1) * page_bytes
        bits[at : at + page_bytes] = np.frombuffer(bytes(row.bits), np.uint8)
    return bits


def _ranks(ids: list) -> np.ndarray:
    """The order of ids, equal ones alike and missing ones last."""
    order = {x: i for i, x in enumerate(sorted({x for x in ids if x is not None}))}
    return np.array([len(order) if x is None else order[x] for x in ids], np.int64)


def _runs(text: np.ndarray, place: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """Join neighbouring windows, in order of text and place, to (text, start, end)."""
    if not len(text):
        return
    breaks = np.flatnonzero((text[1:] != text[:-1]) | (place[1:] > place[:-1] + window))
    firsts, lasts = np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [len(text) - 1]))
    yield from zip(text[firsts].tolist(), place[firsts].tolist(), (place[lasts] + window).tolist(), strict=True)


def _found_windows(docs: DataFrame, window: int, cells: int, bits) -> DataFrame:
    """The windows that may be repeated, and the stretches that a group of texts has shown to be.

    ``tail`` packs what is left of a window: 31 further bits of its hash, then its
    first word.  For a stretch it is negative and packs the first word and the end.
    """
    of = docs.schema["id"].dataType
    schema = T.StructType(
        [
            T.StructField("hash", T.LongType()),
            T.StructField("tail", T.LongType()),
            T.StructField("id", of),
            T.StructField("print", T.LongType()),
        ]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = WordValues(), bits.value
        for batch in batches:
            ids, prints = batch.column(0), batch.column(1)
            ranks = _ranks(ids.to_pylist())
            for first, group in _groups(batch.column(2).to_pylist()):
                w = _Windows(group, window, known)
                maybe = np.ones(len(w.at), bool)
                for cell in _cells(w.anchor, cells):
                    maybe &= (seen[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 > 0
                text, place = w.text[maybe] + first, w.place[maybe]
                h1 = stretch_hashes(w.values, window, BASES[0])[w.at[maybe]].view(np.int64)
                h2 = (mixed(stretch_hashes(mixed(w.values, 9), window, BASES[1])[w.at[maybe]]) >> np.uint64(33)).astype(np.int64)
                # of equal windows in this group, those of the smallest id stand for all
                order = np.lexsort((ranks[text], h2, h1))
                new = np.ones(len(order), bool)
                new[1:] = (h1[order][1:] != h1[order][:-1]) | (h2[order][1:] != h2[order][:-1])
                smallest = np.empty(len(order), np.int64)
                smallest[order] = ranks[text[order[np.flatnonzero(new)]]][np.cumsum(new) - 1]
                gone = ranks[text] > smallest
                stretches = np.array(list(_runs(text[gone], place[gone], window)), np.int64).reshape(-1, 3)
                rows = np.concatenate((text[~gone], stretches[:, 0]))
                # a stretch has no hash to meet others by: its text and place spread it
                own = prints.to_numpy()[stretches[:, 0]] + stretches[:, 1]
                packed = -(stretches[:, 1] << 31 | stretches[:, 2]) - 1
                columns = [
                    pa.array(np.concatenate((h1[~gone], own))),
                    pa.array(np.concatenate((h2[~gone] << 32 | place[~gone], packed))),
                    ids.take(pa.array(rows)),
                    prints.take(pa.array(rows)),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(find, schema)


def _cut(texts: list[bytes | None], spans: list[list[dict] | None]) -> pa.Array:
    """What is left of each text without the words in its spans."""
    n_words, n_removed, kept = [], [], []
    for text, cut in zip(texts, spans, strict=True):
        words = (text or b"").split()
        n_words.append(len(words))
        if cut:
            flags = np.zeros(len(words) + 1, np.int64)
            np.add.at(flags, [s["start"] for s in cut], 1)
            np.add.at(flags, [s["end"] for s in cut], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(flags)[:-1] == 0).tolist()]
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], CUT.names)


def cut_repeated_passages(
    spark: SparkSession,
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    name: str = "passages",
    carry: list[str] | None = None,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Cut the words of every text in ``docs`` that an earlier document's passages cover.

    Adds struct column ``name``: n_words; n_removed, the words inside a window
    that also starts in a row with a smaller doc_id; and kept, the other words
    joined by one space.  Windows are judged on the texts as given, not on what
    is left of them.  Rows without a doc_id come after all others, and rows with
    the same doc_id never cut each other, so repeated rows get the same result.
    A null text has no words; a text shorter than a window keeps all of them.
    ``carry`` names the columns to keep, by default all; a column called
    ``name`` is replaced, and any other passes through, whatever it is called.
    """
    keep = [c for c in (docs.columns if carry is None else carry) if c != name]
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row") if keep else F.lit(None).alias("row")
    texts = docs.select(row, F.col("doc_id").alias("id"), F.xxhash64("text").alias("print"), "text")
    plain = texts.select("id", "print", F.col("text").cast("binary").alias("text"))

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = min(max(1 << int(size // BYTES_PER_CELL).bit_length(), 1 << 15), max_cells)
    bits = spark.sparkContext.broadcast(repeated_cells(plain.select("text"), window, cells))

    # dealt out by the first part of the hash alone, a row needs no other column for its group
    found = _found_windows(plain, window, cells, bits).repartition("hash")
    by_window = Window.partitionBy("hash", F.shiftright("tail", 32)).orderBy(F.col("id").asc_nulls_last())
    low = lambda c, bits: c.bitwiseAND(F.lit((1 << bits) - 1)).cast("int")
    stretch, first = -(F.col("tail") + 1), low(F.col("tail"), 32)
    span = F.when(
        F.col("tail") < 0, F.struct(F.shiftright(stretch, 31).cast("int").alias("start"), low(stretch, 31).alias("end"))
    ).otherwise(F.struct(first.alias("start"), (first + window).alias("end")))
    repeated = found.withColumn("nth", F.rank().over(by_window)).where("nth > 1 OR tail < 0")
    spans = repeated.groupBy("id", "print").agg(F.collect_list(span).alias("spans"))
    spans = spans.withColumnsRenamed({"id": "of_id", "print": "of_print"})
    joined = texts.join(spans, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("print") == F.col("of_print")), "left")
    cut = with_text_results(joined, "cut", CUT, _cut, carry=["row"], also="spans")
    return cut.select(*[F.col(f"row.`{c}`") for c in keep], F.col("cut").alias(name))
