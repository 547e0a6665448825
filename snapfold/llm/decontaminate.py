"""Find and remove passages of benchmark items in documents.

Every window of ten consecutive words of an item is searched in every whole
document.  Tasks cut their documents into shards, build an FM-index of each
shard and search all windows of the benchmark in it, so documents are never
shuffled.  Only runs of words that the benchmark itself uses are indexed: a
window cannot reach across any other word.

The benchmark is stored in blocks of bounded size, which Spark copies to the
executors as files.  A task reads them one after the other, so neither it nor
the driver ever holds more than a few.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold.llm.fm_index import FMIndex
from snapfold.llm.text import LOWER_WORD_BYTES, cut_spans, free_name, let, with_text_results, words_of
from snapfold.work import WorkTables

WINDOW_WORDS = 10
#: Words of documents in one index.
SHARD_WORDS = 1_000_000
#: Words of benchmark items in one block, and how many blocks a task keeps for its next shard.
BLOCK_WORDS = 400_000
BLOCKS_KEPT = 4
#: Longer items are stored in parts of this many windows.
PART_WINDOWS = 1_000

#: A word as it stands in a text: ASCII letters and digits, and all that is not ASCII.
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    ]
)
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _store_blocks(items: DataFrame, size: int, block_words: int) -> list[str]:
    """Store the words of all items in blocks and have Spark copy them to the executors.

    Returns the names of the copies.  Parts of one item overlap, so that every
    window stands whole in one of them.
    """
    spark = items.sparkSession
    work = WorkTables(spark, "benchmark")

    def cut(words):
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)), F.lit(PART_WINDOWS))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i + 1, F.lit(PART_WINDOWS + size - 1)), " "))

    parts = items.select(F.col("item_id").cast("string").alias("item_id"), F.explode(let(words_of(F.col("text")), cut)).alias("part"))
    parts = work.store(parts.where("part <> ''").distinct(), "parts")
    words = parts.agg(F.sum(F.size(F.split("part", " ")))).first()[0] or 0
    if not words:
        return []
    blocks = work.store(parts.repartition(math.ceil(words / block_words), F.xxhash64("item_id", "part")), "blocks")
    files = blocks.inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return [file.rsplit("/", 1)[1] for file in files]


@dataclass(frozen=True)
class Windows:
    """The distinct windows of one length, as word numbers, and the items that each is from."""

    phrases: np.ndarray
    items: np.ndarray
    first: np.ndarray  # where the items of each window start, and the end of the last

    @staticmethod
    def of(phrases: np.ndarray, items: np.ndarray) -> Windows:
        distinct, which = np.unique(phrases, axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        return Windows(distinct, items[order], np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1)))

    def items_of(self, window: int) -> np.ndarray:
        return self.items[self.first[window] : self.first[window + 1]]


@dataclass(frozen=True)
class Block:
    """One block of the benchmark; the number of a word is its place in ``words``, from 1."""

    words: pa.Array
    windows: list[Windows]


@lru_cache(maxsize=BLOCKS_KEPT)
def _read_block(name: str, size: int) -> Block:
    table = pq.read_table(SparkFiles.get(name))
    item_ids = np.array(table["item_id"].to_pylist(), object)
    split = pc.split_pattern(table["part"].combine_chunks(), " ")
    lengths = split.value_lengths().to_numpy()
    coded = split.flatten().dictionary_encode()
    ids = coded.indices.to_numpy() + 1
    part, end = np.repeat(np.arange(len(lengths)), lengths), np.repeat(np.cumsum(lengths), lengths)
    place = np.arange(len(ids))
    windows = []
    for length in np.unique(np.minimum(lengths, size)).tolist():
        whole = (place + length <= end) & (lengths[part] == length if length < size else True)
        starts = np.flatnonzero(whole)
        windows.append(Windows.of(ids[starts[:, None] + np.arange(length)], item_ids[part[starts]]))
    return Block(coded.dictionary.cast(pa.binary()), windows)


def _search_shard(shard: pa.Array, doc_start: np.ndarray, block: Block) -> Iterator[tuple[int, np.ndarray, set[str]]]:
    """Search the windows of ``block`` in a shard: the words of its documents, each with an empty one at its end.

    Yields (document, hit, items) of those with an occurrence; ``hit`` marks
    the words inside one.
    """
    words = pc.index_in(shard, value_set=block.words).fill_null(-1).to_numpy().astype(np.int64) + 1
    # keep runs that are long enough for the shortest window, each with one zero after it
    edges = np.flatnonzero(np.diff(np.concatenate(([0], words != 0, [0]))))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= min((w.phrases.shape[1] for w in block.windows), default=np.inf)
    if not long.any():
        return
    flags = np.zeros(len(words) + 1, np.int64)
    np.add.at(flags, starts[long], 1)
    np.add.at(flags, ends[long] + 1, -1)
    place = np.flatnonzero(np.cumsum(flags)[:-1])
    index = FMIndex(words[place])

    cover = np.zeros(len(words) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for windows in block.windows:
        which, at = index.find(windows.phrases)
        at = place[at]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + windows.phrases.shape[1], -1)
        doc = np.searchsorted(doc_start, at, "right") - 1
        for d, w in np.unique(np.stack((doc, which), axis=1), axis=0).tolist():
            items.setdefault(d, set()).update(windows.items_of(w))
    hit = np.cumsum(cover) > 0
    for d, found in items.items():
        yield d, hit[doc_start[d] : doc_start[d + 1] - 1], found - {None}


def _char_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Places in code points of the runs of hit words."""
    spans: list[dict[str, int]] = []
    before = False
    for inside, word in zip(hit.tolist(), WORD.finditer(text), strict=True):
        if inside and before:
            spans[-1]["end"] = word.end()
        elif inside:
            spans.append({"start": word.start(), "end": word.end()})
        before = inside
    return spans


def _judge(blocks: list[str], size: int, shard_words: int):
    def judge(texts: list[bytes | None]) -> pa.Array:
        n_words = np.zeros(len(texts), np.int64)
        hits: dict[int, np.ndarray] = {}
        items: dict[int, set[str]] = {}
        shard: list[pa.Array] = []
        first = used = 0
        for i, text in enumerate(texts):
            words = (text or b"").translate(LOWER_WORD_BYTES).split()
            n_words[i] = len(words)
            words.append(b"")
            shard.append(pa.array(words, pa.binary()))
            used += len(words)
            if used >= shard_words or i == len(texts) - 1:
                doc_start = np.concatenate(([0], np.cumsum(n_words[first : i + 1] + 1)))
                tokens = pa.concat_arrays(shard)
                for block in blocks:
                    for d, hit, found in _search_shard(tokens, doc_start, _read_block(block, size)):
                        hits[first + d] = hits[first + d] | hit if first + d in hits else hit
                        items.setdefault(first + d, set()).update(found)
                shard, first, used = [], i + 1, 0
        return pa.StructArray.from_arrays(
            [
                pa.array(n_words),
                pa.array([int(hits[i].sum()) if i in hits else 0 for i in range(len(texts))], pa.int64()),
                pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
                pa.array([_char_spans(texts[i].decode(), hits[i]) if i in hits else [] for i in range(len(texts))], _ARROW_SPANS),
            ],
            FOUND.names,
        )

    return judge


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    carry: list[str] | None = None,
    name: str = "passages",
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Mark the benchmark passages in every text of ``docs``.

    ``items`` has (item_id, text); an item of fewer than ``window`` words is one
    window, one without words has none.  Adds struct column ``name``: n_words;
    n_hit, the words inside an occurrence of a window; items, the distinct ids
    with such windows as sorted strings (an item without an id marks words but
    is not listed); and spans, the places of the hit words in code points, end
    exclusive.  Null texts have no words.  Every row is searched by itself, so
    repeated rows get equal results, and a very long text is a shard of its
    own.  ``carry`` names the columns to keep, by default all; a column called
    ``name`` is replaced.
    """
    blocks = _store_blocks(items, window, block_words)
    return with_text_results(docs, name, FOUND, _judge(blocks, window, shard_words), carry=carry)


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every benchmark passage cut from its text.

    Documents without one keep their text as it is.  A line break stands where a
    passage was, also if nothing else is left of the text.
    Column n_chars, where there is one, follows the text.
    """
    name = free_name(docs, "passages")
    found = find_passages(docs, items, window, name=name)
    out = found.withColumn("text", cut_spans(F.col("text"), F.col(name)["spans"], "\n"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])
