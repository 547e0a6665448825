"""The main text of web pages.

Gradient-boosted trees tell how likely each element of a page holds main text,
from its tag, names, place and how its text is spread.  The likeliest choice in
which no element is kept without the one around it gives the text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold.llm.page_layouts import layout
from snapfold.llm.page_tree import FEATURES, PageTree
from snapfold.llm.text import with_text_results
from snapfold.work import WorkTables

#: Pages, about, whose texts are set into layouts to learn from, taken by hash.
TRAINING_PAGES = 1500
TREES = 25
DEPTH = 5
RESULT = T.StructType([T.StructField("text", T.StringType())])


class BoostedTrees:
    """A fitted classifier as plain arrays, to score whole batches inside a task."""

    def __init__(self, trees: list[str], weights: list[float]):
        self.weights = weights
        self.trees = [self._read(t) for t in trees]

    @staticmethod
    def _read(description: str) -> tuple[np.ndarray, ...]:
        """Nodes of a tree from its printed form, in which each branch follows its condition."""
        nodes: list[list[float]] = []  # feature, threshold, left, right, value
        waiting: list[tuple[int, int]] = []

        def add(node: list[float]) -> int:
            if waiting:
                parent, side = waiting.pop()
                nodes[parent][side] = len(nodes)
            nodes.append(node)
            return len(nodes) - 1

        for line in description.splitlines():
            if m := re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line):
                at = add([int(m[1]), float(m[2]), 0, 0, 0])
                waiting += [(at, 3), (at, 2)]
            elif m := re.match(r"\s*Predict: (\S+)", line):
                add([-1, 0, 0, 0, float(m[1])])
        columns = np.array(nodes).T
        return columns[0].astype(int), columns[1], columns[2].astype(int), columns[3].astype(int), columns[4]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for weight, (feature, threshold, left, right, value) in zip(self.weights, self.trees, strict=True):
            at = np.zeros(len(x), int)
            while (inner := feature[at] >= 0).any():
                goes_left = x[np.arange(len(x)), np.maximum(feature[at], 0)] <= threshold[at]
                at = np.where(inner, np.where(goes_left, left[at], right[at]), at)
            total += weight * value[at]
        return 2 * total


def labelled_nodes(pages: DataFrame, text: str = "html") -> DataFrame:
    """(label, x) of every element of one laid-out page for each row of ``pages``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch[text]:
                texts = [t for _, t in PageTree(page).blocks if len(t.split()) > 2]
                if texts:
                    tree = PageTree(layout(texts, random.Random(page)))
                    yield pd.DataFrame({"label": tree.holds_marked().astype(float), "x": list(tree.features())})

    return pages.where(F.col(text).isNotNull()).select(text).mapInPandas(run, "label double, x array<double>")


def fit_trees(spark: SparkSession, pages: DataFrame) -> BoostedTrees | None:
    """Learn from a bounded number of ``pages``; None if they have no text."""
    share = min(1.0, TRAINING_PAGES / max(pages.count(), 1))
    taken = F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < (1 << 20) * share
    nodes = WorkTables(spark, "page-text").store(labelled_nodes(pages.where(taken)), "nodes")
    if nodes.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(
        nodes.select("label", array_to_vector("x").alias("features"))
    )
    return BoostedTrees([t.toDebugString for t in model.trees], list(model.treeWeights))


def main_text(pages: DataFrame, trees: BoostedTrees | None, carry: list[str] | None = None, name: str = "main") -> DataFrame:
    """Add ``name``.text, the main text of each page: its blocks joined by line breaks.

    Null and empty pages give the empty string; without ``trees``, all text
    that is not hidden counts.  ``carry`` names the columns to keep, by default
    all; a column called ``name`` is replaced.
    """

    def judge(batch: list[bytes | None]) -> pa.Array:
        pages = [PageTree((b or b"").decode()) for b in batch]
        x = np.concatenate([p.features() for p in pages]) if pages else np.zeros((0, len(FEATURES)))
        odds = trees.log_odds(x) if trees else np.ones(len(x))
        ends = np.cumsum([len(p.tags) for p in pages])
        texts = [p.text_of(odds[end - len(p.tags) : end]) for p, end in zip(pages, ends, strict=True)]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["text"])

    return with_text_results(pages, name, RESULT, judge, text="html", carry=carry)
