"""A quality score for documents, learnt from labelled ones.

Statistics of whole texts are mapped to random Fourier features, which
approximate a Gaussian kernel.  Every partition sums its share of the normal
equations, so all labelled documents count and only the sums reach the driver.
The ridge scores are then calibrated by isotonic regression on documents that
the fit did not see.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold.llm.quality_rules import text_counts
from snapfold.llm.text import with_text_results
from snapfold.work import WorkTables

FEATURES = 200
#: Width of the Gaussian kernel in standard deviations of the statistics.
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
SEED = 11
#: Calibration sees ridge scores in steps of one thousandth.
STEP = 1e-3

_DIGITS = b"0123456789"
_PLAIN = bytes(b for b in range(128) if chr(b).isalnum()) + b" \n" + bytes(range(128, 256))
RESULT = T.StructType([T.StructField("x", T.ArrayType(T.DoubleType()))])


def text_statistics(text: bytes | None) -> list[float]:
    """What a text looks like, whatever its language; all zero but for lengths if it is empty."""
    text = text or b""
    n_words, *_, known = text_counts(text)
    words = text.split()
    n, size = max(n_words, 1), max(len(text), 1)
    lines = text.count(b"\n") + 1
    distinct = len(set(words))
    return [
        *known,
        math.log1p(n_words),
        math.log(max(distinct, 1)) / math.log(n + 1),
        math.log1p(n / lines),
        (len(text) - len(text.translate(None, _DIGITS))) / size,
        len(text.translate(None, _PLAIN)) / size,
        math.log1p(20 * text.count(b"|") / n),
    ]


def with_statistics(docs: DataFrame, carry: list[str], name: str = "statistics") -> DataFrame:
    def judge(texts):
        return pa.StructArray.from_arrays([pa.array([text_statistics(t) for t in texts], pa.list_(pa.float64()))], ["x"])

    return with_text_results(docs, name, RESULT, judge, carry=carry)


@dataclass
class QualityModel:
    """Everything needed to score a matrix of statistics."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        directions = rng.normal(0, 1 / KERNEL_WIDTH, (x.shape[1], FEATURES))
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((x - self.centre) / self.scale @ directions + phases) * math.sqrt(2 / FEATURES)
        return np.hstack((waves, np.ones((len(x), 1))))

    def ridge_scores(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge_scores(x), self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``: neighbours out of order are pooled."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            u[0], u[1], u[2] = (u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """The sum over ``rows`` (x, label) of the outer products of (features, label)."""
    size = FEATURES + 2

    def run(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                z = np.hstack((model.features(np.stack(batch["x"].to_list())), batch["label"].to_numpy(float)[:, None]))
                total += z.T @ z
        yield pd.DataFrame({"part": [total.ravel()]})

    parts = rows.select("x", "label").mapInPandas(run, "part array<double>")
    sums = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("sum"))
    out = np.zeros(size * size)
    for r in sums.collect():
        out[r.pos] = r["sum"]
    return out.reshape(size, size)


def fit(labelled: DataFrame) -> QualityModel | None:
    """Fit a model to ``labelled`` (x, label 0 or 1, calibrate: boolean).

    Rows with ``calibrate`` serve the calibration alone.  Returns None without
    any row to fit.
    """
    fitted = labelled.where("NOT calibrate AND label IS NOT NULL")
    first = fitted.select(F.size("x").alias("n")).first()
    if first is None:
        return None
    x = F.col("x")
    moments = fitted.agg(*[f(x[i]) for f in (F.avg, F.stddev_pop) for i in range(first.n)]).first()
    scale = np.array(moments[first.n :])
    model = QualityModel(np.array(moments[: first.n]), np.where(scale > 1e-9, scale, 1.0))
    sums = _normal_equations(fitted, model)
    a, b = sums[:-1, :-1], sums[:-1, -1]
    model.weights = np.linalg.solve(a + RIDGE * np.trace(a) / len(a) * np.eye(len(a)), b)

    def score(batches):
        for batch in batches:
            if len(batch):
                raw = model.ridge_scores(np.stack(batch["x"].to_list()))
                yield pd.DataFrame({"raw": np.round(np.clip(raw, -1, 2) / STEP).astype("int64"), "label": batch["label"].astype("float64")})

    held = labelled.where("calibrate AND label IS NOT NULL").select("x", "label").mapInPandas(score, "raw bigint, label double")
    steps = held.groupBy("raw").agg(F.avg("label").alias("share"), F.count(F.lit(1)).alias("n")).toPandas().sort_values("raw")
    if len(steps):
        model.raw = steps["raw"].to_numpy() * STEP
        model.calibrated = isotonic(steps["share"].to_numpy(), steps["n"].to_numpy())
    else:
        model.raw = model.calibrated = np.array([0.0, 1.0])
    return model


def score_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, held_out: int = 2) -> DataFrame:
    """Score every text of ``docs`` from 0 to 1; higher means a good document is likelier.

    ``labels`` has (doc_id, quality).  Documents fall into four folds by their
    id; those of fold ``held_out`` are never learnt from, so scores can be
    tested on them.  Returns (doc_id, held_out, score).  Null and empty texts
    are scored by the same model; without any labels, all scores are 0.5.
    """
    work = WorkTables(spark, "quality-model")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    stats = work.store(
        with_statistics(docs, ["doc_id"]).select("doc_id", F.coalesce(fold, F.lit(0)).alias("fold"), F.col("statistics.x").alias("x")),
        "statistics",
    )
    known = labels.select("doc_id", F.col("quality").alias("label")).where("doc_id IS NOT NULL")
    learnt = stats.where(F.col("fold") != held_out).join(known, "doc_id")
    calibrate = F.col("fold") == (held_out + 1) % 4
    model = fit(work.store(learnt.select("x", "label", calibrate.alias("calibrate")), "labelled"))

    def run(batches):
        for batch in batches:
            x = np.stack(batch["x"].to_list()) if len(batch) else np.zeros((0, 1))
            score = model.scores(x) if model and len(batch) else np.full(len(batch), 0.5)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["fold"] == held_out, "score": score})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return stats.mapInPandas(run, f"doc_id {id_type}, held_out boolean, score double")
