"""Extra columns pass through every operator, whatever they are called."""

from __future__ import annotations

import pytest

import corpus_pipeline
from snapfold.llm import license_scan, quality_rules

NAMES = ["_key", "_order", "_distance", "_rank", "_print", "_personal", "_n", "_source", "_row", "_passages", "_rules", "doc", "rules", "personal"]


@pytest.fixture
def crowded(documents):
    docs = documents([(i, f"text {i} " + " ".join(f"w{i * k % 97}" for k in range(60))) for i in range(4)])
    return docs.selectExpr("*", *[f"'{n}' AS `{n}`" for n in NAMES])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_keep_extra_columns(spark, crowded, stage, tmp_path):
    crowded.limit(0).selectExpr("doc_id AS item_id", "text").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = stage(spark, crowded, str(tmp_path)).collect()
    assert rows and all(r[n] == n for r in rows for n in NAMES)


def test_operators_keep_extra_columns(spark, crowded):
    found = [license_scan.find_licenses(spark, crowded), quality_rules.judge_documents(spark, crowded, name="verdict")]
    assert all(r[n] == n for out in found for r in out.collect() for n in NAMES)
