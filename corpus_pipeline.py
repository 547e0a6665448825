"""Prepare the documents of a corpus for training, stage by stage.

Each stage takes what the one before it kept, is written as Parquet, and is
read again for the next, so a run can be inspected and taken up in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import decontaminate, mixing, personal_data, quality_rules, simhash
from snapfold.llm.queries import table
from snapfold.llm.text import free_name
from snapfold.work import WorkTables


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality rules accept."""
    name = free_name(docs, "rules")
    judged = quality_rules.judge_documents(spark, docs, name=name)
    return judged.where(F.col(name)["kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of repeated rows with that id one stays; a group without any id stays whole.
    """
    return simhash.keep_first_of_groups(spark, docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the passages of the benchmark from the texts."""
    return decontaminate.remove_passages(docs, table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the personal data in the texts."""
    return personal_data.redact_identifiers(spark, docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and shuffle the documents by the weights of their sources."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", redact_personal_data),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the mixture."""
    work = WorkTables(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, tables_dir), f"stage-{i}")
    return docs
