"""The corpus operators applied to the landed tables, one result row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import (
    decontaminate,
    license_scan,
    mixing,
    page_text,
    personal_data,
    quality_model,
    quality_rules,
    repeated_passages,
    secret_scan,
    simhash,
    url_filter,
)
from snapfold.llm.text import span_list


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _sizes(found: Column, kinds: list[str]) -> list[Column]:
    return [F.size(found[k]).cast("bigint").alias(f"n_{k}") for k in kinds]


#: A document counts as good from this score on.
GOOD_SCORE = 0.7


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is a good one, learnt from the labelled documents."""
    scored = quality_model.score_documents(spark, table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def reject_by_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of every document and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(spark, table(spark, tables_dir, "documents"), carry=["doc_id"])
    counts = [F.col(f"rules.{c}") for c in quality_rules.COUNTS]
    return judged.select("doc_id", *counts, "rules.base_failed", "rules.kept", "rules.distance")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    s, kinds = F.col("secrets"), secret_scan.KINDS
    return found.select(
        "doc_id",
        *_sizes(s, kinds),
        F.sha2(span_list({k: s[k] for k in kinds}, by_start=True), 256).alias("base_sha256"),
        span_list({k: s[k] for k in [*kinds, "random"]}, by_start=True).alias("spans"),
    )


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence phrases and notices in every document."""
    found = license_scan.find_licenses(spark, table(spark, tables_dir, "documents"), carry=["doc_id"])
    places = F.col("licenses.places")
    phrases = F.filter(places, lambda p: p["phrase"])
    starts = F.transform(phrases, lambda p: p["first_word"].cast("bigint"))
    names = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id",
        F.col("licenses.n_words").cast("bigint").alias("n_words"),
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(phrases).alias("base_labels"),
        names(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by what was learnt from labelled hosts."""
    pages = table(spark, tables_dir, "pages")
    return url_filter.judge_urls(spark, pages, url_filter.label_by_host(pages))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages")
    found = page_text.main_text(pages, page_text.fit_trees(spark, pages), carry=["page_id", "url"])
    text = F.col("main.text")
    return found.select("page_id", "url", text.alias("text"), F.length(text).cast("bigint").alias("n_chars"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = decontaminate.find_passages(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), carry=["doc_id"]
    )
    p = F.col("passages")
    return found.select(
        "doc_id",
        p["n_words"].alias("n_words"),
        p["n_hit"].alias("n_hit"),
        F.size(p["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(p["items"], ","), 256).alias("items_sha256"),
        (p["n_hit"] > 0).alias("contaminated"),
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_identifiers(spark, table(spark, tables_dir, "documents"), carry=["doc_id"])
    p, kinds = F.col("personal"), personal_data.KINDS
    return found.select(
        "doc_id",
        *_sizes(p, kinds),
        F.sha2(span_list({k: p[k] for k in kinds}, by_start=False), 256).alias("base_sha256"),
        span_list({k: p[k] for k in [*kinds, "context"]}, by_start=False).alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its group of near copies."""
    prints = simhash.fingerprints(table(spark, tables_dir, "documents"))
    groups = simhash.near_duplicate_groups(spark, prints)
    return groups.select("doc_id", simhash.hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")


def mix_to_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated and shuffled so that no source outweighs the others by its size."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    found = repeated_passages.cut_repeated_passages(spark, table(spark, tables_dir, "documents"), carry=["doc_id"])
    p = F.col("passages")
    return found.select(
        "doc_id", p["n_words"].alias("n_words"), p["n_removed"].alias("n_removed"), F.sha2(p["kept"], 256).alias("kept_sha256")
    )
