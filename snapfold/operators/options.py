"""Weekly option-chain expiries: plan the captures and audit what landed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions.dates import expiry_label, first_weekday_on_or_after


@dataclass(frozen=True)
class ExpiryPlanConfig:
    """How expiries are chosen and where their captures go."""

    weekday: str = "THU"
    expiries: int = 3
    landing_root: str = "/landing/option_chain"
    request_base: str = "https://chain.example.test/option-chain"
    csv_suffix: str = ".csv"


DEFAULT_PLAN = ExpiryPlanConfig()


def next_expiries(run_dates: DataFrame, config: ExpiryPlanConfig = DEFAULT_PLAN) -> DataFrame:
    """``run_date, n, expiry_date``: the n-th expiry weekday on or after each run date."""
    first = first_weekday_on_or_after(F.col("run_date"), config.weekday)
    return run_dates.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.lit(config.expiries))).alias("n"),
    ).withColumn("expiry_date", F.date_add(first, (F.col("n") - 1) * 7))


def capture_pairs(listing: DataFrame) -> DataFrame:
    """Distinct ``(underlying, run_date)`` capture days of a landing-area listing."""
    return listing.select("underlying", F.to_date("modified_at").alias("run_date")).distinct()


def plan_from_pairs(pairs: DataFrame, config: ExpiryPlanConfig = DEFAULT_PLAN) -> DataFrame:
    """One row per ``(underlying, expiry_date)`` of the given capture days, with label, folder, URL."""
    expanded = next_expiries(pairs, config)
    label = expiry_label(F.col("expiry_date"))
    return (
        expanded.select("underlying", "expiry_date")
        .distinct()
        .withColumn("expiry_label", label)
        .withColumn(
            "landing_dir",
            F.concat(F.lit(config.landing_root + "/"), F.col("underlying"), F.lit("/"), F.col("expiry_label")),
        )
        .withColumn(
            "request_url",
            F.concat(
                F.lit(config.request_base + "/"),
                F.col("underlying"),
                F.lit("/?expiry="),
                F.col("expiry_label"),
            ),
        )
        .select("underlying", "expiry_date", "expiry_label", "landing_dir", "request_url")
    )


def request_plan(listing: DataFrame, config: ExpiryPlanConfig = DEFAULT_PLAN) -> DataFrame:
    """One row per ``(underlying, expiry_date)`` with its label, directory and URL."""
    return plan_from_pairs(capture_pairs(listing), config)


def landed_csvs(listing: DataFrame, config: ExpiryPlanConfig = DEFAULT_PLAN) -> DataFrame:
    """Listing entries that are landed CSVs (case-sensitive suffix; empty files count)."""
    return listing.where(F.col("file_name").endswith(config.csv_suffix))


def csv_counts(listing: DataFrame, config: ExpiryPlanConfig = DEFAULT_PLAN) -> DataFrame:
    """Per directory ``(underlying, expiry_label)``: landed CSV count and smallest name."""
    return (
        landed_csvs(listing, config)
        .groupBy("underlying", "expiry_label")
        .agg(F.count(F.lit(1)).alias("csv_files"), F.min("file_name").alias("first_file"))
    )


def merge_csv_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two :func:`csv_counts` tables (counts add, names take the smaller)."""
    return (
        a.unionByName(b)
        .groupBy("underlying", "expiry_label")
        .agg(F.sum("csv_files").alias("csv_files"), F.min("first_file").alias("first_file"))
    )


def audit_from(pairs: DataFrame, counts: DataFrame, config: ExpiryPlanConfig = DEFAULT_PLAN) -> DataFrame:
    """The landing audit from capture days and per-directory CSV counts."""
    plan = plan_from_pairs(pairs, config).select("underlying", "expiry_label").distinct()
    return plan.join(counts, ["underlying", "expiry_label"], "left").select(
        "underlying",
        "expiry_label",
        F.coalesce(F.col("csv_files") > 0, F.lit(False)).alias("landed"),
        F.coalesce(F.col("csv_files"), F.lit(0)).cast("bigint").alias("csv_files"),
        "first_file",
    )


def landing_audit(listing: DataFrame, config: ExpiryPlanConfig = DEFAULT_PLAN) -> DataFrame:
    """Per planned ``(underlying, expiry_label)``: landed, CSV count, smallest name.

    Files are aggregated per directory before the join, so the join sees one
    row per directory whatever the number of repeats.
    """
    return audit_from(capture_pairs(listing), csv_counts(listing, config), config)


def daily_coverage(listing: DataFrame, config: ExpiryPlanConfig = DEFAULT_PLAN) -> DataFrame:
    """Per capture day: how many of its expected expiries got a CSV that day."""
    expected = next_expiries(capture_pairs(listing), config).withColumn(
        "expiry_label", expiry_label(F.col("expiry_date"))
    )
    landed_days = (
        landed_csvs(listing, config)
        .select("underlying", "expiry_label", F.to_date("modified_at").alias("run_date"))
        .distinct()
        .withColumn("covered", F.lit(True))
    )
    joined = expected.join(landed_days, ["underlying", "expiry_label", "run_date"], "left")
    missing = F.filter(
        F.array_sort(F.collect_list(F.struct("expiry_date", "expiry_label", "covered"))),
        lambda r: r["covered"].isNull(),
    )
    return joined.groupBy("underlying", "run_date").agg(
        F.lit(config.expiries).alias("expected"),
        F.count(F.col("covered")).cast("int").alias("covered"),
        F.transform(missing, lambda r: r["expiry_label"]).alias("missing_labels"),
    )
