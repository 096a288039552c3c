"""Data quality checks that count violations of constraints not enforced on write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import EPOCH_MILLIS_THRESHOLD
from marquee.functions.text import trim_whitespace
from marquee.operators.joins import union_all
from marquee.operators.statistics import HALF_STAR_BUCKETS


def check_ratings(
    ratings: DataFrame, movies: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Run the six data quality checks on ratings and return (check_name, n_rows, n_failed)."""
    is_valid_score = F.col("score").isin([bucket / 2 for bucket in HALF_STAR_BUCKETS])
    rules = {"bad_score": F.isnull("score") | ~is_valid_score}
    return _count_rule_violations(
        ratings, movies, profiles, rules, "repeated_pair", ["uid", "mid"]
    )


def check_tags(tags: DataFrame, movies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Run the six data quality checks on tags and return (check_name, n_rows, n_failed)."""
    rules = {"blank_tag": F.isnull("tag") | (trim_whitespace("tag") == "")}
    return _count_rule_violations(
        tags, movies, profiles, rules, "repeated_tag", ["uid", "mid", "tag"]
    )


def _count_rule_violations(
    df: DataFrame,
    movies: DataFrame,
    profiles: DataFrame,
    table_rules: Mapping[str, Column],
    duplicate_rule_name: str,
    unique_key: Sequence[str],
) -> DataFrame:
    """Count the violations of each rule. Rows with the same ``unique_key`` are duplicates.

    Referential integrity is checked on per-id counts to avoid joining the individual rows.
    """
    rules = {
        "missing_time": F.isnull("ts"),
        "time_in_ms": F.col("ts") >= EPOCH_MILLIS_THRESHOLD,
        **table_rules,
    }
    counts_by_key = df.groupBy(*unique_key).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - 1).alias(duplicate_rule_name),
        *(F.count_if(is_violation).alias(name) for name, is_violation in rules.items()),
    )
    orphan_counts = [
        df.groupBy(key)
        .agg(F.count("*").alias(rule))
        .join(parent_df, key, "left_anti")
        .drop(key)
        for rule, key, parent_df in (
            ("unknown_movie", "mid", movies),
            ("unknown_user", "uid", profiles.select("uid").distinct()),
        )
    ]
    failures = union_all([counts_by_key.drop(*unique_key), *orphan_counts])
    totals = failures.selectExpr(
        *(f"coalesce(sum({c}), 0) as {c}" for c in failures.columns)
    )
    return totals.unpivot("n_rows", None, "check_name", "n_failed").select(
        "check_name", "n_rows", "n_failed"
    )
