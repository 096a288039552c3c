"""Numeric parsing, validation and formatting."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 6
# Scores that differ by less than this may compare equal after rounding.
SCORE_TOLERANCE = 2 * 10.0**-SCORE_DECIMALS

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(column), F.col(column))


def round_score(score: str) -> Column:
    """Round a score to six decimals so that thresholds and rankings ignore floating-point error.

    Uses plain arithmetic because Spark's ``round`` converts every value to a decimal string.
    """
    scale = f"1e{SCORE_DECIMALS}"
    rounded = f"signum({score}) * floor(abs({score}) * {scale} + 0.5d) / {scale}"
    return F.expr(f"if(abs({score}) < 1e9, {rounded}, {score})")


def round_score_array(scores: np.ndarray) -> np.ndarray:
    """Round a NumPy array of scores like ``round_score``, for use on executors."""
    scale = 10.0**SCORE_DECIMALS
    rounded = np.sign(scores) * np.floor(np.abs(scores) * scale + 0.5) / scale
    return np.where(np.abs(scores) < 1e9, rounded, scores)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. Return null for anything else."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent. Return null for anything else."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def to_stars(points: str) -> Column:
    """Convert a ten-point score to the five-star scale, rounded to two decimals."""
    return F.round(F.col(points) / 2, 2)


def format_stars(stars: Column | str) -> Column:
    """Format a star score in fixed-point notation with one or two decimals: 4.0, 3.5, 4.13."""
    return F.regexp_replace(F.format_string("%.2f", stars), "0$", "")


def half_star_bucket(stars: str) -> Column:
    """Return the nearest half-star bucket (1 to 10), rounding half up, or null if out of range."""
    score = F.col(stars)
    return F.when(
        (score >= 0.25) & (score < 5.25), F.floor(score * 2 + 0.5).cast("int")
    )
