"""Column expressions shared by the operators.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation. Missing values follow SQL rules; helpers that turn a predicate
into a 0/1 flag read a missing comparison as false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relevance grades of an impression: booked, clicked only, neither.
BOOKED_GRADE = 5
CLICKED_GRADE = 1

# Sentinel that stands for a missing or non-finite model input.
SENTINEL = -999

# Prior weight of the smoothed encodings: (sum + C * prior) / (count + C).
SMOOTHING = 30


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, 0 where it is false or unknown."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def relevance(booking: str | Column = "booking_bool", click: str | Column = "click_bool") -> Column:
    """5 if booked, else 1 if clicked, else 0."""
    return (
        F.when(col(booking) == 1, F.lit(BOOKED_GRADE))
        .when(col(click) == 1, F.lit(CLICKED_GRADE))
        .otherwise(F.lit(0))
    )


def gain(rel: str | Column) -> Column:
    """Graded NDCG gain 2^relevance - 1."""
    return F.pow(F.lit(2.0), col(rel).cast("double")) - F.lit(1.0)


_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def numeric_text(c: str | Column) -> Column:
    """Text read as a decimal number after trimming white space; null if it is not one.

    Other notations that a cast would accept, such as "7d" or "0x1p3", are not numbers.
    """
    text = F.trim(col(c), F.lit(" \t\n\r\f"))
    parsed = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    non_finite = F.isnan(parsed) | (F.abs(parsed) == F.lit(float("inf")))
    return F.when(non_finite, F.lit(None).cast("double")).otherwise(parsed)


def is_missing(c: str | Column, dtype: str) -> Column:
    """Null, or for floating columns NaN and +-infinity."""
    x = col(c)
    if dtype in ("double", "float"):
        return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return x.isNull()


def fill_sentinel(c: str | Column, dtype: str, value: int = SENTINEL) -> Column:
    """Replace missing and non-finite values by the sentinel, keeping the column type."""
    return F.when(is_missing(c, dtype), F.lit(value).cast(dtype)).otherwise(col(c))


def smooth(total: Column, count: Column, prior: Column, weight: int = SMOOTHING) -> Column:
    """Bayesian shrinkage of total/count towards prior with `weight` pseudo-rows."""
    return (total + F.lit(float(weight)) * prior) / (count + F.lit(float(weight)))


def clip_upper(c: str | Column, cap: Column) -> Column:
    """min(c, cap) that keeps a missing value missing."""
    x = col(c)
    return F.when(x > cap, cap).otherwise(x)
