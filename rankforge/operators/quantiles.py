"""Exact and approximate quantiles that scale to very large logs.

Spark's exact ``percentile`` merges every distinct value of a group into one
task's memory. ``exact_quantiles`` is a distributed radix selection instead. It
counts the distinct values of each group once and reads each value as a 64-bit
whole number that sorts in the same way. Every pass then fixes the next ten bits
of each wanted order statistic from a histogram of the values that share its
bits so far, so seven passes find any value. The driver only holds histograms.

Quantiles interpolate linearly between order statistics: for n sorted values,
quantile q sits at 0-based position q (n - 1).
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits below those that each pass has fixed; a pass tells at most 1,024 buckets apart.
_SHIFTS = (54, 44, 34, 24, 14, 4, 0)


def ordered_bits(value: Column) -> Column:
    """The bits of a double as a signed whole number that sorts like the double."""
    bits = F.java_method(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), value + F.lit(0.0)).cast("long")
    return F.when(bits < 0, bits.bitwiseXOR(F.lit((1 << 63) - 1))).otherwise(bits)


def interpolation_targets(n: int, probs: list[float]) -> list[tuple[int, int, float]]:
    """(lower position, upper position, fraction) of each probability for n values."""
    out = []
    for q in probs:
        h = q * (n - 1)
        j = int(math.floor(h + 1e-9))
        frac = max(h - j, 0.0)
        if frac < 1e-12:
            frac = 0.0
        out.append((j, min(j + 1, n - 1), frac))
    return out


def exact_quantiles(
    df: DataFrame, value_col: str, probs: list[float], keys: list[str] | tuple[str, ...] = ()
) -> dict[tuple, list[float]]:
    """Exact interpolated quantiles of ``value_col`` per group of ``keys``.

    Returns ``{group tuple: [value per prob]}``. Nulls and NaN don't count, infinities
    do; groups without values are absent. Made for a few groups, whose results fit the driver.
    """
    spark = df.sparkSession
    names = [f"key{i}" for i in range(len(keys))]
    rows = df.select(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)], F.col(value_col).cast("double").alias("value"))
    counts = rows.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy(*names, "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("bits", ordered_bits(F.col("value"))).persist(StorageLevel.MEMORY_AND_DISK)
    schema = ", ".join([*(f"{n} {t}" for n, t in counts.dtypes if n in names), "shared long"])

    def histogram(wanted: DataFrame | None, shift: int) -> dict[tuple, list]:
        """Buckets of each (group, bits so far), in order: next bits, rows, distinct values and greatest value."""
        data = counts.withColumn("shared", F.lit(0).cast("long"))
        if wanted is not None:
            same = [F.col(f"a.{n}").eqNullSafe(F.col(f"b.{n}")) for n in names]
            before = F.shiftright("a.bits", _SHIFTS[_SHIFTS.index(shift) - 1]) == F.col("b.shared")
            data = counts.alias("a").join(F.broadcast(wanted.alias("b")), [*same, before]).select("a.*", "b.shared")
        found = data.groupBy(*names, "shared", F.shiftright("bits", shift).alias("next")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("values"), F.max("value").alias("value")
        )
        out = defaultdict(list)
        for r in sorted(found.collect(), key=lambda r: r.next):
            out[(*r[: len(names)], r.shared)].append((r.next, r.n, r["values"], r.value))
        return out

    try:
        first = histogram(None, _SHIFTS[0])
        plans = {at[:-1]: interpolation_targets(sum(b[1] for b in buckets), probs) for at, buckets in first.items()}
        # What is left to find: for each (group, position) the bits so far and the rows below them.
        left = {(group, i): (0, 0) for group, plan in plans.items() for j, k, _ in plan for i in (j, k)}
        found: dict[tuple, float] = {}
        for shift in _SHIFTS:
            if shift == _SHIFTS[0]:
                buckets = first
            else:
                wanted = {(*group, shared) for (group, _), (shared, _) in left.items()}
                buckets = histogram(spark.createDataFrame(list(wanted), schema), shift)
            for (group, position), (shared, below) in list(left.items()):
                for bits, n, values, value in buckets[(*group, shared)]:
                    if below + n > position:
                        break
                    below += n
                left[group, position] = (bits, below)
                if values == 1:
                    found[group, position] = value
                    del left[group, position]
            if not left:
                break
        result = {}
        for group, plan in plans.items():
            pairs = [(found[group, j], found[group, k], part) for j, k, part in plan]
            result[group] = [low if low == high or not part else low + part * (high - low) for low, high, part in pairs]
        return result
    finally:
        counts.unpersist()


def approx_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles, one row per column, with rank error about n/accuracy.

    Each result is a value of the column. One pass; each task keeps a bounded
    sketch, so memory does not grow with the data.
    """
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                    for c in columns
                ]
            )
        ).alias("s")
    ).select("s.column", "s.v")
    long = long.where(F.col("v").isNotNull() & ~F.isnan("v"))
    agg = long.groupBy("column").agg(F.percentile_approx("v", probs, accuracy).alias("q"))
    return agg.select(
        "column", *[F.col("q")[i].alias(f"p{int(round(p * 100)):02d}") for i, p in enumerate(probs)]
    )
