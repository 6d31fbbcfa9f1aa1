"""Profiling and data-quality reports as DataFrames.

Each report is one or two aggregations over the log (no per-column loop of
jobs): columns are unpivoted into a long (column, value) table and grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.operators.cleaning import NUMERIC_TYPES
from rankforge.operators.quantiles import exact_quantiles

# Columns profiled by the histogram report.
HISTOGRAM_COLUMNS = [
    "prop_starrating",
    "prop_review_score",
    "price_usd",
    "prop_log_historical_price",
    "promotion_flag",
    "prop_location_score1",
    "prop_location_score2",
    "visitor_hist_starrating",
    "visitor_hist_adr_usd",
    "srch_query_affinity_score",
    "orig_destination_distance",
] + [f"comp{i}_rate" for i in range(1, 9)]


def long_values(df: DataFrame, columns: list[str], tag: dict[str, str] | None = None) -> DataFrame:
    """Unpivot ``columns`` to (tags..., column, v double)."""
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])
    tags = [F.lit(v).alias(k) for k, v in (tag or {}).items()]
    return df.select(*tags, F.explode(arr).alias("__s")).select(*(tag or {}), "__s.column", "__s.v")


def null_profile(df: DataFrame, source: str) -> DataFrame:
    """Null count and share (2 decimals, half up) per column that has any nulls."""
    fields = df.schema.fields

    def is_null(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_null(f)).alias(f.name) for f in fields],
    )
    long = agg.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("n")) for f in fields])).alias("s"),
    )
    return long.select(
        F.lit(source).alias("source"),
        F.col("s.column").alias("column"),
        F.col("s.n").cast("long").alias("null_count"),
        F.round(F.lit(100.0) * F.col("s.n") / F.col("__rows"), 2).alias("null_pct"),
    ).where(F.col("null_count") > 0)


def histograms(df: DataFrame, columns: list[str] = HISTOGRAM_COLUMNS, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max per column; the last bin holds the maximum.

    The bin of x is the b with lo + b w <= x < lo + (b + 1) w, found by a floor
    and corrected by one step where floating rounding puts x across an edge.
    Empty bins appear with count 0.
    """
    long = long_values(df, columns).where(F.col("v").isNotNull() & ~F.isnan("v"))
    bounds = long.groupBy("column").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    j = long.join(F.broadcast(bounds), "column")
    b0 = F.floor((F.col("v") - F.col("lo")) / w).cast("int")
    b1 = (
        F.when(F.col("lo") + b0.cast("double") * w > F.col("v"), b0 - 1)
        .when(F.col("lo") + (b0 + 1).cast("double") * w <= F.col("v"), b0 + 1)
        .otherwise(b0)
    )
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(F.greatest(b1, F.lit(0)), F.lit(bins - 1)))
    counts = j.withColumn("bin", b).groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("column", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    gw = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return grid.join(counts, ["column", "bin"], "left").select(
        "column",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin").cast("double") * gw).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1).cast("double") * gw).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def describe_numeric(df: DataFrame, source: str, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of numeric columns."""
    return describe_sources({source: df}, None if columns is None else {source: columns})


def describe_sources(frames: dict[str, DataFrame], columns: dict[str, list[str]] | None = None) -> DataFrame:
    """``describe_numeric`` of several frames at once, one row per (source, column).

    All frames share one moments aggregation and one quantile selection keyed
    by (source, column), so the selection's passes are not repeated per frame.
    """
    spark = next(iter(frames.values())).sparkSession
    names: list[tuple[str, str]] = []
    longs = []
    for source, df in frames.items():
        cols = (columns or {}).get(source) or [
            f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)
        ]
        names += [(source, c) for c in cols]
        longs.append(long_values(df, cols, {"source": source}))
    long = longs[0]
    for other in longs[1:]:
        long = long.unionByName(other)
    long = long.where(F.col("v").isNotNull() & ~F.isnan("v"))
    moments = long.groupBy("source", "column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], keys=["source", "column"])
    qdf = spark.createDataFrame(
        [(s, c, *q.get((s, c), [None, None, None])) for s, c in names],
        "source string, column string, q25 double, q50 double, q75 double",
    )
    named = spark.createDataFrame(names, "source string, column string")
    return (
        named.join(moments, ["source", "column"], "left")
        .join(qdf, ["source", "column"], "left")
        .select(
            "source",
            "column",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def outlier_report(df: DataFrame, column: str = "price_usd", q: float = 0.99, top: int = 20) -> DataFrame:
    """Rows above the q-quantile: the `top` highest with the threshold and their summary."""
    p = exact_quantiles(df, column, [q])[()][0]
    out = df.where(F.col(column) > F.lit(p))
    summary = out.agg(
        F.count(F.lit(1)).alias("n_outliers"),
        F.avg(column).alias("mean_outlier"),
        F.min(column).alias("min_outlier"),
        F.max(column).alias("max_outlier"),
    ).withColumn("p99", F.lit(p))
    highest = out.select("row_id", column).orderBy(F.col(column).desc(), F.col("row_id").asc()).limit(top)
    ranked = highest.withColumn("rank", F.row_number().over(_global_order(column)).cast("int"))
    return ranked.crossJoin(F.broadcast(summary)).select(
        "rank", "row_id", F.col(column).alias(column), "p99", "n_outliers", "mean_outlier", "min_outlier", "max_outlier"
    )


def _global_order(column):
    from pyspark.sql import Window

    # Applied to at most `top` rows produced by a distributed top-k.
    return Window.orderBy(F.col(column).desc(), F.col("row_id").asc())


def violation_checks(df: DataFrame, table: str) -> DataFrame:
    """Contract of hotel encodings: columns present, no nulls, rates in [0, 1],
    appearances non-negative, positions positive."""
    required = ["hotel_booking_rate", "hotel_click_rate", "hotel_avg_position", "hotel_n_appearances"]
    present = [c for c in required if c in df.columns]
    missing = len(required) - len(present)

    def c(name):
        return F.col(name) if name in present else F.lit(None)

    rate_bad = F.lit(False)
    for r in ("hotel_booking_rate", "hotel_click_rate"):
        if r in present:
            rate_bad = rate_bad | (c(r) < 0) | (c(r) > 1)
    nulls = sum((F.when(F.col(x).isNull(), 1).otherwise(0) for x in present), F.lit(0))
    agg = df.agg(
        F.sum(nulls).alias("null_values"),
        F.count_if(F.coalesce(rate_bad, F.lit(False))).alias("rate_out_of_range"),
        F.count_if(F.coalesce(c("hotel_n_appearances") < 0, F.lit(False))).alias("negative_appearances"),
        F.count_if(F.coalesce(c("hotel_avg_position") <= 0, F.lit(False))).alias("nonpositive_position"),
    ).withColumn("missing_columns", F.lit(missing))
    checks = ["missing_columns", "null_values", "rate_out_of_range", "negative_appearances", "nonpositive_position"]
    long = agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("check"), F.col(k).cast("long").alias("violations")) for k in checks])
        ).alias("s")
    )
    return long.select(
        F.lit(table).alias("table"),
        "s.check",
        F.coalesce(F.col("s.violations"), F.lit(0)).alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)


def mean_drift(train: DataFrame, test: DataFrame, limits: dict[str, float]) -> DataFrame:
    """Mean of each feature on both sides, their absolute gap and whether it is within limit."""
    tr = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in limits])
    te = test.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in limits])

    def long(df, name):
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("m")) for c in limits])).alias("s")
        ).select("s.feature", F.col("s.m").alias(name))

    lim = train.sparkSession.createDataFrame(list(limits.items()), "feature string, lim double")
    j = long(tr, "train_mean").join(long(te, "test_mean"), "feature").join(lim, "feature")
    diff = F.abs(F.col("train_mean") - F.col("test_mean"))
    return j.select(
        "feature", "train_mean", "test_mean", diff.alias("abs_diff"), (diff < F.col("lim")).alias("within_limit")
    )
