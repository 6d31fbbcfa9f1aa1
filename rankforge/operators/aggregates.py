"""Grouped statistics of impression logs: priors, per-key outcome totals and
subtotals, plain rates, revenue spread, modes and first-line profiles.

Everything here is a ``groupBy`` with partial (map-side) aggregation, so a hot
key — one destination or hotel holding a large share of the rows — is combined
inside each task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.functions.columns import numeric_text
from rankforge.operators.grouped import partitions_for


def booked(df: DataFrame) -> DataFrame:
    """Rows that ended in a booking, the base of the revenue features."""
    return df.where(F.col("booking_bool") == 1)


def global_priors(search_log: DataFrame) -> DataFrame:
    """One row of global means the smoothed encodings shrink towards."""
    is_booked = F.col("booking_bool") == 1
    return search_log.agg(
        F.avg(numeric_text("position")).alias("global_position_avg"),
        F.avg(F.col("booking_bool").cast("double")).alias("global_booking_rate"),
        F.avg(F.col("click_bool").cast("double")).alias("global_click_rate"),
        F.avg(F.when(is_booked, F.col("gross_bookings_usd"))).alias("global_avg_revenue"),
    )


def outcome_measures() -> dict[str, Column]:
    """Sums and counts a leave-one-search-out encoding needs, as aggregate expressions."""
    is_booked = F.col("booking_bool") == 1
    gross = F.when(is_booked, F.col("gross_bookings_usd"))
    return {
        "n_rows": F.count(F.lit(1)),
        "bookings": F.coalesce(F.sum(F.col("booking_bool").cast("long")), F.lit(0).cast("long")),
        "clicks": F.coalesce(F.sum(F.col("click_bool").cast("long")), F.lit(0).cast("long")),
        "position_sum": F.coalesce(F.sum(numeric_text("position")), F.lit(0.0)),
        "n_booked": F.count(F.when(is_booked, F.lit(1))),
        "gross_sum": F.coalesce(F.sum(gross), F.lit(0.0)),
        "n_gross": F.count(gross),
    }


def outcome_totals(df: DataFrame, keys: list[str], measures: list[str] | None = None) -> DataFrame:
    """Outcome sums and counts per group of ``keys`` (nulls keys dropped)."""
    m = outcome_measures()
    names = measures or list(m)
    base = df
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    return base.groupBy(*keys).agg(*[m[n].alias(n) for n in names])


def outcome_parts(search_log: DataFrame) -> DataFrame:
    """Outcome sums and counts per hotel and destination, null keys kept.

    Totals by hotel, by destination and over all rows, and each hotel's most frequent
    destination, all follow from this table, which is far smaller than the log.
    """
    measures = outcome_measures() | {"n_position": F.count(numeric_text("position"))}
    return search_log.groupBy("prop_id", "srch_destination_id").agg(*[m.alias(n) for n, m in measures.items()])


def total_parts(parts: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """The measures of ``outcome_parts`` summed by one of its keys, null keys dropped."""
    return parts.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.sum(m).alias(m) for m in measures])


def modal_part(parts: DataFrame, count: str, alias: str) -> DataFrame:
    """Each hotel's destination with the greatest positive ``count``, the smallest on ties."""
    known = parts.where(F.col("srch_destination_id").isNotNull() & (F.col(count) > 0))
    best = F.min(F.struct((-F.col(count)).alias("neg"), F.col("srch_destination_id").alias("v")))
    return known.groupBy("prop_id").agg(best["v"].alias(alias))


def hotel_search_subtotals(search_log: DataFrame) -> DataFrame:
    """Per (hotel, search) the outcome parts a leave-one-search-out encoding subtracts."""
    return outcome_totals(search_log, ["prop_id", "srch_id"])


def destination_search_subtotals(search_log: DataFrame) -> DataFrame:
    """Per (destination, search): rows, bookings and clicks."""
    return outcome_totals(
        search_log, ["srch_destination_id", "srch_id"], ["n_rows", "bookings", "clicks"]
    )


def property_stats(search_log: DataFrame) -> DataFrame:
    """Unsmoothed per-hotel rates, searches reached and mean price, stars and review."""
    return search_log.groupBy("prop_id").agg(
        F.avg(F.col("click_bool").cast("double")).alias("prop_click_rate"),
        F.avg(F.col("booking_bool").cast("double")).alias("prop_book_rate"),
        F.count_distinct("srch_id").alias("prop_n_queries"),
        F.avg("price_usd").alias("prop_mean_price"),
        F.avg(F.col("prop_starrating").cast("double")).alias("prop_mean_star"),
        F.avg("prop_review_score").alias("prop_mean_review"),
    )


def approx_hotel_reach(search_log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct searches per hotel; bounded memory per group.

    A hotel's rows meet before they are counted, so that a task holds the sketches of its own
    hotels only, not of all those that its part of the log shows.
    """
    shown = search_log.select("prop_id", "srch_id")
    return shown.repartition(partitions_for(shown), "prop_id").groupBy("prop_id").agg(
        F.approx_count_distinct("srch_id", rsd).cast("long").alias("approx_searches")
    )


def country_stats(search_log: DataFrame) -> DataFrame:
    """Unsmoothed booking and click rates per hotel country."""
    return search_log.groupBy("prop_country_id").agg(
        F.avg(F.col("booking_bool").cast("double")).alias("country_book_rate"),
        F.avg(F.col("click_bool").cast("double")).alias("country_click_rate"),
    )


def destination_revenue_stats(search_log: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of revenue per booking, per destination."""
    rows = booked(search_log).where(F.col("gross_bookings_usd").isNotNull())
    return rows.groupBy("srch_destination_id").agg(
        F.avg("gross_bookings_usd").alias("dest_avg_revenue"),
        F.stddev_samp("gross_bookings_usd").alias("dest_std_revenue"),
    )


def modal_value(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Most frequent ``value`` per ``key``, smallest value on ties.

    Two aggregations: counts per (key, value), then the minimum of
    (-count, value) per key. Both combine map-side, so a hot key is safe.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    best = F.min(F.struct((-F.col("__n")).alias("neg"), F.col(value).alias("v")))
    return counts.groupBy(key).agg(best["v"].alias(alias))


def modal_destination(search_log: DataFrame) -> DataFrame:
    """Each hotel's most frequent destination over all rows and over booked rows."""
    all_rows = modal_value(search_log, "prop_id", "srch_destination_id", "modal_destination")
    booked_rows = modal_value(booked(search_log), "prop_id", "srch_destination_id", "modal_booked_destination")
    return all_rows.join(booked_rows, "prop_id", "left")


def first_line(df: DataFrame, key: str, columns: list[str], order_key: str = "row_id") -> DataFrame:
    """The values of each group's line with the smallest ``order_key``.

    ``min_by`` over a struct aggregates map-side, so a large group is reduced
    in every task before the shuffle.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order_key)).alias("__first")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"__first.{c}").alias(c) for c in columns if c != key])
