"""Reports on rankings and lists: position bias, comparison of orderings, a monthly backtest, similar hotels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.functions.columns import numeric_text, relevance, smooth
from rankforge.operators.encoding import loo_hotel_encodings
from rankforge.operators.factors import relevance_cells
from rankforge.operators.metrics import ndcg_per_group
from rankforge.sources.logs import read_ranker_scores, read_search_log

_REL = "CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END"


def position_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click and booking rates by place in the list, for randomly ordered and for ranked lists.

    ``relative_click_rate`` compares a place with the first one of the same kind of list.
    """
    position = numeric_text("position")
    rows = read_search_log(spark, base_dir).select("random_bool", position.alias("place"), "click_bool", "booking_bool")
    totals = (
        rows.where((F.col("place") >= 1) & (F.col("place") == F.floor("place")))
        .groupBy("random_bool", F.col("place").cast("int").alias("position"))
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.sum("click_bool").cast("long").alias("clicks"),
            F.sum("booking_bool").cast("long").alias("bookings"),
        )
        .withColumn("click_rate", F.col("clicks") / F.col("impressions"))
        .withColumn("booking_rate", F.col("bookings") / F.col("impressions"))
    )
    first = F.max(F.when(F.col("position") == 1, F.col("click_rate"))).over(Window.partitionBy("random_bool"))
    return totals.withColumn("relative_click_rate", F.when(first > 0, F.col("click_rate") / first))


POSITION_BIAS_SQL = """
WITH p AS (SELECT random_bool, TRY_CAST(trim(position) AS DOUBLE) AS place, click_bool, booking_bool FROM search_log),
t AS (SELECT random_bool, CAST(place AS INT) AS position, count(*) AS impressions,
        sum(click_bool)::BIGINT AS clicks, sum(booking_bool)::BIGINT AS bookings
      FROM p WHERE place >= 1 AND place = floor(place) AND isfinite(place) GROUP BY ALL)
SELECT *, clicks / impressions AS click_rate, bookings / impressions AS booking_rate,
  (clicks / impressions) / nullif(max(clicks / impressions) FILTER (position = 1) OVER (PARTITION BY random_bool), 0)
    AS relative_click_rate
FROM t
"""


def position_adjusted_hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hotel's clicks and bookings beside those that its places in the lists would bring any hotel.

    What a place brings is taken from randomly ordered lists. A ratio over 1 means that the
    hotel draws more than its places explain; it is null where nothing was expected.
    """
    rates = position_bias(spark, base_dir).where("random_bool = 1").select("position", "click_rate", "booking_rate")
    place = numeric_text("position")
    rows = read_search_log(spark, base_dir).select("prop_id", place.alias("place"), "click_bool", "booking_bool")
    # Rows are counted by hotel and place first, so that the join with the places stays small.
    shown = (
        rows.where((F.col("place") >= 1) & (F.col("place") == F.floor("place")))
        .groupBy("prop_id", F.col("place").cast("int").alias("position"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("click_bool").alias("clicks"), F.sum("booking_bool").alias("bookings"))
    )
    totals = shown.join(rates, "position").groupBy("prop_id").agg(
        F.sum("n").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("bookings").cast("long").alias("bookings"),
        F.sum(F.col("n") * F.col("click_rate")).alias("expected_clicks"),
        F.sum(F.col("n") * F.col("booking_rate")).alias("expected_bookings"),
    )
    return totals.withColumns(
        {
            "click_ratio": F.try_divide("clicks", "expected_clicks"),
            "booking_ratio": F.try_divide("bookings", "expected_bookings"),
        }
    )


POSITION_ADJUSTED_HOTELS_SQL = """
WITH p AS (
  SELECT prop_id, random_bool, click_bool, booking_bool, TRY_CAST(trim(position) AS DOUBLE) AS place FROM search_log),
v AS (SELECT * FROM p WHERE place >= 1 AND place = floor(place) AND isfinite(place)),
r AS (SELECT place, avg(click_bool) AS c, avg(booking_bool) AS b FROM v WHERE random_bool = 1 GROUP BY place)
SELECT prop_id, count(*) AS impressions, sum(click_bool)::BIGINT AS clicks, sum(booking_bool)::BIGINT AS bookings,
  sum(c) AS expected_clicks, sum(b) AS expected_bookings,
  sum(click_bool) / nullif(sum(c), 0) AS click_ratio, sum(booking_bool) / nullif(sum(b), 0) AS booking_ratio
FROM v JOIN r USING (place) GROUP BY prop_id
"""


def compare_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """NDCG@5 and bookings among the first five of a ranker's order and of three simple orders.

    The simple orders are by smoothed hotel booking rate, by price and as shown; each
    is measured over random lists, ranked lists and all.
    """
    log = read_search_log(spark, base_dir)
    rates = loo_hotel_encodings(log).select("row_id", "hotel_booking_rate")
    rows = (
        log.select(
            "row_id", "srch_id", "random_bool", "booking_bool", "price_usd",
            numeric_text("position").alias("place"), relevance().alias("relevance"),
        )
        .join(read_ranker_scores(spark, base_dir), "row_id")
        .join(rates, "row_id")
    )
    last = F.lit(float("-inf"))
    orders = {
        "ranker": F.col("score"), "hotel_rate": F.col("hotel_booking_rate"), "price": -F.col("price_usd"),
        "shown": F.coalesce(-F.col("place"), last),
    }
    stacked = rows.select(
        "row_id", "srch_id", "random_bool", "booking_bool", "relevance",
        F.explode(F.array(*[F.struct(F.lit(n).alias("ordering"), s.cast("double").alias("s")) for n, s in orders.items()])).alias("o"),
    ).select("*", F.struct("srch_id", "o.ordering").alias("list"), F.col("o.s").alias("order_score"))
    place = F.row_number().over(Window.partitionBy("list").orderBy(F.col("order_score").desc(), "row_id"))
    booked = (
        stacked.withColumn("at", place).groupBy("list")
        .agg(
            F.max((F.col("random_bool") == 1).cast("int")).alias("random"),
            F.max("booking_bool").alias("booked"),
            F.max(F.when(F.col("at") <= 5, F.col("booking_bool")).otherwise(0)).alias("booked_early"),
        )
    )
    quality = ndcg_per_group(stacked.drop("score"), group="list", score="order_score")
    kinds = F.explode(F.array(F.lit("all"), F.when(F.col("random") == 1, "random").otherwise("ranked")))
    return (
        quality.join(booked, "list")
        .select("list.ordering", kinds.alias("list_type"), "ndcg_at_5", "booked", "booked_early")
        .groupBy("ordering", "list_type")
        .agg(
            F.count(F.lit(1)).alias("n_searches"),
            F.avg("ndcg_at_5").alias("ndcg_at_5"),
            F.sum("booked").cast("long").alias("booked_searches"),
            F.avg(F.when(F.col("booked") == 1, F.col("booked_early"))).alias("booked_in_top_5"),
        )
    )


def _totals_before(log: DataFrame, keys: list[str], months: DataFrame) -> DataFrame:
    """Bookings and rows of each key dated before each month in which the key's rows are wanted.

    Totals are built by month and summed along a key's months, so no row is paired
    with earlier rows.
    """
    monthly = log.groupBy(*keys, "month").agg(F.sum("booking_bool").alias("b"), F.count(F.lit(1)).alias("n"))
    wanted = months.join(monthly, [*keys, "month"], "left")
    stacked = wanted.unionByName(monthly.join(months, [*keys, "month"], "left_anti"))
    before = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return stacked.select(*keys, "month", F.sum("b").over(before).alias("b"), F.sum("n").over(before).alias("n"))


def monthly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank each month's searches by booking rates learned from the months before, and measure the order.

    Rates are those of the booking-rate baseline: a hotel's rate is smoothed towards the
    rate of its most frequent destination so far, an unseen hotel takes the rate of the
    row's destination, and an unseen destination the global one.
    """
    log = read_search_log(spark, base_dir).select(
        "row_id", "srch_id", "prop_id", "srch_destination_id", "booking_bool", relevance().alias("relevance"),
        F.trunc("date_time", "month").alias("month"),
    )
    months = log.select("month").distinct()
    monthly = log.groupBy("month").agg(F.sum("booking_bool").alias("b"), F.count(F.lit(1)).alias("n"))
    # One row a month, so a single ordered window holds a few hundred rows at most.
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    overall = monthly.select("month", (F.sum("b").over(before) / F.sum("n").over(before)).alias("global_rate")).where(
        "global_rate is not null"
    )

    def grid(keys: list[str]) -> DataFrame:
        """Each key in every month: months are few, so this is one row for a key and month."""
        return log.select(*keys).distinct().join(F.broadcast(months))

    destinations = (
        _totals_before(log, ["srch_destination_id"], grid(["srch_destination_id"])).where("n > 0")
        .join(F.broadcast(overall), "month")
        .select("srch_destination_id", "month", smooth(F.col("b"), F.col("n"), F.col("global_rate")).alias("destination_rate"))
    )
    pairs = _totals_before(log, ["prop_id", "srch_destination_id"], grid(["prop_id", "srch_destination_id"])).where("n > 0")
    hotels = (
        pairs.groupBy("prop_id", "month")
        .agg(
            F.sum("b").alias("b"), F.sum("n").alias("n"),
            F.max(F.struct("n", (-F.col("srch_destination_id")).alias("d"))).alias("modal"),
        )
        .select("prop_id", "month", "b", "n", (-F.col("modal.d")).alias("srch_destination_id"))
        .join(destinations, ["srch_destination_id", "month"])
        .select("prop_id", "month", smooth(F.col("b"), F.col("n"), F.col("destination_rate")).alias("hotel_rate"))
    )
    scored = (
        log.join(F.broadcast(overall), "month")
        .join(hotels, ["prop_id", "month"], "left")
        .join(destinations, ["srch_destination_id", "month"], "left")
        .select(
            "row_id", "relevance", "month", F.struct("month", "srch_id").alias("search"),
            F.coalesce("hotel_rate", "destination_rate", "global_rate").alias("score"),
            F.col("hotel_rate").isNull().cast("int").alias("unseen"),
        )
    )
    quality = ndcg_per_group(scored, group="search").groupBy(F.col("search.month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_searches"), F.avg("ndcg_at_5").alias("ndcg_at_5")
    )
    unseen = scored.groupBy("month").agg(F.avg("unseen").alias("unseen_hotel_share"))
    return quality.join(unseen, "month").select("month", "n_searches", "unseen_hotel_share", "ndcg_at_5")


def similar_hotels(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hotels most similar to each by the cosine of their relevance over searches.

    Only hotels clicked or booked in one search meet, which a search's few clicks bound.
    """
    cells = relevance_cells(read_search_log(spark, base_dir), "srch_id", "prop_id", "sum").where("value > 0")
    norms = cells.groupBy("prop_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    other = cells.select("srch_id", F.col("prop_id").alias("similar_prop_id"), F.col("value").alias("other_value"))
    # Each unordered pair is summed once and then read both ways.
    dots = (
        cells.join(other, "srch_id").where("prop_id < similar_prop_id")
        .groupBy("prop_id", "similar_prop_id").agg(F.sum(F.col("value") * F.col("other_value")).alias("dot"))
        .join(norms, "prop_id")
        .join(norms.select(F.col("prop_id").alias("similar_prop_id"), F.col("norm").alias("other_norm")), "similar_prop_id")
        .select("prop_id", "similar_prop_id", F.round(F.col("dot") / (F.col("norm") * F.col("other_norm")), 9).alias("similarity"))
    )
    ways = F.explode(F.array(
        F.struct(F.col("prop_id").alias("a"), F.col("similar_prop_id").alias("b")),
        F.struct(F.col("similar_prop_id").alias("a"), F.col("prop_id").alias("b")),
    ))
    both = dots.where("similarity > 0").select("similarity", ways.alias("w")).select(
        F.col("w.a").alias("prop_id"), F.col("w.b").alias("similar_prop_id"), "similarity"
    )
    best = Window.partitionBy("prop_id").orderBy(F.col("similarity").desc(), "similar_prop_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


SIMILAR_HOTELS_SQL = f"""
WITH c AS (SELECT srch_id, prop_id, sum({_REL}) AS v FROM search_log GROUP BY ALL HAVING v > 0),
n AS (SELECT prop_id, sqrt(sum(v * v)) AS norm FROM c GROUP BY ALL),
d AS (SELECT a.prop_id, b.prop_id AS similar_prop_id, sum(a.v * b.v) AS dot
      FROM c a JOIN c b ON a.srch_id = b.srch_id AND a.prop_id != b.prop_id GROUP BY ALL),
s AS (SELECT d.prop_id, similar_prop_id, round(dot / (x.norm * y.norm), 9) AS similarity
      FROM d JOIN n x ON x.prop_id = d.prop_id JOIN n y ON y.prop_id = similar_prop_id)
SELECT *, CAST(row_number() OVER (PARTITION BY prop_id ORDER BY similarity DESC, similar_prop_id) AS INT) AS rank
FROM s WHERE similarity > 0 QUALIFY rank <= 10
"""
