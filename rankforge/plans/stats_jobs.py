"""Aggregate, encoding and quality jobs over the labelled and unlabelled logs.

Each job takes a session and the folder of Parquet tables; SQL constants state
the same results over views named after the tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators import aggregates as agg
from rankforge.operators import encoding as enc
from rankforge.operators import quality as qual
from rankforge.operators.quantiles import approx_quantiles, exact_quantiles
from rankforge.plans.common import logs

_POS = "TRY_CAST(trim(position) AS DOUBLE)"


def global_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global mean position, booking rate, click rate and revenue per booking."""
    train, _ = logs(spark, base_dir)
    return agg.global_priors(train)


GLOBAL_PRIORS_SQL = f"""
SELECT avg({_POS}) AS global_position_avg, avg(booking_bool) AS global_booking_rate,
  avg(click_bool) AS global_click_rate,
  avg(gross_bookings_usd) FILTER (WHERE booking_bool = 1) AS global_avg_revenue
FROM search_log
"""


def hotel_search_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (hotel, search) outcome sums and counts."""
    train, _ = logs(spark, base_dir)
    return agg.hotel_search_subtotals(train)


HOTEL_SEARCH_SUBTOTALS_SQL = f"""
SELECT prop_id, srch_id, count(*) AS n_rows, sum(booking_bool)::BIGINT AS bookings,
  sum(click_bool)::BIGINT AS clicks, coalesce(sum({_POS}), 0.0) AS position_sum,
  count(*) FILTER (WHERE booking_bool = 1) AS n_booked,
  coalesce(sum(gross_bookings_usd) FILTER (WHERE booking_bool = 1), 0.0) AS gross_sum,
  count(gross_bookings_usd) FILTER (WHERE booking_bool = 1) AS n_gross
FROM search_log GROUP BY prop_id, srch_id
"""


def destination_outcome_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (destination, search) rows, bookings and clicks."""
    train, _ = logs(spark, base_dir)
    return agg.destination_search_subtotals(train)


DESTINATION_OUTCOME_SUBTOTALS_SQL = """
SELECT srch_destination_id, srch_id, count(*) AS n_rows, sum(booking_bool)::BIGINT AS bookings,
  sum(click_bool)::BIGINT AS clicks
FROM search_log GROUP BY srch_destination_id, srch_id
"""


def property_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unsmoothed per-hotel statistics."""
    train, _ = logs(spark, base_dir)
    return agg.property_stats(train)


PROPERTY_STATS_SQL = """
SELECT prop_id, avg(click_bool) AS prop_click_rate, avg(booking_bool) AS prop_book_rate,
  count(DISTINCT srch_id) AS prop_n_queries, avg(price_usd) AS prop_mean_price,
  avg(prop_starrating) AS prop_mean_star, avg(prop_review_score) AS prop_mean_review
FROM search_log GROUP BY prop_id
"""


def approx_hotel_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct searches per hotel."""
    train, _ = logs(spark, base_dir)
    return agg.approx_hotel_reach(train)


def country_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unsmoothed booking and click rates per hotel country."""
    train, _ = logs(spark, base_dir)
    return agg.country_stats(train)


COUNTRY_STATS_SQL = """
SELECT prop_country_id, avg(booking_bool) AS country_book_rate, avg(click_bool) AS country_click_rate
FROM search_log GROUP BY prop_country_id
"""


def destination_revenue_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample deviation of revenue per booking, per destination."""
    train, _ = logs(spark, base_dir)
    return agg.destination_revenue_stats(train)


DESTINATION_REVENUE_STATS_SQL = """
SELECT srch_destination_id, avg(gross_bookings_usd) AS dest_avg_revenue,
  stddev_samp(gross_bookings_usd) AS dest_std_revenue
FROM search_log WHERE booking_bool = 1 AND gross_bookings_usd IS NOT NULL
GROUP BY srch_destination_id
"""


def modal_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent destination per hotel, over all and over booked rows."""
    train, _ = logs(spark, base_dir)
    return agg.modal_destination(train)


MODAL_DESTINATION_SQL = """
WITH c AS (SELECT prop_id, srch_destination_id AS d, count(*) AS n FROM search_log GROUP BY ALL),
cb AS (SELECT prop_id, srch_destination_id AS d, count(*) AS n FROM search_log WHERE booking_bool = 1 GROUP BY ALL),
m AS (SELECT prop_id, d AS modal_destination FROM c
      QUALIFY row_number() OVER (PARTITION BY prop_id ORDER BY n DESC, d ASC) = 1),
mb AS (SELECT prop_id, d AS modal_booked_destination FROM cb
      QUALIFY row_number() OVER (PARTITION BY prop_id ORDER BY n DESC, d ASC) = 1)
SELECT m.prop_id, modal_destination, modal_booked_destination FROM m LEFT JOIN mb USING (prop_id)
"""


def hotel_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per hotel from its first labelled line, with five persona flags."""
    from rankforge.operators.features import hotel_persona_columns
    from rankforge.plans.feature_jobs import location_p80

    train, _ = logs(spark, base_dir)
    cols = [
        "prop_country_id",
        "prop_starrating",
        "prop_review_score",
        "prop_brand_bool",
        "price_usd",
        "promotion_flag",
        "orig_destination_distance",
        "prop_location_score2",
    ]
    first = agg.first_line(train, "prop_id", cols)
    flags = hotel_persona_columns(location_p80(train))
    return first.select(
        "prop_country_id",
        "prop_id",
        "prop_starrating",
        "prop_review_score",
        "prop_brand_bool",
        *[flags[n].alias(n) for n in (
            "is_budget_hotel", "is_posh_hotel", "is_mid_scale_hotel", "is_boutique_hotel", "is_well_located_hotel"
        )],
        "price_usd",
        "promotion_flag",
        "orig_destination_distance",
    )


HOTEL_CATALOG_SQL = """
WITH t AS (SELECT quantile_cont(prop_location_score2, 0.8) AS p80 FROM search_log),
f AS (SELECT * FROM search_log QUALIFY row_number() OVER (PARTITION BY prop_id ORDER BY row_id) = 1)
SELECT prop_country_id, prop_id, prop_starrating, prop_review_score, prop_brand_bool,
  coalesce(prop_starrating <= 2, false) AS is_budget_hotel,
  coalesce(prop_starrating >= 4 AND prop_review_score >= 4.0, false) AS is_posh_hotel,
  coalesce(prop_starrating = 3, false) AS is_mid_scale_hotel,
  coalesce(prop_brand_bool = 0 AND prop_review_score >= 4.5, false) AS is_boutique_hotel,
  coalesce(prop_location_score2 > t.p80, false) AS is_well_located_hotel,
  price_usd, promotion_flag, orig_destination_distance
FROM f, t
"""


def _quantile_frame(spark, result: dict, columns: list[str]) -> DataFrame:
    rows = [(c, *result[(c,)]) for c in columns if (c,) in result]
    return spark.createDataFrame(rows, "column string, p25 double, p50 double, p80 double, p99 double")


def price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p25, p50, p80 and p99 of price and location score 2."""
    train, _ = logs(spark, base_dir)
    columns = ["price_usd", "prop_location_score2"]
    long = qual.long_values(train, columns)
    got = exact_quantiles(long, "v", [0.25, 0.5, 0.8, 0.99], keys=["column"])
    return _quantile_frame(spark, got, columns)


PRICE_QUANTILES_SQL = """
SELECT 'price_usd' AS "column", quantile_cont(price_usd, 0.25) AS p25, quantile_cont(price_usd, 0.5) AS p50,
  quantile_cont(price_usd, 0.8) AS p80, quantile_cont(price_usd, 0.99) AS p99 FROM search_log
UNION ALL
SELECT 'prop_location_score2', quantile_cont(prop_location_score2, 0.25), quantile_cont(prop_location_score2, 0.5),
  quantile_cont(prop_location_score2, 0.8), quantile_cont(prop_location_score2, 0.99) FROM search_log
"""


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p25, p50, p80 and p99 of price and location score 2 (rank error 1e-4)."""
    train, _ = logs(spark, base_dir)
    return approx_quantiles(train, ["price_usd", "prop_location_score2"], [0.25, 0.5, 0.8, 0.99])


def destination_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed booking and click rates per destination."""
    train, _ = logs(spark, base_dir)
    return enc.fit_row_encoder(train).destinations


DESTINATION_PROFILE_SQL = """
WITH g AS (SELECT avg(booking_bool) AS gb, avg(click_bool) AS gc FROM search_log)
SELECT srch_destination_id, (sum(booking_bool) + 30 * any_value(gb)) / (count(*) + 30) AS dest_booking_rate,
  (sum(click_bool) + 30 * any_value(gc)) / (count(*) + 30) AS dest_click_rate
FROM search_log, g GROUP BY srch_destination_id
"""


def loo_destination_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave-one-search-out destination rates of each labelled row."""
    train, _ = logs(spark, base_dir)
    return enc.loo_destination_rates(train)


# Written from the definition: sums over the destination's *other* searches.
_LOO_DEST_CTE = """
g AS (SELECT avg(booking_bool) AS gb, avg(click_bool) AS gc, avg(TRY_CAST(trim(position) AS DOUBLE)) AS gp
      FROM search_log),
ds AS (SELECT srch_destination_id AS d, srch_id AS s, count(*) AS n, sum(booking_bool) AS b, sum(click_bool) AS c
       FROM search_log GROUP BY ALL),
dpair AS (SELECT x.d, x.s, coalesce(sum(y.n), 0) AS n, coalesce(sum(y.b), 0) AS b, coalesce(sum(y.c), 0) AS c
          FROM ds x LEFT JOIN ds y ON x.d = y.d AND x.s <> y.s GROUP BY x.d, x.s),
loo_dest AS (SELECT r.row_id, (p.b + 30 * g.gb) / (p.n + 30) AS dest_booking_rate,
               (p.c + 30 * g.gc) / (p.n + 30) AS dest_click_rate
             FROM search_log r JOIN dpair p ON r.srch_destination_id = p.d AND r.srch_id = p.s, g)"""

LOO_DESTINATION_RATES_SQL = f"WITH {_LOO_DEST_CTE}\nSELECT * FROM loo_dest"


def loo_hotel_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave-one-search-out hotel rates, mean position and appearances of each labelled row."""
    train, _ = logs(spark, base_dir)
    return enc.loo_hotel_encodings(train)


_LOO_HOTEL_CTE = f"""{_LOO_DEST_CTE},
hs AS (SELECT prop_id AS h, srch_id AS s, count(*) AS n, sum(booking_bool) AS b, sum(click_bool) AS c,
         coalesce(sum(TRY_CAST(trim(position) AS DOUBLE)), 0) AS p FROM search_log GROUP BY ALL),
hpair AS (SELECT x.h, x.s, coalesce(sum(y.n), 0) AS n, coalesce(sum(y.b), 0) AS b, coalesce(sum(y.c), 0) AS c,
            coalesce(sum(y.p), 0) AS p
          FROM hs x LEFT JOIN hs y ON x.h = y.h AND x.s <> y.s GROUP BY x.h, x.s),
loo_hotel AS (
  SELECT r.row_id, (p.b + 30 * l.dest_booking_rate) / (p.n + 30) AS hotel_booking_rate,
    (p.c + 30 * l.dest_click_rate) / (p.n + 30) AS hotel_click_rate,
    (p.p + 30 * g.gp) / (p.n + 30) AS hotel_avg_position, p.n::BIGINT AS hotel_n_appearances
  FROM search_log r JOIN hpair p ON r.prop_id = p.h AND r.srch_id = p.s
  JOIN loo_dest l ON l.row_id = r.row_id, g)"""

LOO_HOTEL_ENCODINGS_SQL = f"WITH {_LOO_HOTEL_CTE}\nSELECT * FROM loo_hotel"


def hotel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-hotel smoothed rates and position from all labelled rows."""
    train, _ = logs(spark, base_dir)
    return enc.fit_row_encoder(train).hotels


_PROFILE_BODY = f"""
dp AS (SELECT srch_destination_id AS d, (sum(booking_bool) + 30 * any_value(gb)) / (count(*) + 30) AS db,
         (sum(click_bool) + 30 * any_value(gc)) / (count(*) + 30) AS dc FROM search_log, g GROUP BY 1),
hm AS (SELECT prop_id, srch_destination_id AS d FROM (
         SELECT prop_id, srch_destination_id, count(*) AS n FROM search_log GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY prop_id ORDER BY n DESC, srch_destination_id) = 1),
ht AS (SELECT prop_id, count(*) AS n, sum(booking_bool) AS b, sum(click_bool) AS c,
         coalesce(sum({_POS}), 0) AS p FROM search_log GROUP BY prop_id),
hp AS (SELECT ht.prop_id, (b + 30 * dp.db) / (n + 30) AS hotel_booking_rate,
         (c + 30 * dp.dc) / (n + 30) AS hotel_click_rate, (p + 30 * g.gp) / (n + 30) AS hotel_avg_position,
         n::BIGINT AS hotel_n_appearances
       FROM ht JOIN hm USING (prop_id) JOIN dp ON hm.d = dp.d, g)"""
_PROFILE_CTE = f"""
g AS (SELECT avg(booking_bool) AS gb, avg(click_bool) AS gc, avg({_POS}) AS gp FROM search_log),{_PROFILE_BODY}"""

HOTEL_PROFILE_SQL = f"WITH {_PROFILE_CTE}\nSELECT * FROM hp"


def encode_test_hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotel encodings of unlabelled rows with destination and global fallbacks."""
    train, test = logs(spark, base_dir)
    return enc.encode_test_hotels(train, test)


ENCODE_TEST_HOTELS_SQL = f"""WITH {_PROFILE_CTE}
SELECT t.row_id, coalesce(hp.hotel_booking_rate, dp.db, g.gb) AS hotel_booking_rate,
  coalesce(hp.hotel_click_rate, dp.dc, g.gc) AS hotel_click_rate,
  coalesce(hp.hotel_avg_position, g.gp) AS hotel_avg_position,
  coalesce(hp.hotel_n_appearances, 0)::BIGINT AS hotel_n_appearances
FROM test_log t LEFT JOIN hp USING (prop_id) LEFT JOIN dp ON t.srch_destination_id = dp.d, g
"""


def loo_hotel_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave-one-search-out revenue per booking and total revenue of each labelled row's hotel."""
    train, _ = logs(spark, base_dir)
    return enc.loo_hotel_revenue(train)


LOO_HOTEL_REVENUE_SQL = """
WITH r AS (SELECT avg(gross_bookings_usd) AS r FROM search_log WHERE booking_bool = 1),
hs AS (SELECT prop_id AS h, srch_id AS s,
         coalesce(sum(gross_bookings_usd) FILTER (WHERE booking_bool = 1), 0) AS g,
         count(gross_bookings_usd) FILTER (WHERE booking_bool = 1) AS m FROM search_log GROUP BY ALL),
pair AS (SELECT x.h, x.s, coalesce(sum(y.g), 0) AS g, coalesce(sum(y.m), 0) AS m
         FROM hs x LEFT JOIN hs y ON x.h = y.h AND x.s <> y.s GROUP BY x.h, x.s)
SELECT t.row_id, (p.g + 30 * r.r) / (p.m + 30) AS hotel_avg_gross_usd, p.g::DOUBLE AS hotel_total_gross_usd
FROM search_log t JOIN pair p ON t.prop_id = p.h AND t.srch_id = p.s, r
"""


def hotel_revenue_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per booked hotel: smoothed revenue, total revenue and its main destination's spread."""
    train, _ = logs(spark, base_dir)
    return enc.hotel_revenue_profile(train)


_REVENUE_CTE = """
r AS (SELECT avg(gross_bookings_usd) AS r FROM search_log WHERE booking_bool = 1),
b AS (SELECT * FROM search_log WHERE booking_bool = 1),
ds AS (SELECT srch_destination_id AS d, avg(gross_bookings_usd) AS dest_avg_revenue,
         stddev_samp(gross_bookings_usd) AS dest_std_revenue FROM b WHERE gross_bookings_usd IS NOT NULL GROUP BY 1),
hm AS (SELECT prop_id, srch_destination_id AS d FROM (
         SELECT prop_id, srch_destination_id, count(*) AS n FROM b GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY prop_id ORDER BY n DESC, srch_destination_id) = 1),
ht AS (SELECT prop_id, coalesce(sum(gross_bookings_usd), 0) AS g, count(gross_bookings_usd) AS m FROM b GROUP BY 1),
rp AS (SELECT ht.prop_id, (g + 30 * r.r) / (m + 30) AS hotel_avg_gross_usd, g::DOUBLE AS hotel_total_gross_usd,
         ds.dest_avg_revenue, ds.dest_std_revenue
       FROM ht JOIN hm USING (prop_id) LEFT JOIN ds ON hm.d = ds.d, r)"""

HOTEL_REVENUE_PROFILE_SQL = f"WITH {_REVENUE_CTE}\nSELECT * FROM rp"


def encode_test_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue encodings of unlabelled rows; never-booked hotels get the prior and 0."""
    train, test = logs(spark, base_dir)
    return enc.encode_test_revenue(train, test)


ENCODE_TEST_REVENUE_SQL = f"""WITH {_REVENUE_CTE}
SELECT t.row_id, coalesce(rp.hotel_avg_gross_usd, r.r) AS hotel_avg_gross_usd,
  coalesce(rp.hotel_total_gross_usd, 0.0) AS hotel_total_gross_usd, rp.dest_avg_revenue, rp.dest_std_revenue
FROM test_log t LEFT JOIN rp USING (prop_id), r
"""


def plain_rate_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unsmoothed hotel and country statistics on both logs with percentile fills."""
    train, test = logs(spark, base_dir)
    out = enc.plain_rate_encoding(train, {"train": train.select("row_id", "prop_id", "prop_country_id"),
                                          "test": test.select("row_id", "prop_id", "prop_country_id")})
    cols = [
        "row_id",
        "prop_click_rate",
        "prop_book_rate",
        "prop_n_queries",
        "prop_mean_price",
        "prop_mean_star",
        "prop_mean_review",
        "country_book_rate",
        "country_click_rate",
    ]
    return out["train"].select(*cols).unionByName(out["test"].select(*cols))


def _plain_side(table: str) -> str:
    return f"""
  (WITH j AS (SELECT t.row_id, ps.*, cs.country_book_rate, cs.country_click_rate FROM {table} t
              LEFT JOIN ps USING (prop_id) LEFT JOIN cs USING (prop_country_id)),
   q AS (SELECT quantile_cont(prop_click_rate, 0.25) AS qc, quantile_cont(prop_book_rate, 0.25) AS qb,
                quantile_cont(country_book_rate, 0.5) AS mb, quantile_cont(country_click_rate, 0.5) AS mc FROM j)
   SELECT row_id, coalesce(prop_click_rate, qc) AS prop_click_rate, coalesce(prop_book_rate, qb) AS prop_book_rate,
     prop_n_queries, prop_mean_price, prop_mean_star, prop_mean_review,
     coalesce(country_book_rate, mb) AS country_book_rate, coalesce(country_click_rate, mc) AS country_click_rate
   FROM j, q)"""


PLAIN_RATE_ENCODING_SQL = f"""
WITH ps AS ({PROPERTY_STATS_SQL}), cs AS ({COUNTRY_STATS_SQL})
SELECT * FROM {_plain_side("search_log")}
UNION ALL
SELECT * FROM {_plain_side("test_log")}
"""


def cold_start_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unlabelled rows showing a hotel never seen in the labelled log."""
    train, test = logs(spark, base_dir)
    seen = train.select("prop_id").distinct().withColumn("__seen", F.lit(True))
    j = test.select("prop_id").join(seen, "prop_id", "left")
    return j.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("__seen").isNull()).alias("cold_rows"),
    ).withColumn("cold_pct", F.lit(100.0) * F.col("cold_rows") / F.col("test_rows"))


COLD_START_SHARE_SQL = """
SELECT count(*) AS test_rows, count(*) FILTER (WHERE prop_id NOT IN (SELECT prop_id FROM search_log)) AS cold_rows,
  100.0 * count(*) FILTER (WHERE prop_id NOT IN (SELECT prop_id FROM search_log)) / count(*) AS cold_pct
FROM test_log
"""


def cold_start_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split of unlabelled rows over the hotel, destination and global fallback tiers."""
    train, test = logs(spark, base_dir)
    hotels = train.select("prop_id").distinct().withColumn("__h", F.lit(True))
    dests = train.select("srch_destination_id").distinct().withColumn("__d", F.lit(True))
    j = test.select("prop_id", "srch_destination_id").join(hotels, "prop_id", "left").join(
        dests, "srch_destination_id", "left"
    )
    tier = (
        F.when(F.col("__h"), F.lit("hotel")).when(F.col("__d"), F.lit("destination")).otherwise(F.lit("global"))
    )
    counts = j.groupBy(tier.alias("tier")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = test.agg(F.count(F.lit(1)).alias("__total"))
    names = spark.createDataFrame([("hotel",), ("destination",), ("global",)], "tier string")
    return (
        names.join(counts, "tier", "left")
        .crossJoin(total)
        .select(
            "tier",
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
            (F.lit(100.0) * F.coalesce(F.col("n_rows"), F.lit(0)) / F.col("__total")).alias("pct"),
        )
    )


COLD_START_TIERS_SQL = """
WITH t AS (
  SELECT CASE WHEN prop_id IN (SELECT prop_id FROM search_log) THEN 'hotel'
              WHEN srch_destination_id IN (SELECT srch_destination_id FROM search_log) THEN 'destination'
              ELSE 'global' END AS tier FROM test_log),
names AS (SELECT * FROM (VALUES ('hotel'), ('destination'), ('global')) v(tier))
SELECT names.tier, count(t.tier) AS n_rows, 100.0 * count(t.tier) / (SELECT count(*) FROM test_log) AS pct
FROM names LEFT JOIN t USING (tier) GROUP BY names.tier
"""


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts and shares per column of each log."""
    train, test = logs(spark, base_dir)
    return qual.null_profile(train, "train").unionByName(qual.null_profile(test, "test"))


def histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty equal-width bins for the profiled columns of the labelled log."""
    train, _ = logs(spark, base_dir)
    return qual.histograms(train)


def _hist_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS col, {c}::DOUBLE AS v FROM search_log WHERE {c} IS NOT NULL" for c in qual.HISTOGRAM_COLUMNS
    )
    return f"""
WITH l AS ({parts}),
b AS (SELECT col, min(v) AS lo, max(v) AS hi FROM l GROUP BY col),
bins AS (SELECT col, lo, hi, bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high
         FROM b, range(50) r(bin))
SELECT bins.col AS "column", bin::INT AS bin, bin_low, bin_high,
  count(l.v) AS count
FROM bins LEFT JOIN l ON l.col = bins.col AND (
  (bins.hi = bins.lo AND bins.bin = 0) OR
  (bins.hi > bins.lo AND l.v >= bins.bin_low AND (l.v < bins.bin_high OR (bins.bin = 49 AND l.v <= bins.hi))))
GROUP BY ALL
"""


HISTOGRAMS_SQL = _hist_sql()


def price_outlier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest prices above the 99th percentile with the outlier summary."""
    train, _ = logs(spark, base_dir)
    return qual.outlier_report(train)


PRICE_OUTLIER_REPORT_SQL = """
WITH p AS (SELECT quantile_cont(price_usd, 0.99) AS p99 FROM search_log),
o AS (SELECT row_id, price_usd FROM search_log, p WHERE price_usd > p.p99),
s AS (SELECT count(*) AS n_outliers, avg(price_usd) AS mean_outlier, min(price_usd) AS min_outlier,
        max(price_usd) AS max_outlier FROM o)
SELECT CAST(row_number() OVER (ORDER BY price_usd DESC, row_id) AS INT) AS rank, row_id, price_usd, p.p99,
  s.n_outliers, s.mean_outlier, s.min_outlier, s.max_outlier
FROM o, p, s QUALIFY rank <= 20
"""


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric column of both logs."""
    train, test = logs(spark, base_dir)
    return qual.describe_sources({"train": train, "test": test})


def encoding_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the hotel-encoding contract on labelled and unlabelled rows."""
    train, test = logs(spark, base_dir)
    a = qual.violation_checks(enc.loo_hotel_encodings(train), "train")
    b = qual.violation_checks(enc.encode_test_hotels(train, test), "test")
    return a.unionByName(b)


def encoding_mean_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean hotel encodings on labelled against unlabelled rows."""
    train, test = logs(spark, base_dir)
    limits = {
        "hotel_booking_rate": 0.1,
        "hotel_click_rate": 0.1,
        "hotel_avg_position": 0.1,
        "hotel_n_appearances": 1.0,
    }
    return qual.mean_drift(enc.loo_hotel_encodings(train), enc.encode_test_hotels(train, test), limits)


ENCODING_MEAN_DRIFT_SQL = f"""
WITH {_LOO_HOTEL_CTE},{_PROFILE_BODY},
te AS (
  SELECT coalesce(hp.hotel_booking_rate, dp.db, g.gb) AS hotel_booking_rate,
    coalesce(hp.hotel_click_rate, dp.dc, g.gc) AS hotel_click_rate,
    coalesce(hp.hotel_avg_position, g.gp) AS hotel_avg_position,
    coalesce(hp.hotel_n_appearances, 0) AS hotel_n_appearances
  FROM test_log t LEFT JOIN hp USING (prop_id) LEFT JOIN dp ON t.srch_destination_id = dp.d, g),
tr AS (SELECT * FROM loo_hotel),
m AS (
  SELECT 'hotel_booking_rate' AS feature, (SELECT avg(hotel_booking_rate) FROM tr) AS train_mean,
     (SELECT avg(hotel_booking_rate) FROM te) AS test_mean, 0.1 AS lim
  UNION ALL SELECT 'hotel_click_rate', (SELECT avg(hotel_click_rate) FROM tr), (SELECT avg(hotel_click_rate) FROM te), 0.1
  UNION ALL SELECT 'hotel_avg_position', (SELECT avg(hotel_avg_position) FROM tr), (SELECT avg(hotel_avg_position) FROM te), 0.1
  UNION ALL SELECT 'hotel_n_appearances', (SELECT avg(hotel_n_appearances) FROM tr), (SELECT avg(hotel_n_appearances) FROM te), 1.0)
SELECT feature, train_mean, test_mean, abs(train_mean - test_mean) AS abs_diff,
  abs(train_mean - test_mean) < lim AS within_limit FROM m
"""


def _null_sql() -> str:
    from rankforge.sources.logs import TEST_SCHEMA, TRAIN_SCHEMA

    parts = []
    for table, source, schema in (("search_log", "train", TRAIN_SCHEMA), ("test_log", "test", TEST_SCHEMA)):
        for f in schema.fields:
            cond = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
            parts.append(
                f"SELECT '{source}' AS source, '{f.name}' AS \"column\", count(*) FILTER (WHERE {cond}) AS null_count, "
                f"round(100.0 * count(*) FILTER (WHERE {cond}) / count(*), 2) AS null_pct FROM {table}"
            )
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE null_count > 0"


NULL_PROFILE_SQL = _null_sql()


def _describe_sql() -> str:
    from rankforge.sources.logs import TEST_SCHEMA, TRAIN_SCHEMA

    parts = []
    for table, source, schema in (("search_log", "train", TRAIN_SCHEMA), ("test_log", "test", TEST_SCHEMA)):
        for f in schema.fields:
            if f.dataType.simpleString() not in ("int", "bigint", "double"):
                continue
            c = f"{f.name}::DOUBLE"
            parts.append(
                f"SELECT '{source}' AS source, '{f.name}' AS \"column\", count({c}) AS count, avg({c}) AS mean, "
                f"stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS q25, "
                f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql()


ENCODING_CONTRACT_CHECK_SQL = f"""
WITH {_LOO_HOTEL_CTE},{_PROFILE_BODY},
te AS (
  SELECT coalesce(hp.hotel_booking_rate, dp.db, g.gb) AS hotel_booking_rate,
    coalesce(hp.hotel_click_rate, dp.dc, g.gc) AS hotel_click_rate,
    coalesce(hp.hotel_avg_position, g.gp) AS hotel_avg_position,
    coalesce(hp.hotel_n_appearances, 0) AS hotel_n_appearances
  FROM test_log t LEFT JOIN hp USING (prop_id) LEFT JOIN dp ON t.srch_destination_id = dp.d, g),
both_sides AS (SELECT 'train' AS tbl, * EXCLUDE (row_id) FROM loo_hotel UNION ALL SELECT 'test', * FROM te),
v AS (
  SELECT tbl,
    0::BIGINT AS missing_columns,
    sum((hotel_booking_rate IS NULL)::INT + (hotel_click_rate IS NULL)::INT + (hotel_avg_position IS NULL)::INT
        + (hotel_n_appearances IS NULL)::INT)::BIGINT AS null_values,
    count(*) FILTER (WHERE hotel_booking_rate < 0 OR hotel_booking_rate > 1 OR hotel_click_rate < 0
                     OR hotel_click_rate > 1) AS rate_out_of_range,
    count(*) FILTER (WHERE hotel_n_appearances < 0) AS negative_appearances,
    count(*) FILTER (WHERE hotel_avg_position <= 0) AS nonpositive_position
  FROM both_sides GROUP BY tbl)
SELECT tbl AS "table", "check", violations, violations = 0 AS passed
FROM v UNPIVOT (violations FOR "check" IN (missing_columns, null_values, rate_out_of_range, negative_appearances,
                                          nonpositive_position))
"""
