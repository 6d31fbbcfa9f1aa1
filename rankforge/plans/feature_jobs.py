"""Row-level and within-search feature jobs over both logs.

Each job takes a session and the folder holding ``search_log.parquet`` and
``test_log.parquet`` and returns a DataFrame keyed by ``row_id``. The SQL
constants state the same results in plain SQL over views named after the
tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators import features as feat
from rankforge.operators import windows as win
from rankforge.operators.quantiles import exact_quantiles
from rankforge.plans.common import logs, stacked, stacked_searches

_BOTH = "(SELECT * FROM search_log UNION ALL BY NAME SELECT * FROM test_log)"


def date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month, weekday (Monday = 0) and hour of each search's time."""
    df = feat.add_date_parts(stacked(spark, base_dir))
    return df.select("row_id", "search_month", "search_day", "search_hour")


DATE_PARTS_SQL = f"""
SELECT row_id, CAST(month(date_time) AS INT) AS search_month,
       CAST(isodow(date_time) - 1 AS INT) AS search_day,
       CAST(hour(date_time) AS INT) AS search_hour
FROM {_BOTH}
"""


def party_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party size, family/solo/couple/group flags and people per room."""
    df = feat.add_party_features(stacked(spark, base_dir))
    return df.select("row_id", "total_people", "is_family", "is_solo", "is_couple", "is_group", "people_per_room")


PARTY_FEATURES_SQL = f"""
SELECT row_id,
  CAST(srch_adults_count + srch_children_count AS INT) AS total_people,
  CASE WHEN srch_children_count > 0 THEN 1 ELSE 0 END AS is_family,
  CASE WHEN srch_adults_count = 1 AND srch_children_count = 0 THEN 1 ELSE 0 END AS is_solo,
  CASE WHEN srch_adults_count = 2 AND srch_children_count = 0 THEN 1 ELSE 0 END AS is_couple,
  CASE WHEN srch_adults_count > 2 THEN 1 ELSE 0 END AS is_group,
  (srch_adults_count + srch_children_count)::DOUBLE
    / (CASE WHEN srch_room_count = 0 THEN 1 ELSE srch_room_count END)::DOUBLE AS people_per_room
FROM {_BOTH}
"""


def trip_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long stay, weekend, last-minute and planned flags; log window and stay."""
    df = feat.add_trip_features(stacked(spark, base_dir))
    return df.select(
        "row_id", "is_long_stay", "is_weekend_trip", "is_last_minute", "is_planned", "log_booking_win", "log_length_stay"
    )


TRIP_FEATURES_SQL = f"""
SELECT row_id,
  CASE WHEN srch_length_of_stay >= 4 THEN 1 ELSE 0 END AS is_long_stay,
  srch_saturday_night_bool AS is_weekend_trip,
  CASE WHEN srch_booking_window <= 3 THEN 1 ELSE 0 END AS is_last_minute,
  CASE WHEN srch_booking_window > 14 THEN 1 ELSE 0 END AS is_planned,
  ln(1 + srch_booking_window) AS log_booking_win,
  ln(1 + srch_length_of_stay) AS log_length_stay
FROM {_BOTH}
"""


def visitor_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """History flags, high-end visitor and star / price gaps to the visitor's history."""
    df = feat.add_visitor_history(stacked(spark, base_dir))
    return df.select("row_id", "has_hist_star", "has_hist_price", "is_high_end_user", "star_pref_delta", "price_pref_delta")


VISITOR_HISTORY_FEATURES_SQL = f"""
SELECT row_id,
  CASE WHEN visitor_hist_starrating IS NOT NULL THEN 1 ELSE 0 END AS has_hist_star,
  CASE WHEN visitor_hist_adr_usd IS NOT NULL THEN 1 ELSE 0 END AS has_hist_price,
  CASE WHEN visitor_hist_starrating >= 4 THEN 1 ELSE 0 END AS is_high_end_user,
  prop_starrating - visitor_hist_starrating AS star_pref_delta,
  price_usd - visitor_hist_adr_usd AS price_pref_delta
FROM {_BOTH}
"""


def same_country_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 where the visitor and the hotel are in the same country."""
    return feat.add_same_country(stacked(spark, base_dir)).select("row_id", "same_country")


SAME_COUNTRY_FLAG_SQL = f"""
SELECT row_id,
  CASE WHEN visitor_location_country_id = prop_country_id THEN 1 ELSE 0 END AS same_country
FROM {_BOTH}
"""


def price_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log price, price per night and price per adult."""
    df = feat.add_price_features(stacked(spark, base_dir))
    return df.select("row_id", "log_price", "price_per_night", "price_per_person")


PRICE_FEATURES_SQL = f"""
SELECT row_id, ln(1 + price_usd) AS log_price,
  price_usd / greatest(srch_length_of_stay, 1) AS price_per_night,
  price_usd / greatest(srch_adults_count, 1) AS price_per_person
FROM {_BOTH}
"""


def quality_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blended quality score and promotion flag with missing as 0."""
    df = feat.add_quality_features(stacked(spark, base_dir))
    return df.select("row_id", "quality_score", "has_promotion")


QUALITY_FEATURES_SQL = f"""
SELECT row_id, 0.4 * prop_starrating + 0.6 * prop_review_score AS quality_score,
  coalesce(promotion_flag, 0) AS has_promotion
FROM {_BOTH}
"""


def log_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """ln(1 + position) for labelled rows, 0 for unlabelled rows (an audit feature)."""
    train, test = logs(spark, base_dir)
    a = feat.add_log_position(train, labelled=True).select("row_id", "log_position")
    b = feat.add_log_position(test, labelled=False).select("row_id", "log_position")
    return a.unionByName(b)


LOG_POSITION_SQL = """
SELECT row_id, ln(1 + TRY_CAST(trim(position) AS DOUBLE)) AS log_position FROM search_log
UNION ALL
SELECT row_id, 0.0::DOUBLE AS log_position FROM test_log
"""


def competitor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, mean and win flags of the eight competitor comparisons."""
    df = feat.add_competitor_summary(stacked(spark, base_dir))
    return df.select(
        "row_id",
        "comp_n_available",
        "comp_n_cheaper",
        "comp_n_more_expensive",
        "comp_n_same",
        "comp_rate_mean",
        "comp_wins",
        "comp_win_rate",
    )


_COMP = [f"comp{i}_rate" for i in range(1, 9)]
COMPETITOR_SUMMARY_SQL = f"""
WITH long AS (
  SELECT row_id, v FROM (
    SELECT row_id, unnest([{", ".join(_COMP)}]) AS v FROM {_BOTH}
  )
), agg AS (
  SELECT row_id,
    CAST(count(v) AS INT) AS comp_n_available,
    CAST(count(*) FILTER (WHERE v = 1) AS INT) AS comp_n_cheaper,
    CAST(count(*) FILTER (WHERE v = -1) AS INT) AS comp_n_more_expensive,
    CAST(count(*) FILTER (WHERE v = 0) AS INT) AS comp_n_same,
    avg(v) AS comp_rate_mean
  FROM long GROUP BY row_id
)
SELECT row_id, comp_n_available, comp_n_cheaper, comp_n_more_expensive, comp_n_same, comp_rate_mean,
  CASE WHEN comp_n_cheaper > comp_n_more_expensive THEN 1 ELSE 0 END AS comp_wins,
  CASE WHEN comp_n_available > 0 THEN comp_n_cheaper / comp_n_available ELSE 0.0 END AS comp_win_rate
FROM agg
"""


def location_p80(search_log: DataFrame) -> float:
    return exact_quantiles(search_log, "prop_location_score2", [0.8])[()][0]


def hotel_persona_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget, posh, mid-scale, boutique, well-located and discounted flags per labelled row."""
    train, _ = logs(spark, base_dir)
    cols = feat.hotel_persona_columns(location_p80(train))
    return train.select("row_id", *[c.alias(n) for n, c in cols.items()])


HOTEL_PERSONA_FLAGS_SQL = """
WITH t AS (SELECT quantile_cont(prop_location_score2, 0.8) AS p80 FROM search_log)
SELECT row_id,
  coalesce(prop_starrating <= 2, false) AS is_budget_hotel,
  coalesce(prop_starrating >= 4 AND prop_review_score >= 4.0, false) AS is_posh_hotel,
  coalesce(prop_starrating = 3, false) AS is_mid_scale_hotel,
  coalesce(prop_brand_bool = 0 AND prop_review_score >= 4.5, false) AS is_boutique_hotel,
  coalesce(prop_location_score2 > t.p80, false) AS is_well_located_hotel,
  coalesce(promotion_flag = 1, false) AS is_discounted_hotel
FROM search_log, t
"""


def within_search_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean-tie ranks of price (ascending) and stars, review, location (descending)."""
    df = win.add_within_search_ranks(stacked_searches(spark, base_dir))
    return df.select("row_id", *[f"{c}_rank" for c in win.RANK_COLUMNS])


def _avg_rank_sql(x: str, direction: str) -> str:
    return (
        f"CASE WHEN {x} IS NOT NULL THEN (rank() OVER (PARTITION BY srch_id ORDER BY {x} {direction} NULLS LAST)"
        f" + count({x}) OVER (PARTITION BY srch_id ORDER BY {x} {direction} NULLS LAST"
        f" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 END"
    )


WITHIN_SEARCH_RANKS_SQL = f"""
SELECT row_id,
  {_avg_rank_sql("price_usd", "ASC")} AS price_usd_rank,
  {_avg_rank_sql("prop_starrating", "DESC")} AS prop_starrating_rank,
  {_avg_rank_sql("prop_review_score", "DESC")} AS prop_review_score_rank,
  {_avg_rank_sql("prop_location_score1", "DESC")} AS prop_location_score1_rank
FROM {_BOTH}
"""


def price_pct_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean-tie price rank over the number of priced rows of the search."""
    return win.add_price_pct_rank(stacked_searches(spark, base_dir)).select("row_id", "price_pct_rank")


PRICE_PCT_RANK_SQL = f"""
SELECT row_id,
  {_avg_rank_sql("price_usd", "ASC")} / count(price_usd) OVER (PARTITION BY srch_id) AS price_pct_rank
FROM {_BOTH}
"""


def within_search_diffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Difference of price, stars and review from the search mean."""
    df = win.add_within_search_diffs(stacked_searches(spark, base_dir))
    return df.select("row_id", *[f"{c}_diff" for c in win.RELATIVE_COLUMNS])


WITHIN_SEARCH_DIFFS_SQL = f"""
SELECT row_id,
  price_usd - avg(price_usd) OVER (PARTITION BY srch_id) AS price_usd_diff,
  prop_starrating - avg(prop_starrating) OVER (PARTITION BY srch_id) AS prop_starrating_diff,
  prop_review_score - avg(prop_review_score) OVER (PARTITION BY srch_id) AS prop_review_score_diff
FROM {_BOTH}
"""


def within_search_zscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-search standard scores; missing for constant or one-value searches."""
    df = win.add_within_search_zscores(stacked_searches(spark, base_dir))
    return df.select("row_id", *[f"{c}_zscore" for c in win.RELATIVE_COLUMNS])


def _z_sql(x: str, safe: bool) -> str:
    sd = f"stddev_samp({x}) OVER (PARTITION BY srch_id)"
    m = f"avg({x}) OVER (PARTITION BY srch_id)"
    if safe:
        return f"({x} - {m}) / (CASE WHEN {sd} = 0 THEN 1 ELSE {sd} END)"
    return f"CASE WHEN {sd} > 0 THEN ({x} - {m}) / {sd} END"


WITHIN_SEARCH_ZSCORES_SQL = f"""
SELECT row_id,
  {_z_sql("price_usd", False)} AS price_usd_zscore,
  {_z_sql("prop_starrating", False)} AS prop_starrating_zscore,
  {_z_sql("prop_review_score", False)} AS prop_review_score_zscore
FROM {_BOTH}
"""


def within_search_zscores_safe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard scores with a zero deviation read as 1, so constant searches give 0."""
    df = win.add_within_search_zscores(stacked_searches(spark, base_dir), constant_as_zero=True)
    return df.select("row_id", *[f"{c}_zscore" for c in win.RELATIVE_COLUMNS])


WITHIN_SEARCH_ZSCORES_SAFE_SQL = f"""
SELECT row_id,
  {_z_sql("price_usd", True)} AS price_usd_zscore,
  {_z_sql("prop_starrating", True)} AS prop_starrating_zscore,
  {_z_sql("prop_review_score", True)} AS prop_review_score_zscore
FROM {_BOTH}
"""


def search_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per search over both logs."""
    return win.search_sizes(stacked(spark, base_dir).select("srch_id"))


SEARCH_SIZES_SQL = f"SELECT srch_id, count(*) AS n_rows FROM {_BOTH} GROUP BY srch_id"


def relevance_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relevance grade of each labelled impression: 5 booked, 1 clicked, else 0."""
    from rankforge.functions.columns import relevance

    train, _ = logs(spark, base_dir)
    return train.select("row_id", "srch_id", "prop_id", relevance().alias("relevance"))


RELEVANCE_LABELS_SQL = """
SELECT row_id, srch_id, prop_id,
  CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END AS relevance
FROM search_log
"""


def search_profile_frame(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row per search of both logs from its first line: the 19 segmentation attributes."""
    from rankforge.operators.segments import search_profile

    return search_profile(train.unionByName(test, allowMissingColumns=True))


def search_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-scaled, sentinel-filled attributes of each search's first line."""
    train, test = logs(spark, base_dir)
    return search_profile_frame(train, test)


_PROFILE_EXPRS = {
    "srch_length_of_stay": "ln(1 + srch_length_of_stay)",
    "srch_booking_window": "ln(1 + srch_booking_window)",
    "srch_room_count": "srch_room_count::DOUBLE",
    "is_family": "CASE WHEN srch_children_count > 0 THEN 1 ELSE 0 END",
    "is_solo": "CASE WHEN srch_adults_count = 1 AND srch_children_count = 0 THEN 1 ELSE 0 END",
    "is_couple": "CASE WHEN srch_adults_count = 2 AND srch_children_count = 0 THEN 1 ELSE 0 END",
    "is_group": "CASE WHEN srch_adults_count > 2 THEN 1 ELSE 0 END",
    "total_people": "ln(1 + srch_adults_count + srch_children_count)",
    "people_per_room": "ln(1 + (srch_adults_count + srch_children_count)::DOUBLE"
    " / (CASE WHEN srch_room_count = 0 THEN 1 ELSE srch_room_count END))",
    "is_long_stay": "CASE WHEN srch_length_of_stay >= 4 THEN 1 ELSE 0 END",
    "is_weekend_trip": "srch_saturday_night_bool",
    "is_last_minute": "CASE WHEN srch_booking_window <= 3 THEN 1 ELSE 0 END",
    "is_planned": "CASE WHEN srch_booking_window > 14 THEN 1 ELSE 0 END",
    "has_hist_star": "CASE WHEN visitor_hist_starrating IS NOT NULL THEN 1 ELSE 0 END",
    "is_high_end_user": "CASE WHEN visitor_hist_starrating >= 4 THEN 1 ELSE 0 END",
    "same_country": "CASE WHEN visitor_location_country_id = prop_country_id THEN 1 ELSE 0 END",
    "search_month": "month(date_time)",
    "search_day": "isodow(date_time) - 1",
    "search_hour": "hour(date_time)",
}

SEARCH_PROFILE_SQL = f"""
WITH firsts AS (
  SELECT * FROM {_BOTH} QUALIFY row_number() OVER (PARTITION BY srch_id ORDER BY row_id) = 1
), raw AS (
  SELECT srch_id, {", ".join(f"({e})::DOUBLE AS {n}" for n, e in _PROFILE_EXPRS.items())} FROM firsts
)
SELECT srch_id, {", ".join(f"CASE WHEN {n} IS NULL OR isnan({n}) OR isinf({n}) THEN -999.0 ELSE {n} END AS {n}" for n in _PROFILE_EXPRS)}
FROM raw
"""


def union_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both logs stacked by name with ``is_train`` 1 for labelled rows."""
    from rankforge.operators.cleaning import tagged_union

    train, test = logs(spark, base_dir)
    return tagged_union(train, test)


UNION_TRAIN_TEST_SQL = """
SELECT *, 1 AS is_train FROM search_log
UNION ALL BY NAME
SELECT *, 0 AS is_train FROM test_log
"""


def booked_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows that ended in a booking."""
    from rankforge.operators.aggregates import booked

    train, _ = logs(spark, base_dir)
    return booked(train).select("row_id", "srch_id", "prop_id", "srch_destination_id", "gross_bookings_usd")


BOOKED_ROWS_SQL = """
SELECT row_id, srch_id, prop_id, srch_destination_id, gross_bookings_usd
FROM search_log WHERE booking_bool = 1
"""


def fill_missing_sentinel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and non-finite model inputs replaced by -999."""
    from rankforge.operators.cleaning import SENTINEL_COLUMNS
    from rankforge.operators.cleaning import fill_missing_sentinel as fill

    return fill(stacked(spark, base_dir)).select("row_id", *SENTINEL_COLUMNS)


def _fill_sql(c: str, is_double: bool) -> str:
    if is_double:
        return f"CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN -999.0 ELSE {c} END AS {c}"
    return f"coalesce({c}, -999)::INT AS {c}"


_SENTINEL_DOUBLES = [
    "visitor_hist_starrating",
    "visitor_hist_adr_usd",
    "prop_review_score",
    "prop_location_score2",
]
FILL_MISSING_SENTINEL_SQL = f"""
SELECT row_id,
  {", ".join(_fill_sql(c, True) for c in _SENTINEL_DOUBLES)},
  {_fill_sql("promotion_flag", False)},
  {_fill_sql("srch_query_affinity_score", True)},
  {_fill_sql("orig_destination_distance", True)},
  {", ".join(_fill_sql(c, False) for c in _COMP)}
FROM {_BOTH}
"""


def cap_price_at_p99(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices of both logs clipped at the labelled log's 99th percentile, with flags.

    The number of capped rows per log is logged.
    """
    from rankforge.operators.cleaning import cap_price_at_quantile
    from rankforge.plans.common import report

    train, test = logs(spark, base_dir)
    _, capped, counts = cap_price_at_quantile(train, {"test": test})
    report("capped rows per log", counts)
    parts = [
        df.select("row_id", F.lit(name).alias("source"), "price_usd", "price_usd_was_capped")
        for name, df in capped.items()
    ]
    return parts[0].unionByName(parts[1])


CAP_PRICE_AT_P99_SQL = """
WITH c AS (SELECT quantile_cont(price_usd, 0.99) AS cap FROM search_log)
SELECT row_id, 'train' AS source, CASE WHEN price_usd > cap THEN cap ELSE price_usd END AS price_usd,
  CASE WHEN price_usd > cap THEN 1 ELSE 0 END AS price_usd_was_capped FROM search_log, c
UNION ALL
SELECT row_id, 'test' AS source, CASE WHEN price_usd > cap THEN cap ELSE price_usd END AS price_usd,
  CASE WHEN price_usd > cap THEN 1 ELSE 0 END AS price_usd_was_capped FROM test_log, c
"""


def duplicate_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines equal to an earlier line of the same log in every column but row_id."""
    from rankforge.operators.cleaning import repeated_lines

    train, test = logs(spark, base_dir)
    a = repeated_lines(train).select(F.lit("train").alias("source"), "row_id", "first_row_id")
    b = repeated_lines(test).select(F.lit("test").alias("source"), "row_id", "first_row_id")
    return a.unionByName(b)


def _dup_sql(table: str, source: str, cols: list[str]) -> str:
    part = ", ".join(cols)
    return f"""
SELECT '{source}' AS source, row_id, first_row_id FROM (
  SELECT row_id, min(row_id) OVER (PARTITION BY {part}) AS first_row_id FROM {table}
) WHERE row_id <> first_row_id"""


def _duplicate_sql() -> str:
    from rankforge.sources.logs import TEST_SCHEMA, TRAIN_SCHEMA

    tr = [f.name for f in TRAIN_SCHEMA.fields if f.name != "row_id"]
    te = [f.name for f in TEST_SCHEMA.fields if f.name != "row_id"]
    return _dup_sql("search_log", "train", tr) + "\nUNION ALL" + _dup_sql("test_log", "test", te)


DUPLICATE_LINE_REPORT_SQL = _duplicate_sql()
