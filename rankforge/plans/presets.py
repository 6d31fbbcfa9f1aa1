"""Named feature sets and ranker settings of the three ranking pipelines."""

from __future__ import annotations

# The 49 model features of the validation pipeline, in model order:
# hotel attributes, hotel encodings, search-relative price/star/review,
# competitor summary, visitor context and basic engineered features.
VALIDATION_FEATURES = [
    "price_usd",
    "prop_starrating",
    "prop_review_score",
    "prop_location_score1",
    "prop_location_score2",
    "prop_log_historical_price",
    "prop_brand_bool",
    "promotion_flag",
    "hotel_booking_rate",
    "hotel_click_rate",
    "hotel_avg_position",
    "hotel_n_appearances",
    "hotel_avg_gross_usd",
    "price_pct_rank",
    "price_usd_diff",
    "price_usd_zscore",
    "price_per_night",
    "price_per_person",
    "prop_starrating_diff",
    "prop_starrating_zscore",
    "prop_review_score_diff",
    "prop_review_score_zscore",
    "comp_n_available",
    "comp_n_cheaper",
    "comp_n_more_expensive",
    "comp_n_same",
    "comp_rate_mean",
    "comp_wins",
    "comp_win_rate",
    "visitor_location_country_id",
    "srch_query_affinity_score",
    "orig_destination_distance",
    "star_pref_delta",
    "same_country",
    "log_price",
    "quality_score",
    "prop_country_id",
    "search_month",
    "search_day",
    "search_hour",
    "total_people",
    "is_family",
    "is_solo",
    "is_couple",
    "is_group",
    "people_per_room",
    "is_long_stay",
    "is_last_minute",
    "is_planned",
]

N_FACTORS = 20

# The submission pipeline adds the destination-hotel factor dot product and
# the 20 per-factor products: 70 features.
SUBMISSION_FEATURES = (
    VALIDATION_FEATURES
    + ["svd_dot_product"]
    + [f"svd_interact_{i}" for i in range(N_FACTORS)]
)

# Columns never used as automatic model features: ids, time, outcomes, and
# row_id, which encodes list position.
AUTO_FEATURE_DENY = [
    "srch_id",
    "date_time",
    "prop_id",
    "position",
    "click_bool",
    "booking_bool",
    "gross_bookings_usd",
    "relevance",
    "row_id",
]

# Ranker settings tuned for the validation and submission pipelines.
TUNED_RANKER = {
    "max_rounds": 1244,
    "learning_rate": 0.01536,
    "max_depth": 7,
    "max_leaves": 229,
    "min_leaf_rows": 72,
    "min_split_gain": 1.879,
    "l1": 9.8e-6,
    "l2": 0.618,
    "feature_fraction": 0.616,
    "row_fraction": 1.0,
    "seed": 42,
}

# Ranker settings of the notebook variant.
NOTEBOOK_RANKER = {
    "max_rounds": 3000,
    "learning_rate": 0.02,
    "max_depth": None,
    "max_leaves": 127,
    "min_leaf_rows": 50,
    "min_split_gain": 0.0,
    "l1": 0.05,
    "l2": 1.5,
    "feature_fraction": 0.8,
    "row_fraction": 0.8,
    "seed": 42,
}
