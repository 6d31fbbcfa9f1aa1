"""Row-level features of impressions: calendar, party, trip, visitor, price, quality,
competitors and hotel personas.

Every function adds columns with one ``withColumns`` of built-in expressions, so
a chain of them compiles into one code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.functions.columns import flag, numeric_text
from rankforge.sources.logs import COMPETITOR_RATES


def add_date_parts(df: DataFrame, ts: str = "date_time") -> DataFrame:
    """search_month (1-12), search_day (Monday = 0) and search_hour of a zone-less time."""
    t = F.col(ts)
    return df.withColumns(
        {
            "search_month": F.month(t),
            "search_day": F.weekday(t),
            "search_hour": F.hour(t),
        }
    )


def add_party_features(df: DataFrame) -> DataFrame:
    """Party size, family/solo/couple/group flags and people per room (0 rooms read as 1)."""
    a = F.col("srch_adults_count")
    k = F.col("srch_children_count")
    rooms = F.col("srch_room_count")
    total = a + k
    return df.withColumns(
        {
            "total_people": total,
            "is_family": flag(k > 0),
            "is_solo": flag((a == 1) & (k == 0)),
            "is_couple": flag((a == 2) & (k == 0)),
            "is_group": flag(a > 2),
            "people_per_room": total.cast("double")
            / F.when(rooms == 0, F.lit(1)).otherwise(rooms).cast("double"),
        }
    )


def add_trip_features(df: DataFrame) -> DataFrame:
    """Long stay, weekend, last-minute and planned flags, log-scaled window and stay."""
    stay = F.col("srch_length_of_stay")
    window = F.col("srch_booking_window")
    return df.withColumns(
        {
            "is_long_stay": flag(stay >= 4),
            "is_weekend_trip": F.col("srch_saturday_night_bool"),
            "is_last_minute": flag(window <= 3),
            "is_planned": flag(window > 14),
            "log_booking_win": F.log1p(window.cast("double")),
            "log_length_stay": F.log1p(stay.cast("double")),
        }
    )


def add_visitor_history(df: DataFrame) -> DataFrame:
    """History flags, high-end visitor and the hotel's gaps to the visitor's history."""
    hs = F.col("visitor_hist_starrating")
    hp = F.col("visitor_hist_adr_usd")
    return df.withColumns(
        {
            "has_hist_star": flag(hs.isNotNull()),
            "has_hist_price": flag(hp.isNotNull()),
            "is_high_end_user": flag(hs >= 4),
            "star_pref_delta": F.col("prop_starrating").cast("double") - hs,
            "price_pref_delta": F.col("price_usd") - hp,
        }
    )


def add_same_country(df: DataFrame) -> DataFrame:
    """1 where the visitor's country is the hotel's country."""
    return df.withColumn(
        "same_country", flag(F.col("visitor_location_country_id") == F.col("prop_country_id"))
    )


def add_price_features(df: DataFrame, per_person_divisor: str = "adults") -> DataFrame:
    """log_price, price_per_night (nights at least 1) and price_per_person.

    ``per_person_divisor="adults"`` divides by max(adults, 1); ``"people"``
    divides by adults + children with 0 read as 1, the notebook's formula.
    """
    price = F.col("price_usd")
    nights = F.col("srch_length_of_stay")
    if per_person_divisor == "adults":
        adults = F.col("srch_adults_count")
        persons = F.when(adults < 1, F.lit(1)).otherwise(adults)
    elif per_person_divisor == "people":
        people = F.col("srch_adults_count") + F.col("srch_children_count")
        persons = F.when(people == 0, F.lit(1)).otherwise(people)
    else:
        raise ValueError(f"unknown divisor {per_person_divisor!r}")
    return df.withColumns(
        {
            "log_price": F.log1p(price),
            "price_per_night": price / F.when(nights < 1, F.lit(1)).otherwise(nights).cast("double"),
            "price_per_person": price / persons.cast("double"),
        }
    )


def add_quality_features(df: DataFrame) -> DataFrame:
    """quality_score = 0.4 stars + 0.6 review; has_promotion with missing as 0."""
    return df.withColumns(
        {
            "quality_score": F.lit(0.4) * F.col("prop_starrating").cast("double")
            + F.lit(0.6) * F.col("prop_review_score"),
            "has_promotion": F.coalesce(F.col("promotion_flag"), F.lit(0)),
        }
    )


def add_log_position(df: DataFrame, labelled: bool) -> DataFrame:
    """ln(1 + position) on labelled rows, 0 on unlabelled rows. Leaks the label."""
    if labelled:
        value = F.log1p(numeric_text("position"))
    else:
        value = F.lit(0.0)
    return df.withColumn("log_position", value)


def competitor_summary_columns(rates: list[str] = COMPETITOR_RATES) -> dict[str, Column]:
    """Counts and mean of competitor comparisons (+1 we are cheaper, 0 same, -1 dearer)."""
    values = [F.col(r) for r in rates]

    def count_of(pred):
        return sum((F.when(pred(v), F.lit(1)).otherwise(F.lit(0)) for v in values), F.lit(0))

    available = count_of(lambda v: v.isNotNull())
    cheaper = count_of(lambda v: v == 1)
    dearer = count_of(lambda v: v == -1)
    same = count_of(lambda v: v == 0)
    total = sum((F.coalesce(v, F.lit(0)) for v in values), F.lit(0))
    return {
        "comp_n_available": available,
        "comp_n_cheaper": cheaper,
        "comp_n_more_expensive": dearer,
        "comp_n_same": same,
        "comp_rate_mean": F.when(available > 0, total.cast("double") / available.cast("double")),
        "comp_wins": flag(cheaper > dearer),
        "comp_win_rate": F.when(available > 0, cheaper.cast("double") / available.cast("double"))
        .otherwise(F.lit(0.0)),
    }


def add_competitor_summary(df: DataFrame, rates: list[str] = COMPETITOR_RATES) -> DataFrame:
    return df.withColumns(competitor_summary_columns(rates))


def hotel_persona_columns(location_p80: Column | float) -> dict[str, Column]:
    """Budget, posh, mid-scale, boutique, well-located and discounted hotel flags.

    ``location_p80`` is the 80th percentile of ``prop_location_score2`` over the
    labelled log. A comparison with a missing value is false.
    """
    stars = F.col("prop_starrating")
    review = F.col("prop_review_score")
    p80 = location_p80 if isinstance(location_p80, Column) else F.lit(location_p80)

    def known(pred):
        return F.coalesce(pred, F.lit(False))

    return {
        "is_budget_hotel": known(stars <= 2),
        "is_posh_hotel": known((stars >= 4) & (review >= 4.0)),
        "is_mid_scale_hotel": known(stars == 3),
        "is_boutique_hotel": known((F.col("prop_brand_bool") == 0) & (review >= 4.5)),
        "is_well_located_hotel": known(F.col("prop_location_score2") > p80),
        "is_discounted_hotel": known(F.col("promotion_flag") == 1),
    }


def add_row_features(df: DataFrame, per_person_divisor: str = "adults") -> DataFrame:
    """All row-level features of the validation feature set in one projection."""
    out = add_date_parts(df)
    out = add_party_features(out)
    out = add_trip_features(out)
    out = add_visitor_history(out)
    out = add_same_country(out)
    out = add_price_features(out, per_person_divisor)
    out = add_quality_features(out)
    return add_competitor_summary(out)
