"""Smoothed target encodings of hotels and destinations.

``smooth(s, n, prior) = (s + 30 prior) / (n + 30)``. For labelled rows the
encodings leave out the row's whole search: a key's total minus the part that
comes from the row's own search, written as subtraction so no row is ever
joined to "all other searches". Unlabelled rows look up profiles fitted on all
labelled rows and fall back hotel -> destination -> global.

Plan shape: one aggregation by hotel and destination (combined map-side, safe for
hot keys) is written once; key totals, modes and the global priors all come from
it. Totals are joined back by key, where adaptive execution broadcasts them when
their measured size is small. Search parts are windows over the search; they come
after the joins and so share one exchange with any further windows over it. The
priors are applied as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.functions.columns import numeric_text, smooth
from rankforge.operators.aggregates import destination_revenue_stats, modal_part, outcome_parts, total_parts
from rankforge.session import scratch_path


def prior_values(parts: DataFrame) -> dict[str, float | None]:
    """The global priors as numbers, from the outcome parts of a labelled log."""
    means = {
        "global_position_avg": ("position_sum", "n_position"),
        "global_booking_rate": ("bookings", "n_rows"),
        "global_click_rate": ("clicks", "n_rows"),
        "global_avg_revenue": ("gross_sum", "n_gross"),
    }
    return parts.agg(*[F.try_divide(F.sum(total), F.sum(n)).alias(name) for name, (total, n) in means.items()]).first().asDict()


def written_parts(search_log: DataFrame) -> DataFrame:
    """``outcome_parts`` in the shared folder: several encodings of a log then scan the log once for all their totals."""
    path = scratch_path(search_log.sparkSession, "outcome_parts")
    outcome_parts(search_log).write.parquet(path)
    return search_log.sparkSession.read.parquet(path)


def _with_priors(df: DataFrame, priors: DataFrame | dict) -> DataFrame:
    """Attach the global priors to every row as literals (computed once, never joined)."""
    values = priors if isinstance(priors, dict) else priors.collect()[0].asDict()
    return df.withColumns({k: F.lit(v).cast("double") for k, v in values.items()})


def destination_profile(parts: DataFrame, priors: dict) -> DataFrame:
    """Smoothed booking and click rates per destination from all labelled rows."""
    totals = total_parts(parts, "srch_destination_id", ["n_rows", "bookings", "clicks"])
    t = _with_priors(totals, priors)
    return t.select(
        "srch_destination_id",
        smooth(F.col("bookings"), F.col("n_rows"), F.col("global_booking_rate")).alias("dest_booking_rate"),
        smooth(F.col("clicks"), F.col("n_rows"), F.col("global_click_rate")).alias("dest_click_rate"),
    )


def attach_totals(rows: DataFrame, parts: DataFrame, destinations: bool = True) -> DataFrame:
    """Labelled rows with the totals of their hotel and, if asked for, of their destination.

    The few destinations are written first: their size then decides the join before any row is moved.
    """
    if destinations:
        path = scratch_path(rows.sparkSession, "destination_totals")
        total_parts(parts, "srch_destination_id", ["n_rows", "bookings", "clicks"]).select(
            "srch_destination_id",
            F.col("n_rows").alias("d_n"),
            F.col("bookings").alias("d_b"),
            F.col("clicks").alias("d_c"),
        ).write.parquet(path)
        rows = rows.join(rows.sparkSession.read.parquet(path), "srch_destination_id", "left")
    hotel = total_parts(parts, "prop_id", ["n_rows", "bookings", "clicks", "position_sum", "gross_sum", "n_gross"])
    names = {"n_rows": "h_n", "bookings": "h_b", "clicks": "h_c", "position_sum": "h_p", "gross_sum": "h_g", "n_gross": "h_m"}
    return rows.join(hotel.withColumnsRenamed(names), "prop_id", "left")


def _destination_rates(rows: DataFrame, priors: dict, by: tuple[str, ...] = ()) -> DataFrame:
    """Leave-one-search-out rates of the destination, from its totals and the search's part in them."""
    ds = Window.partitionBy("srch_id", "srch_destination_id", *by)
    n = F.col("d_n") - F.count(F.lit(1)).over(ds)
    left = {name: F.col(total) - F.sum(F.col(flag).cast("long")).over(ds)
            for name, total, flag in (("booking", "d_b", "booking_bool"), ("click", "d_c", "click_bool"))}
    return rows.withColumns(
        {f"dest_{name}_rate": smooth(x, n, F.lit(priors[f"global_{name}_rate"]).cast("double")) for name, x in left.items()}
    )


def _hotel_rates(rows: DataFrame, priors: dict, by: tuple[str, ...] = ()) -> DataFrame:
    """Leave-one-search-out rates, position and appearances of the hotel; the rates' priors are the destination's."""
    hs = Window.partitionBy("srch_id", "prop_id", *by)
    n = F.col("h_n") - F.count(F.lit(1)).over(hs)
    position = F.coalesce(F.sum(numeric_text("position")).over(hs), F.lit(0.0))
    return rows.withColumns(
        {
            "hotel_booking_rate": smooth(
                F.col("h_b") - F.sum(F.col("booking_bool").cast("long")).over(hs), n, F.col("dest_booking_rate")
            ),
            "hotel_click_rate": smooth(
                F.col("h_c") - F.sum(F.col("click_bool").cast("long")).over(hs), n, F.col("dest_click_rate")
            ),
            "hotel_avg_position": smooth(F.col("h_p") - position, n, F.lit(priors["global_position_avg"]).cast("double")),
            "hotel_n_appearances": n.cast("long"),
        }
    )


def _hotel_revenue(rows: DataFrame, priors: dict, by: tuple[str, ...] = ()) -> DataFrame:
    """Leave-one-search-out revenue per booking and total revenue of the hotel."""
    hs = Window.partitionBy("srch_id", "prop_id", *by)
    gross = F.when(F.col("booking_bool") == 1, F.col("gross_bookings_usd"))
    g = F.coalesce(F.col("h_g"), F.lit(0.0)) - F.coalesce(F.sum(gross).over(hs), F.lit(0.0))
    m = F.coalesce(F.col("h_m"), F.lit(0)) - F.count(gross).over(hs)
    prior = F.lit(priors["global_avg_revenue"]).cast("double")
    return rows.withColumns({"hotel_avg_gross_usd": smooth(g, m, prior), "hotel_total_gross_usd": g})


def leave_out_searches(rows: DataFrame, priors: dict, by: tuple[str, ...] = ()) -> DataFrame:
    """Hotel and revenue encodings of rows with ``attach_totals``, without the part of each row's own search.

    Rows of one search that differ in the columns ``by`` count as different searches.
    """
    rows = _hotel_revenue(_hotel_rates(_destination_rates(rows, priors, by), priors, by), priors, by)
    return rows.drop("d_n", "d_b", "d_c", "h_n", "h_b", "h_c", "h_p", "h_g", "h_m", "dest_booking_rate", "dest_click_rate")


def loo_destination_rates(search_log: DataFrame) -> DataFrame:
    """Leave-one-search-out smoothed rates of each labelled row's destination."""
    parts = written_parts(search_log)
    rates = _destination_rates(attach_totals(search_log, parts), prior_values(parts))
    return rates.select("row_id", "dest_booking_rate", "dest_click_rate")


def loo_hotel_encodings(search_log: DataFrame) -> DataFrame:
    """Leave-one-search-out hotel booking rate, click rate, mean position and appearances.

    The rate prior is the row's own leave-one-search-out destination rate; the
    position prior is the global mean position.
    """
    parts = written_parts(search_log)
    priors = prior_values(parts)
    rates = _hotel_rates(_destination_rates(attach_totals(search_log, parts), priors), priors)
    return rates.select("row_id", "hotel_booking_rate", "hotel_click_rate", "hotel_avg_position", "hotel_n_appearances")


def hotel_profile(parts: DataFrame, priors: dict, dest: DataFrame) -> DataFrame:
    """Per-hotel smoothed rates from all labelled rows, shrunk to the modal destination."""
    modal = modal_part(parts, "n_rows", "__modal")
    totals = total_parts(parts, "prop_id", ["n_rows", "bookings", "clicks", "position_sum"])
    j = (
        totals.join(modal, "prop_id", "left")
        .join(dest.withColumnRenamed("srch_destination_id", "__modal"), "__modal", "left")
    )
    j = _with_priors(j, priors)
    n = F.col("n_rows")
    return j.select(
        "prop_id",
        smooth(F.col("bookings"), n, F.col("dest_booking_rate")).alias("hotel_booking_rate"),
        smooth(F.col("clicks"), n, F.col("dest_click_rate")).alias("hotel_click_rate"),
        smooth(F.col("position_sum"), n, F.col("global_position_avg")).alias("hotel_avg_position"),
        n.cast("long").alias("hotel_n_appearances"),
    )


@dataclass
class RowEncoder:
    """Hotel and revenue encodings for new rows: what they take from the labelled log, as tables and numbers."""

    priors: dict[str, float | None]
    destinations: DataFrame
    hotels: DataFrame
    revenue: DataFrame

    def encode(self, rows: DataFrame) -> DataFrame:
        """The input columns, the four hotel encodings and the revenue encodings."""
        rows = attach_hotels(rows, self.priors, self.destinations, self.hotels)
        return attach_revenue(rows, self.priors, self.revenue)

    def save(self, path: str) -> None:
        """Write the tables to a new folder."""
        self.destinations.write.parquet(f"{path}/destinations")
        self.hotels.write.parquet(f"{path}/hotels")
        self.revenue.write.parquet(f"{path}/revenue")
        schema = ", ".join(f"{name} double" for name in self.priors)
        self.destinations.sparkSession.createDataFrame([tuple(self.priors.values())], schema).write.parquet(f"{path}/priors")

    @staticmethod
    def load(spark: SparkSession, path: str) -> RowEncoder:
        tables = (spark.read.parquet(f"{path}/{name}") for name in ("destinations", "hotels", "revenue"))
        return RowEncoder(spark.read.parquet(f"{path}/priors").first().asDict(), *tables)


def fit_row_encoder(search_log: DataFrame, parts: DataFrame | None = None) -> RowEncoder:
    """Learn the encodings of new rows from a labelled log, or from its outcome parts if they are known already."""
    parts = parts if parts is not None else written_parts(search_log)
    priors = prior_values(parts)
    destinations = destination_profile(parts, priors)
    hotels = hotel_profile(parts, priors, destinations)
    return RowEncoder(priors, destinations, hotels, hotel_revenue_profile(search_log, parts, priors))


def attach_hotels(
    rows: DataFrame, priors: dict, destinations: DataFrame, hotels: DataFrame, keep_destination: bool = False
) -> DataFrame:
    """Add the hotel encodings to new rows: the hotel's, else its destination's rates, else the priors."""
    shown = {name: value for name, value in priors.items() if name != "global_avg_revenue"}
    j = rows.join(hotels, "prop_id", "left").join(destinations, "srch_destination_id", "left")
    j = _with_priors(j, shown)
    out = j.withColumns(
        {
            "hotel_booking_rate": F.coalesce("hotel_booking_rate", "dest_booking_rate", "global_booking_rate"),
            "hotel_click_rate": F.coalesce("hotel_click_rate", "dest_click_rate", "global_click_rate"),
            "hotel_avg_position": F.coalesce("hotel_avg_position", "global_position_avg"),
            "hotel_n_appearances": F.coalesce("hotel_n_appearances", F.lit(0).cast("long")),
        }
    )
    return out.drop(*shown, *([] if keep_destination else ["dest_booking_rate", "dest_click_rate"]))


def encode_hotels(
    rows: DataFrame, search_log: DataFrame, keep_destination: bool = False
) -> DataFrame:
    """Attach hotel profiles to new rows with hotel -> destination -> global fallbacks.

    Returns the input columns plus the four hotel encodings.
    """
    parts = written_parts(search_log)
    priors = prior_values(parts)
    dest = destination_profile(parts, priors)
    return attach_hotels(rows, priors, dest, hotel_profile(parts, priors, dest), keep_destination)


def encode_test_hotels(search_log: DataFrame, test_log: DataFrame) -> DataFrame:
    out = encode_hotels(test_log.select("row_id", "prop_id", "srch_destination_id"), search_log)
    return out.select("row_id", "hotel_booking_rate", "hotel_click_rate", "hotel_avg_position", "hotel_n_appearances")


def loo_hotel_revenue(search_log: DataFrame) -> DataFrame:
    """Leave-one-search-out smoothed revenue per booking and total revenue of the row's hotel."""
    parts = written_parts(search_log)
    revenue = _hotel_revenue(attach_totals(search_log, parts, destinations=False), prior_values(parts))
    return revenue.select("row_id", "hotel_avg_gross_usd", "hotel_total_gross_usd")


def hotel_revenue_profile(search_log: DataFrame, parts: DataFrame | None = None, priors: dict | None = None) -> DataFrame:
    """Per booked hotel: smoothed revenue per booking, total revenue and the revenue
    statistics of its modal booked destination."""
    parts = parts if parts is not None else written_parts(search_log)
    known = priors if priors is not None else prior_values(parts)
    totals = total_parts(parts.where("n_booked > 0"), "prop_id", ["gross_sum", "n_gross"])
    modal = modal_part(parts, "n_booked", "srch_destination_id")
    stats = destination_revenue_stats(search_log)
    j = totals.join(modal, "prop_id", "left").join(stats, "srch_destination_id", "left")
    j = _with_priors(j, {"global_avg_revenue": known["global_avg_revenue"]})
    return j.select(
        "prop_id",
        smooth(F.col("gross_sum"), F.col("n_gross"), F.col("global_avg_revenue")).alias("hotel_avg_gross_usd"),
        F.col("gross_sum").alias("hotel_total_gross_usd"),
        "dest_avg_revenue",
        "dest_std_revenue",
    )


def attach_revenue(rows: DataFrame, priors: dict, revenue: DataFrame) -> DataFrame:
    """Add revenue profiles to new rows; never-booked hotels get the prior and 0."""
    j = _with_priors(rows.join(revenue, "prop_id", "left"), {"global_avg_revenue": priors["global_avg_revenue"]})
    return j.withColumns(
        {
            "hotel_avg_gross_usd": F.coalesce("hotel_avg_gross_usd", "global_avg_revenue"),
            "hotel_total_gross_usd": F.coalesce("hotel_total_gross_usd", F.lit(0.0)),
        }
    ).drop("global_avg_revenue")


def encode_revenue(rows: DataFrame, search_log: DataFrame) -> DataFrame:
    """Attach revenue profiles of a labelled log to new rows."""
    parts = written_parts(search_log)
    priors = prior_values(parts)
    return attach_revenue(rows, priors, hotel_revenue_profile(search_log, parts, priors))


def encode_test_revenue(search_log: DataFrame, test_log: DataFrame) -> DataFrame:
    out = encode_revenue(test_log.select("row_id", "prop_id"), search_log)
    return out.select("row_id", "hotel_avg_gross_usd", "hotel_total_gross_usd", "dest_avg_revenue", "dest_std_revenue")


def plain_rate_encoding(
    search_log: DataFrame,
    logs: dict[str, DataFrame],
    hotel_fill_quantile: float = 0.25,
    country_fill_quantile: float = 0.5,
) -> dict[str, DataFrame]:
    """Attach unsmoothed hotel and country statistics to each log.

    Missing hotel rates take the given quantile of that column over the filled
    log's own rows, and missing country rates its median; other hotel
    statistics stay missing. Statistics include each labelled row's own label.
    """
    from rankforge.operators.aggregates import country_stats, property_stats
    from rankforge.operators.quantiles import exact_quantiles

    props = property_stats(search_log)
    countries = country_stats(search_log)
    out = {}
    for name, rows in logs.items():
        j = rows.join(props, "prop_id", "left").join(countries, "prop_country_id", "left")
        wanted = {
            "prop_click_rate": hotel_fill_quantile,
            "prop_book_rate": hotel_fill_quantile,
            "country_book_rate": country_fill_quantile,
            "country_click_rate": country_fill_quantile,
        }
        probs = sorted(set(wanted.values()))
        long = j.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in wanted])
            ).alias("s")
        ).select("s.column", "s.v")
        got = exact_quantiles(long, "v", probs, keys=["column"])
        fills = {
            c: (got[(c,)][probs.index(q)] if (c,) in got else None) for c, q in wanted.items()
        }
        out[name] = j.withColumns(
            {c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in fills.items()}
        )
    return out
