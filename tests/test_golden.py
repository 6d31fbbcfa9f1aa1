"""Small hand-built inputs with known answers: ties, nulls, one-row searches and
each cold-start tier."""

from __future__ import annotations

import datetime
import math

import pytest

from rankforge.operators import encoding as enc
from rankforge.operators import features as feat
from rankforge.operators.aggregates import modal_value
from rankforge.operators.cleaning import cap_price_at_quantile
from rankforge.operators.quantiles import exact_quantiles
from rankforge.sources.logs import TRAIN_SCHEMA

# Three made-up searches: (srch_id, destination, prop_id, position, click, booking, gross).
ENCODING_ROWS = [
    (1, 10, 100, "1", 1, 1, 200.0),
    (1, 10, 101, "2", 0, 0, None),
    (2, 10, 100, "2", 1, 0, None),
    (2, 10, 101, "1", 0, 0, None),
    (3, 20, 100, "1", 0, 0, None),
    (3, 20, 102, "2", 1, 1, 400.0),
]


def _log(spark, rows):
    base = {f.name: None for f in TRAIN_SCHEMA.fields}
    out = []
    for i, (s, d, p, pos, c, b, g) in enumerate(rows):
        r = dict(base)
        r.update(row_id=i + 1, srch_id=s, srch_destination_id=d, prop_id=p, position=pos, click_bool=c,
                 booking_bool=b, gross_bookings_usd=g, price_usd=100.0, date_time=datetime.datetime(2013, 1, 1))
        out.append(tuple(r[f.name] for f in TRAIN_SCHEMA.fields))
    return spark.createDataFrame(out, TRAIN_SCHEMA)


def test_loo_hotel_encodings_golden(spark):
    df = _log(spark, ENCODING_ROWS)
    got = {r["row_id"]: r for r in enc.loo_hotel_encodings(df).collect()}
    assert got[1]["hotel_booking_rate"] == pytest.approx(0.292969, abs=1e-6)
    assert got[1]["hotel_avg_position"] == pytest.approx(1.5)
    assert got[1]["hotel_n_appearances"] == 2
    assert got[3]["hotel_booking_rate"] == pytest.approx(0.353516, abs=1e-6)
    assert got[3]["hotel_avg_position"] == pytest.approx(1.46875)
    assert got[6]["hotel_booking_rate"] == pytest.approx(1 / 3, abs=1e-6)
    assert got[6]["hotel_n_appearances"] == 0
    rev = {r["row_id"]: r for r in enc.loo_hotel_revenue(df).collect()}
    assert rev[1]["hotel_avg_gross_usd"] == pytest.approx(300.0)
    assert rev[3]["hotel_avg_gross_usd"] == pytest.approx(296.774194, abs=1e-6)


def test_cold_start_tiers_golden(spark):
    df = _log(spark, ENCODING_ROWS)
    test = spark.createDataFrame(
        [(1, 9, 100, 55), (2, 9, 999, 20), (3, 9, 999, 77)], "row_id long, srch_id long, prop_id long, srch_destination_id long"
    )
    got = {r["row_id"]: r for r in enc.encode_hotels(test, df).collect()}
    assert got[1]["hotel_booking_rate"] == pytest.approx(0.324421, abs=1e-6)
    assert got[1]["hotel_avg_position"] == pytest.approx(1.484848, abs=1e-6)
    assert got[1]["hotel_n_appearances"] == 3
    assert got[2]["hotel_booking_rate"] == pytest.approx(0.34375, abs=1e-6)
    assert got[3]["hotel_booking_rate"] == pytest.approx(1 / 3, abs=1e-6)
    assert got[3]["hotel_avg_position"] == pytest.approx(1.5)
    assert got[3]["hotel_n_appearances"] == 0
    rev = {r["row_id"]: r for r in enc.encode_revenue(test, df).collect()}
    assert rev[1]["hotel_avg_gross_usd"] == pytest.approx(296.774194, abs=1e-6)
    assert rev[2]["hotel_avg_gross_usd"] == pytest.approx(300.0)
    assert rev[2]["hotel_total_gross_usd"] == 0.0


def test_competitor_golden(spark):
    schema = "row_id long, " + ", ".join(f"comp{i}_rate int" for i in range(1, 9))
    df = spark.createDataFrame([(1, 1, 1, -1, 0, None, None, None, None), (2, *([None] * 8))], schema)
    got = {r["row_id"]: r for r in feat.add_competitor_summary(df).collect()}
    a = got[1]
    assert (a["comp_n_available"], a["comp_n_cheaper"], a["comp_n_more_expensive"], a["comp_n_same"]) == (4, 2, 1, 1)
    assert a["comp_rate_mean"] == pytest.approx(0.25) and a["comp_wins"] == 1 and a["comp_win_rate"] == 0.5
    b = got[2]
    assert (b["comp_n_available"], b["comp_rate_mean"], b["comp_wins"], b["comp_win_rate"]) == (0, None, 0, 0.0)


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([(1, v) for v in (7, 7, 3, 3, 9)], "k long, v long")
    assert modal_value(df, "k", "v", "m").collect()[0]["m"] == 3


def test_cap_and_quartiles(spark):
    train = spark.createDataFrame([(i, float(i)) for i in range(1, 102)], "row_id long, price_usd double")
    test = spark.createDataFrame([(1, 100.0), (2, 250.0), (3, None)], "row_id long, price_usd double")
    cap, capped, counts = cap_price_at_quantile(train, {"test": test})
    assert cap == pytest.approx(100.0)
    rows = sorted(capped["test"].collect())
    assert [r["price_usd"] for r in rows] == [100.0, 100.0, None]
    assert [r["price_usd_was_capped"] for r in rows] == [0, 1, 0]
    q = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "v double")
    assert exact_quantiles(q, "v", [0.25, 0.5, 0.75])[()] == pytest.approx([1.75, 2.5, 3.25])


def test_date_parts_golden(spark):
    df = spark.createDataFrame([(datetime.datetime(2013, 4, 4, 8, 32, 15),)], "date_time timestamp_ntz")
    r = feat.add_date_parts(df).collect()[0]
    assert (r["search_month"], r["search_day"], r["search_hour"]) == (4, 3, 8)


def test_position_text_is_coerced(spark):
    from rankforge.functions.columns import numeric_text

    # Made-up position texts as they arrive in raw logs.
    df = spark.createDataFrame([("7",), ("7.0",), (" 7",), ("n/a",), ("NULL",), (None,), ("",)], "position string")
    got = [r[0] for r in df.select(numeric_text("position")).collect()]
    assert got == [7.0, 7.0, 7.0, None, None, None, None]


def test_exact_quantiles_scale_path(spark):
    """Many distinct values need several passes; results equal numpy."""
    import numpy as np

    vals = np.random.default_rng(3).lognormal(5, 2, size=20_000)
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(vals)], "v double, g int")
    got = exact_quantiles(df, "v", [0.25, 0.5, 0.8, 0.99], keys=["g"])
    for (g,), q in got.items():
        want = np.quantile(vals[np.arange(len(vals)) % 3 == g], [0.25, 0.5, 0.8, 0.99])
        assert q == pytest.approx(list(want), rel=1e-12)


@pytest.mark.parametrize("extra", [[math.inf], [-math.inf, 0.0, -0.0], []])
def test_exact_quantiles_of_extreme_values(spark, extra):
    """Values over 600 orders of magnitude, of both signs and infinite."""
    import numpy as np

    exponents = np.random.default_rng(4).uniform(-300, 300, 6000)
    vals = np.append(10.0**exponents * np.where(np.arange(6000) % 5, 1, -1), extra)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (math.nan,)], "v double")
    probs = [0.01, 0.2, 0.5, 0.9, 0.999]
    assert exact_quantiles(df, "v", probs)[()] == pytest.approx(np.quantile(vals, probs).tolist(), rel=1e-12)
    assert exact_quantiles(df, "v", [1.0])[()] == [max(vals)]
