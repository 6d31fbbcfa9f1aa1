"""Properties on generated logs: row counts kept, partitioning ignored, no label leakage."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rankforge.operators import encoding as enc
from rankforge.sources.logs import TRAIN_SCHEMA

# Generated searches: each row is (search, destination, hotel, position, click, booking).
row = st.tuples(
    st.integers(1, 6), st.integers(1, 3), st.integers(1, 5), st.integers(1, 9), st.booleans(), st.booleans()
)


def _frame(spark, rows):
    base = {f.name: None for f in TRAIN_SCHEMA.fields}
    out = []
    for i, (s, d, h, pos, c, b) in enumerate(rows):
        r = dict(base)
        r.update(
            row_id=i + 1, srch_id=s, srch_destination_id=d * 10, prop_id=h, position=str(pos),
            click_bool=int(c or b), booking_bool=int(b), gross_bookings_usd=100.0 * (i % 3) if b else None,
            price_usd=float(10 + i % 7), date_time=datetime.datetime(2013, 1, 1),
        )
        out.append(tuple(r[f.name] for f in TRAIN_SCHEMA.fields))
    return spark.createDataFrame(out, TRAIN_SCHEMA)


def _search_dest_consistent(rows):
    dest = {}
    fixed = []
    for s, d, h, pos, c, b in rows:
        dest.setdefault(s, d)
        fixed.append((s, dest[s], h, pos, c, b))
    return fixed


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=4, max_size=30))
def test_loo_ignores_own_labels_and_partitioning(spark, rows):
    rows = _search_dest_consistent(rows)
    df = _frame(spark, rows)
    a = {r["row_id"]: r for r in enc.loo_hotel_encodings(df).collect()}
    b = {r["row_id"]: r for r in enc.loo_hotel_encodings(df.repartition(3, "prop_id")).collect()}
    assert a.keys() == b.keys() == set(range(1, len(rows) + 1))
    for k in a:
        assert a[k]["hotel_booking_rate"] == pytest.approx(b[k]["hotel_booking_rate"], abs=1e-12)
    # Move one search's booking to another of its rows: global rates stay the same, so that
    # search's own encodings must not change.
    s0 = rows[0][0]
    idx = [i for i, r in enumerate(rows) if r[0] == s0]
    if len(idx) < 2 or rows[idx[0]][5] == rows[idx[1]][5]:
        return
    moved = list(rows)
    i, j = idx[0], idx[1]
    ri, rj = moved[i], moved[j]
    moved[i] = ri[:4] + (rj[4], rj[5])
    moved[j] = rj[:4] + (ri[4], ri[5])
    c = {r["row_id"]: r for r in enc.loo_hotel_encodings(_frame(spark, moved)).collect()}
    for k in idx:
        for col in ("hotel_booking_rate", "hotel_click_rate", "hotel_n_appearances"):
            assert c[k + 1][col] == pytest.approx(a[k + 1][col], abs=1e-12)
