"""Reports on rankings, typed columns and saved models, on small rows made for the tests."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rankforge.functions.columns import numeric_text
from rankforge.plans import ranking_jobs, report_jobs
from rankforge.sources.logs import read_log_csv


def test_only_decimal_numbers_are_read(spark):
    texts = ["7", "7.0", " 7", "7d", "7f", "0x1p3", "n/a", "", None, "1e2", ".5", "NaN"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(numeric_text("t")).collect()
    assert [r[0] for r in rows] == [7, 7, 7, None, None, None, None, None, None, 100, 0.5, None]


def test_position_bias_sums_to_valid_positions(spark, sf_small):
    rows = report_jobs.position_bias(spark, sf_small)
    place = numeric_text("position")
    log = spark.read.parquet(os.path.join(sf_small, "search_log.parquet"))
    assert rows.agg(F.sum("impressions")).first()[0] == log.where((place >= 1) & (place == F.floor(place))).count()
    assert {r[0] for r in rows.where("position = 1").select("relative_click_rate").collect()} == {1.0}


def test_hotels_beside_their_places_by_hand(spark, tmp_path):
    # Made-up lines: hotel, position, random list, clicked, booked. Place 1 draws a click in half the random lists, place 2 in a quarter.
    rows = [(9, "1", 1, 1, 0), (8, " 1", 1, 0, 0), (9, "2.0", 1, 1, 0), *[(8, "2", 1, 0, 0)] * 3]
    rows += [(7, "1", 0, 1, 1), (7, "2", 0, 0, 0), (7, "3", 0, 1, 1), (7, "n/a", 1, 1, 1)]
    columns = "prop_id long, position string, random_bool int, click_bool int, booking_bool int"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/search_log.parquet")
    found = {r.prop_id: r for r in report_jobs.position_adjusted_hotels(spark, str(tmp_path)).collect()}
    hotel = found[7]
    assert (hotel.impressions, hotel.clicks, hotel.bookings, hotel.expected_clicks, hotel.booking_ratio) == (2, 1, 1, 0.75, None)
    assert hotel.click_ratio == pytest.approx(4 / 3)
    assert sum(r.expected_clicks for r in found.values()) == pytest.approx(2 + 0.75)


def test_orderings_cover_the_same_searches(spark, sf_small):
    rows = report_jobs.compare_rankings(spark, sf_small).collect()
    assert {r.ordering for r in rows} == {"ranker", "hotel_rate", "price", "shown"}
    assert len({(r.list_type, r.n_searches, r.booked_searches) for r in rows}) == len({r.list_type for r in rows})
    assert all(0 <= r.ndcg_at_5 <= 1 for r in rows)


def write_log(spark, path, rows):
    """Made-up log lines: row, search, hotel, destination, time, clicked, booked."""
    columns = "row_id long, srch_id long, prop_id long, srch_destination_id long, date_time timestamp_ntz, click_bool int, booking_bool int"
    spark.createDataFrame(rows, columns).write.parquet(f"{path}/search_log.parquet")


def test_similar_hotels_by_hand(spark, tmp_path):
    day = datetime(2013, 1, 1)
    write_log(spark, tmp_path, [(1, 1, 1, 5, day, 1, 1), (2, 1, 2, 5, day, 1, 0), (3, 2, 1, 5, day, 1, 0), (4, 2, 3, 5, day, 0, 0)])
    found = {(r.prop_id, r.similar_prop_id): (r.similarity, r["rank"]) for r in report_jobs.similar_hotels(spark, str(tmp_path)).collect()}
    assert found == {(1, 2): (0.980580676, 1), (2, 1): (0.980580676, 1)}


def test_backtest_learns_from_the_past_only(spark, tmp_path):
    january, february, march = (datetime(2013, month, 3) for month in (1, 2, 3))
    rows = [(i, i, 1 + i % 2, 5, january, i % 2, i % 2) for i in range(1, 41)]  # hotel 2 is always booked, hotel 1 never
    rows += [(101, 50, 1, 5, february, 0, 0), (102, 50, 2, 5, february, 1, 1), (103, 50, 9, 5, february, 0, 0)]
    write_log(spark, tmp_path / "a", rows)
    write_log(spark, tmp_path / "b", [*rows, (201, 60, 1, 5, march, 1, 1)])
    first = report_jobs.monthly_backtest(spark, str(tmp_path / "a")).collect()
    assert [(str(r.month), r.n_searches, round(r.unseen_hotel_share, 6), r.ndcg_at_5) for r in first] == [("2013-02-01", 1, 0.333333, 1.0)]
    later = {r.month: r for r in report_jobs.monthly_backtest(spark, str(tmp_path / "b")).collect()}
    assert later[first[0].month] == first[0] and len(later) == 2


def test_one_large_csv_file_is_read_in_pieces(spark, sf_small, tmp_path):
    log = spark.read.parquet(f"{sf_small}/search_log.parquet").limit(2000)
    whole, broken = log.withColumn("position", F.lit('4, "a"')), log.withColumn("position", F.lit('4,\n"a"'))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        for name, rows, pieces in (("whole", whole, True), ("broken", broken, False)):
            rows.coalesce(1).write.csv(f"{tmp_path}/{name}", header=True, nullValue="NULL", escape='"')
            got = read_log_csv(spark, f"{tmp_path}/{name}")
            assert (got.rdd.getNumPartitions() > 1) == pieces
            assert got.count() == 2000
            assert got.select("row_id", "position").exceptAll(rows.select("row_id", "position")).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_tuning_names_one_best_setting(spark, sf_small, tmp_path):
    rows = ranking_jobs.tune_ranker(spark, sf_small, [(2, 0.3), (3, 0.3)], f"{tmp_path}/best").collect()
    best = [r for r in rows if r.is_best]
    assert [(r.max_depth, r.learning_rate) for r in rows] == [(2, 0.3), (3, 0.3)] and len(best) == 1
    assert best[0].ndcg_at_5 == max(r.ndcg_at_5 for r in rows) and all(r.best_round >= 1 for r in rows)
    assert spark.read.json(f"{tmp_path}/best").first().max_depth == best[0].max_depth
