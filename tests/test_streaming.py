"""Streaming and incremental jobs survive stops and reruns."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from rankforge.sources.logs import read_search_log
from rankforge.streaming import logs as st


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dedup_stream_resumes_without_loss_or_repeats(spark, sf_small):
    log = read_search_log(spark, sf_small)
    root = tempfile.mkdtemp(prefix="rankforge-stream-")
    src = os.path.join(root, "src")
    parts = log.randomSplit([1.0, 1.0, 1.0], seed=5)
    parts[0].write.mode("append").parquet(src)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    st.start_dedup_stream(spark, src, out, ckpt, files_per_trigger=1).awaitTermination()
    parts[1].write.mode("append").parquet(src)
    parts[2].write.mode("append").parquet(src)
    st.start_dedup_stream(spark, src, out, ckpt, files_per_trigger=1).awaitTermination()
    st.start_dedup_stream(spark, src, out, ckpt, files_per_trigger=1).awaitTermination()
    got = st.read_dedup_table(spark, out)
    want = st.dedup_batch(log).select(*log.columns)
    assert _rows(got) == _rows(want)
    assert got.count() < log.count()


def test_repeats_in_later_batches_are_not_written_again(spark, sf_small):
    first = read_search_log(spark, sf_small).orderBy("row_id").limit(40)
    later = first.withColumn("row_id", F.col("row_id") + 1_000_000_000)
    root = tempfile.mkdtemp(prefix="rankforge-stream-")
    src, out, ckpt = (os.path.join(root, name) for name in ("src", "out", "ckpt"))
    for part in (first, later):
        part.coalesce(1).write.mode("append").parquet(src)
        st.start_dedup_stream(spark, src, out, ckpt).awaitTermination()
    want = st.dedup_batch(first).select(*first.columns)
    assert _rows(spark.read.parquet(out).select(*first.columns)) == _rows(want)


def test_totals_stream_matches_batch_totals(spark, sf_small):
    log = read_search_log(spark, sf_small)
    root = tempfile.mkdtemp(prefix="rankforge-totals-")
    src = os.path.join(root, "src")
    for part in log.randomSplit([1.0, 1.0], seed=9):
        part.write.mode("append").parquet(src)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    st.start_totals_stream(spark, src, out, ckpt, files_per_trigger=1).awaitTermination()
    st.start_totals_stream(spark, src, out, ckpt, files_per_trigger=1).awaitTermination()
    assert _rows(st.read_totals_table(spark, out)) == _rows(st.hotel_totals(log))


def test_daily_upsert_is_idempotent_in_any_order(spark, sf_small):
    log = read_search_log(spark, sf_small)
    days = sorted(r["d"] for r in log.select(F.to_date("date_time").alias("d")).distinct().collect())
    path = os.path.join(tempfile.mkdtemp(prefix="rankforge-daily-"), "t")
    st.upsert_daily_totals(log, path, days[len(days) // 2:])
    st.upsert_daily_totals(log, path, days[: len(days) // 2])
    st.upsert_daily_totals(log, path, days[:3])
    got = st.read_daily_totals(spark, path)
    assert _rows(got) == _rows(st.daily_totals(log))


def test_daily_upsert_writes_one_file_for_a_small_day(spark, sf_small):
    log = read_search_log(spark, sf_small).repartition(6)
    path = os.path.join(tempfile.mkdtemp(prefix="rankforge-daily-"), "t")
    st.upsert_daily_totals(log, path)
    files = spark.read.parquet(path).select("search_date", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("search_date").count().where("count > 1").count() == 0
