"""Streaming and incremental jobs over the labelled log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.plans.common import logs
from rankforge.session import scratch_path
from rankforge.sources.logs import TRAIN_SCHEMA, table_path
from rankforge.streaming import logs as st


def stream_search_log_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the labelled log, drop repeated lines and return the resulting table."""
    root = out_dir or scratch_path(spark, "dedup_stream")
    out, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    q = st.start_dedup_stream(spark, table_path(base_dir, "search_log"), out, ckpt)
    q.awaitTermination()
    return st.read_dedup_table(spark, out)


def _line_sql() -> str:
    cols = ", ".join(f.name for f in TRAIN_SCHEMA.fields if f.name != "row_id")
    allc = ", ".join(f.name for f in TRAIN_SCHEMA.fields)
    return f"""
SELECT {allc} FROM (
  SELECT *, min(row_id) OVER (PARTITION BY {cols}) AS first_id FROM search_log
) WHERE row_id = first_id
"""


STREAM_SEARCH_LOG_DEDUP_SQL = _line_sql()


def stream_hotel_outcome_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-hotel running totals kept by a streaming aggregation over the labelled log."""
    root = out_dir or scratch_path(spark, "totals_stream")
    out, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    q = st.start_totals_stream(spark, table_path(base_dir, "search_log"), out, ckpt)
    q.awaitTermination()
    return st.read_totals_table(spark, out)


STREAM_HOTEL_OUTCOME_COUNTS_SQL = """
SELECT prop_id, count(*) AS impressions, sum(click_bool)::BIGINT AS clicks, sum(booking_bool)::BIGINT AS bookings,
  coalesce(sum(gross_bookings_usd), 0.0) AS gross_usd, min(date_time) AS first_seen, max(date_time) AS last_seen
FROM search_log GROUP BY prop_id
"""


def upsert_hotel_daily_totals(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Per-hotel daily totals merged day by day; the latest day is merged twice to show reruns
    leave the table unchanged."""
    train, _ = logs(spark, base_dir)
    path = table_dir or scratch_path(spark, "hotel_daily_totals")
    st.upsert_daily_totals(train, path)
    last = train.agg(F.max(F.to_date("date_time")).alias("d")).collect()[0]["d"]
    if last is not None:
        st.upsert_daily_totals(train, path, [last])
    return st.read_daily_totals(spark, path)


UPSERT_HOTEL_DAILY_TOTALS_SQL = """
SELECT prop_id, CAST(date_time AS DATE) AS search_date, count(*) AS impressions, sum(click_bool)::BIGINT AS clicks,
  sum(booking_bool)::BIGINT AS bookings, coalesce(sum(gross_bookings_usd), 0.0) AS gross_usd
FROM search_log GROUP BY ALL
"""
