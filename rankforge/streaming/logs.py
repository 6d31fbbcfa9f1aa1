"""Incremental jobs over a labelled log that arrives as a stream of Parquet files.

Both streaming jobs use Structured Streaming with a checkpoint folder, so a
stopped query resumes from its last committed offsets. Each micro-batch is
written by ``foreachBatch`` into its own ``batch_id=N`` partition with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it: exactly-once results without a transactional sink.
Readers fold the batch partitions into the final table.

``upsert_daily_totals`` is the batch counterpart for late or rerun days: it
replaces whole day partitions, so reruns and any processing order leave the
same totals.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.operators.grouped import partitions_for
from rankforge.sources.logs import TRAIN_SCHEMA


def stream_glob(path: str) -> str:
    """A file or folder path as a glob, which the file stream source accepts for both."""
    head, tail = os.path.split(path.rstrip("/"))
    if not tail or any(ch in tail for ch in "*?[{"):
        return path
    return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")


def read_log_stream(spark: SparkSession, path: str, schema: T.StructType = TRAIN_SCHEMA,
                    files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_glob(path))


def _write_batch(batch: DataFrame, batch_id: int, out_path: str) -> None:
    target = os.path.join(out_path, f"batch_id={batch_id}")
    batch.write.mode("overwrite").parquet(target)


# ---------------------------------------------------------------- repeated lines


def _line_columns(schema: T.StructType, id_col: str) -> list[str]:
    return [f.name for f in schema.fields if f.name != id_col]


def dedup_batch(batch: DataFrame, id_col: str = "row_id") -> DataFrame:
    """One row per distinct line of the batch: the smallest id, other columns as they are.

    Equal lines are brought together before they are grouped, in partitions whose number
    grows with the batch, so no task holds more lines as logs grow.
    """
    cols = _line_columns(batch.schema, id_col)
    exact = [name for name, kind in batch.dtypes if name in cols and kind not in ("float", "double")]
    return batch.repartition(partitions_for(batch), *(exact or cols)).groupBy(*cols).agg(F.min(id_col).alias(id_col)).select(id_col, *cols)


def _unwritten(lines: DataFrame, batch_id: int, out_path: str, id_col: str = "row_id") -> DataFrame:
    """Lines with their digest, without those that an earlier batch wrote under a smaller id.

    Only ids and digests of the table are read. The batch's own partition is left
    out, so a replayed batch gives the same lines again.
    """
    marked = lines.withColumn(
        "line_digest", F.unhex(F.sha2(F.to_json(F.struct(*_line_columns(lines.schema, id_col))), 256))
    )
    if batch_id == 0:
        return marked
    written = (
        lines.sparkSession.read.schema(f"{id_col} long, line_digest binary, batch_id long").parquet(out_path)
        .where(F.col("batch_id") < batch_id)
        .select(F.col("line_digest").alias("seen"), F.col(id_col).alias("seen_id"))
    )
    repeats = (F.col("line_digest") == F.col("seen")) & (F.col("seen_id") <= F.col(id_col))
    return marked.join(written, repeats, "left_anti")


def start_dedup_stream(spark: SparkSession, source_path: str, out_path: str, checkpoint: str,
                       files_per_trigger: int | None = None, available_now: bool = True):
    """Start the repeated-line removal stream; returns the running query.

    A line that the table already has is not written again, unless it arrives with a
    smaller id; ``read_dedup_table`` then keeps the smaller one.
    """
    stream = read_log_stream(spark, source_path, files_per_trigger=files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_unwritten(dedup_batch(batch), batch_id, out_path), batch_id, out_path)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_dedup_table(spark: SparkSession, out_path: str, schema: T.StructType = TRAIN_SCHEMA,
                     id_col: str = "row_id") -> DataFrame:
    """The deduplicated log: per distinct line, the row with the smallest id over all batches."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    written = spark.read.schema(with_batch).parquet(out_path)
    return dedup_batch(written.select(*[f.name for f in schema.fields]), id_col).select(
        *[f.name for f in schema.fields]
    )


# ---------------------------------------------------------------- hotel totals

TOTALS_SCHEMA = "prop_id long, impressions long, clicks long, bookings long, gross_usd double, " \
    "first_seen timestamp_ntz, last_seen timestamp_ntz"


def hotel_totals(rows: DataFrame) -> DataFrame:
    """Impressions, clicks, bookings, revenue and first/last seen time per hotel."""
    return rows.groupBy("prop_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.coalesce(F.sum(F.col("click_bool").cast("long")), F.lit(0).cast("long")).alias("clicks"),
        F.coalesce(F.sum(F.col("booking_bool").cast("long")), F.lit(0).cast("long")).alias("bookings"),
        F.coalesce(F.sum("gross_bookings_usd"), F.lit(0.0)).alias("gross_usd"),
        F.min("date_time").alias("first_seen"),
        F.max("date_time").alias("last_seen"),
    )


def start_totals_stream(spark: SparkSession, source_path: str, out_path: str, checkpoint: str,
                        files_per_trigger: int | None = None, available_now: bool = True):
    """Running per-hotel totals as a stateful streaming aggregation in update mode.

    The state store keeps one running row per hotel; each batch writes the
    hotels it changed.
    """
    stream = read_log_stream(spark, source_path, files_per_trigger=files_per_trigger)
    totals = hotel_totals(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, out_path)

    writer = totals.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_totals_table(spark: SparkSession, out_path: str) -> DataFrame:
    """Current totals: each hotel's row from the latest batch that updated it."""
    written = spark.read.parquet(out_path)
    latest = Window.partitionBy("prop_id").orderBy(F.col("batch_id").desc())
    return (
        written.withColumn("__r", F.row_number().over(latest))
        .where(F.col("__r") == 1)
        .select("prop_id", "impressions", "clicks", "bookings", "gross_usd", "first_seen", "last_seen")
    )


# ---------------------------------------------------------------- daily totals


def daily_totals(rows: DataFrame) -> DataFrame:
    """Per (hotel, calendar day): impressions, clicks, bookings and revenue."""
    return rows.withColumn("search_date", F.to_date("date_time")).groupBy("prop_id", "search_date").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.coalesce(F.sum(F.col("click_bool").cast("long")), F.lit(0).cast("long")).alias("clicks"),
        F.coalesce(F.sum(F.col("booking_bool").cast("long")), F.lit(0).cast("long")).alias("bookings"),
        F.coalesce(F.sum("gross_bookings_usd"), F.lit(0.0)).alias("gross_usd"),
    )


def upsert_daily_totals(log: DataFrame, table_path: str, days: list | None = None) -> None:
    """Merge the totals of the given days (all days when None) into the table by key.

    The table is partitioned by day and each run replaces exactly the day
    partitions it computes, so rerunning a day leaves the table unchanged and
    days may be processed in any order. Each day's rows are brought together before
    they are written, so a day has few files; a very large day is split again.
    """
    rows = log
    if days is not None:
        if not days:
            return
        # The range reaches the scan, which then skips files of other days.
        first, end = (F.lit(str(d)).cast("timestamp_ntz") for d in (min(days), max(days) + timedelta(days=1)))
        rows = rows.where((F.col("date_time") >= first) & (F.col("date_time") < end))
        rows = rows.where(F.to_date("date_time").isin(list(days)))
    totals = daily_totals(rows).hint("rebalance", F.col("search_date"))
    (
        totals.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("search_date")
        .parquet(table_path)
    )


def read_daily_totals(spark: SparkSession, table_path: str) -> DataFrame:
    t = spark.read.parquet(table_path)
    return t.select("prop_id", F.col("search_date").cast("date"), "impressions", "clicks", "bookings", "gross_usd")
