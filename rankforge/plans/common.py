"""Helpers the jobs share: reading both logs of a folder and stacking them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators import features as feat
from rankforge.operators import windows as win
from rankforge.operators.grouped import partitions_for
from rankforge.sources.logs import read_search_log, read_test_log

log = logging.getLogger("rankforge")

TRAIN = "train"
TEST = "test"


def logs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_search_log(spark, base_dir), read_test_log(spark, base_dir)


def stacked(spark: SparkSession, base_dir: str, with_source: bool = False) -> DataFrame:
    """Both logs by column name; label columns are null on unlabelled rows."""
    train, test = logs(spark, base_dir)
    if with_source:
        train = train.withColumn("source", F.lit(TRAIN))
        test = test.withColumn("source", F.lit(TEST))
    return train.unionByName(test, allowMissingColumns=True)


def stacked_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both logs with each search's rows together, in enough partitions that a task can sort its own in memory."""
    rows = stacked(spark, base_dir)
    return rows.repartition(partitions_for(rows), "srch_id")


def with_features(rows: DataFrame, per_person_divisor: str = "adults", safe_zscores: bool = False) -> DataFrame:
    """Row, competitor and within-search features on stacked logs."""
    out = feat.add_row_features(rows, per_person_divisor)
    out = win.add_within_search_ranks(out)
    out = win.add_price_pct_rank(out)
    out = win.add_within_search_diffs(out)
    return win.add_within_search_zscores(out, constant_as_zero=safe_zscores)


def report(name: str, df: DataFrame) -> list[dict]:
    """Log a small report frame and return its rows."""
    rows = [r.asDict() for r in df.collect()]
    log.info("%s: %s", name, rows)
    return rows
