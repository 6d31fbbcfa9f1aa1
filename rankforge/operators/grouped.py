"""Run a vectorised numpy function over whole searches inside Spark tasks.

Rows are hash-partitioned by the search key and sorted within partitions, so
each search's rows are contiguous in exactly one partition. ``mapInPandas``
then streams Arrow batches; a search cut by a batch boundary is carried into
the next batch, so the function always sees whole searches while memory stays
bounded by the batch size plus one search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def cluster_by(df: DataFrame, key: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition on ``key`` and sort each partition by ``key`` then ``order``."""
    parted = df.repartition(partitions, key) if partitions else df.repartition(key)
    return parted.sortWithinPartitions(key, *order)


def partitions_for(df: DataFrame, rows_per_task: int = 250_000) -> int:
    """Shuffle partitions for ``df``: as many as the session asks for, or more, to keep tasks near ``rows_per_task``."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / rows_per_task))


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Re-chunk a stream of key-sorted batches so no group spans two chunks."""
    carry = None
    for batch in batches:
        if carry is not None and len(carry):
            batch = pd.concat([carry, batch], ignore_index=True)
        if len(batch) == 0:
            continue
        last = batch[key].iloc[-1]
        cut = int((batch[key].to_numpy() != last).nonzero()[0].max() + 1) if (batch[key] != last).any() else 0
        ready, carry = batch.iloc[:cut], batch.iloc[cut:]
        if len(ready):
            yield ready.reset_index(drop=True)
    if carry is not None and len(carry):
        yield carry.reset_index(drop=True)


def map_whole_groups(
    df: DataFrame,
    key: str,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    presorted: bool = False,
    order: list[str] = (),
) -> DataFrame:
    """Apply ``fn`` to chunks of whole groups; ``df`` must be clustered unless not presorted."""
    data = df if presorted else cluster_by(df, key, list(order))

    def run(batches):
        for chunk in whole_groups(batches, key):
            yield fn(chunk)

    return data.mapInPandas(run, schema)
