"""What tasks hold and what is shuffled as logs grow."""

from __future__ import annotations

import numpy as np

from rankforge.operators.aggregates import approx_hotel_reach
from rankforge.operators.cleaning import repeated_lines
from rankforge.operators.grouped import partitions_for
from rankforge.streaming.logs import dedup_batch


def test_partitions_grow_with_the_rows(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(spark.range(10)) == least
    assert partitions_for(spark.range(1000), rows_per_task=10) == 100


def test_reach_counts_each_hotel_in_one_task(spark, capsys):
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (None, 3)], "prop_id long, srch_id long")
    reach = approx_hotel_reach(rows)
    reach.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and plan.index("HashAggregate") < plan.index("Exchange") < plan.rindex("Scan")
    assert "HashAggregate" not in plan[plan.index("Exchange"):]
    assert {tuple(r) for r in reach.collect()} == {(1, 2), (2, 1), (None, 1)}


def test_repeated_lines_shuffle_no_columns_but_ids_and_hashes(spark, capsys):
    rows = [(1, None, 5, "a"), (2, 5, None, "a"), (3, None, 5, "a"), (4, 5, 5, None), (5, None, 5, "a"), (6, 5, 5, "")]
    found = repeated_lines(spark.createDataFrame(rows, "row_id long, x int, y int, note string"))
    assert {tuple(r) for r in found.collect()} == {(3, 1), (5, 1)}
    found.explain(extended=True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert not [line for line in optimized.splitlines() if "note" in line and ("Aggregate" in line or "Join" in line)]


def test_repeated_lines_of_a_batch_meet_before_they_are_grouped(spark, capsys):
    rows = [(3, 1, None), (2, 1, None), (5, 1, 0.0), (4, 1, -0.0), (6, None, 0.5)]
    lines = dedup_batch(spark.createDataFrame(rows, "row_id long, x int, y double"))
    lines.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "HashAggregate" not in plan[plan.index("Exchange"):]
    assert {r.row_id for r in lines.collect()} == {2, 4, 6}
