"""Laws of the learned operators: ranker, gradients, SVD, k-means, splits and ordinals."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from rankforge.plans import ranking_jobs as rj
from rankforge.plans import stats_jobs as sj
from rankforge.sources.logs import read_search_log


def test_lambdas_sum_to_zero_per_search(spark, sf_mid):
    grads = rj.lambda_gradients(spark, sf_mid)
    scored = rj.scored_labelled(spark, sf_mid)
    sums = grads.join(scored, "row_id").groupBy("srch_id").agg(F.sum("lambda").alias("s"), F.min("hessian").alias("h"))
    worst = sums.agg(F.max(F.abs("s")).alias("m"), F.min("h").alias("h")).collect()[0]
    assert worst["m"] < 1e-9
    assert worst["h"] >= 0


def test_approx_reach_and_quantiles(spark, sf_mid):
    reach = {r["prop_id"]: r["approx_searches"] for r in sj.approx_hotel_reach(spark, sf_mid).collect()}
    log = read_search_log(spark, sf_mid)
    exact = {r["prop_id"]: r["n"] for r in log.groupBy("prop_id").agg(F.count_distinct("srch_id").alias("n")).collect()}
    assert reach.keys() == exact.keys()
    ok = sum(1 for k in exact if abs(reach[k] - exact[k]) <= 0.1 * exact[k])
    assert ok >= 0.95 * len(exact) and min(reach.values()) > 0
    pdf = log.select("price_usd", "prop_location_score2").toPandas()
    for r in sj.approx_price_quantiles(spark, sf_mid).collect():
        v = pdf[r["column"]].dropna().to_numpy()
        n = len(v)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.8, "p80"), (0.99, "p99")):
            x = r[name]
            assert (v < x).sum() <= (q + 0.001) * n and (v <= x).sum() >= (q - 0.001) * n
