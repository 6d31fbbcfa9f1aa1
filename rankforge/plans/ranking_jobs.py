"""Ranking jobs: metrics of given scores, lambda gradients, ranked lists, the
training matrix, the LambdaMART ranker and its reports.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge import __version__
from rankforge.functions.columns import relevance
from rankforge.operators.cleaning import auto_select_features
from rankforge.operators.metrics import lambda_gradient_frame, ndcg_per_group
from rankforge.operators.ordering import global_ordinal, rank_within, split_groups
from rankforge.operators.ranker import (
    Ensemble,
    RankerParams,
    importance_frame,
    load_ensemble,
    score_frame,
    train_lambdamart,
)
from rankforge.plans.common import log, logs, report
from rankforge.plans.presets import AUTO_FEATURE_DENY, TUNED_RANKER
from rankforge.session import checkpoint_dir, scratch_path
from rankforge.sources.logs import read_ranker_scores
from rankforge.sources.sinks import write_csv

_REL = "CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END"


def scored_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows that have a score, with their relevance grade."""
    train, _ = logs(spark, base_dir)
    scores = read_ranker_scores(spark, base_dir)
    return train.join(scores, "row_id").select("row_id", "srch_id", relevance().alias("relevance"), "score")


def ndcg_at_5(spark: SparkSession, base_dir: str) -> DataFrame:
    """NDCG@5 per labelled search of the given ranker scores."""
    return ndcg_per_group(scored_labelled(spark, base_dir))


NDCG_AT_5_SQL = f"""
WITH r AS (
  SELECT s.srch_id, s.row_id, pow(2, {_REL}) - 1 AS g, sc.score FROM search_log s JOIN ranker_scores sc USING (row_id)),
o AS (SELECT srch_id, g, row_number() OVER (PARTITION BY srch_id ORDER BY score DESC, row_id) AS rk,
        row_number() OVER (PARTITION BY srch_id ORDER BY g DESC, row_id) AS ik FROM r),
a AS (SELECT srch_id, count(*) AS n_rows,
        sum(CASE WHEN rk <= 5 THEN g / log2(rk + 1) ELSE 0 END) AS dcg,
        sum(CASE WHEN ik <= 5 THEN g / log2(ik + 1) ELSE 0 END) AS idcg FROM o GROUP BY srch_id)
SELECT srch_id, n_rows, CASE WHEN idcg > 0 THEN dcg / idcg ELSE 1.0 END AS ndcg_at_5 FROM a
"""


def lambda_gradients(spark: SparkSession, base_dir: str) -> DataFrame:
    """LambdaMART gradient and Hessian of every scored labelled row."""
    return lambda_gradient_frame(scored_labelled(spark, base_dir))


LAMBDA_GRADIENTS_SQL = f"""
WITH r AS (
  SELECT s.srch_id, s.row_id, {_REL} AS rel, pow(2, {_REL}) - 1 AS g, sc.score
  FROM search_log s JOIN ranker_scores sc USING (row_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY srch_id ORDER BY score DESC, row_id) AS rk,
        row_number() OVER (PARTITION BY srch_id ORDER BY g DESC, row_id) AS ik FROM r),
idcg AS (SELECT srch_id, sum(g / log2(1 + ik)) AS idcg FROM k GROUP BY srch_id),
p AS (
  SELECT a.row_id AS i, b.row_id AS j,
    1 / (1 + exp(a.score - b.score)) AS p,
    abs(a.g - b.g) * abs(1 / log2(1 + a.rk) - 1 / log2(1 + b.rk)) / d.idcg AS d
  FROM k a JOIN k b ON a.srch_id = b.srch_id AND a.rel > b.rel JOIN idcg d ON d.srch_id = a.srch_id
  WHERE d.idcg > 0),
c AS (
  SELECT i AS row_id, p * d AS l, p * (1 - p) * d AS h FROM p
  UNION ALL SELECT j AS row_id, -p * d AS l, p * (1 - p) * d AS h FROM p)
SELECT k.row_id, coalesce(sum(c.l), 0.0) AS lambda, coalesce(sum(c.h), 0.0) AS hessian
FROM k LEFT JOIN c USING (row_id) GROUP BY k.row_id
"""


def ranked_list(test_rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Rows of each search ranked by score descending, ties by row_id."""
    j = test_rows.select("row_id", "srch_id", "prop_id").join(scores.select("row_id", "score"), "row_id")
    return rank_within(j, "srch_id", "score", "row_id").select("row_id", "srch_id", "prop_id", "score", "rank")


def write_ranked_list(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Rank each test search by the given scores and write ``srch_id,prop_id`` in rank order."""
    _, test = logs(spark, base_dir)
    ranked = ranked_list(test, read_ranker_scores(spark, base_dir))
    path = out_path or scratch_path(spark, "ranked_list")
    write_csv(ranked.orderBy("srch_id", "rank").select("srch_id", "prop_id"), path)
    log.info("ranked list written to %s", path)
    return ranked


WRITE_RANKED_LIST_SQL = """
SELECT t.row_id, t.srch_id, t.prop_id, s.score,
  CAST(row_number() OVER (PARTITION BY t.srch_id ORDER BY s.score DESC, t.row_id) AS INT) AS rank
FROM test_log t JOIN ranker_scores s USING (row_id)
"""


def audit_ranking(ranked: DataFrame, test: DataFrame) -> DataFrame:
    """Row count, nulls and search coverage of a ranked list against the test log."""
    r = ranked.agg(
        F.count(F.lit(1)).alias("ranked_rows"),
        (
            F.count_if(F.col("srch_id").isNull())
            + F.count_if(F.col("prop_id").isNull())
            + F.count_if(F.col("rank").isNull())
        ).alias("null_cells"),
        F.count_distinct("srch_id").alias("ranked_searches"),
    )
    t = test.agg(F.count(F.lit(1)).alias("test_rows"), F.count_distinct("srch_id").alias("test_searches"))
    j = r.crossJoin(t)
    return j.withColumn(
        "complete",
        (F.col("ranked_rows") == F.col("test_rows"))
        & (F.col("ranked_searches") == F.col("test_searches"))
        & (F.col("null_cells") == 0),
    ).select("ranked_rows", "null_cells", "ranked_searches", "test_rows", "test_searches", "complete")


def ranking_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of the ranked list made from the given scores."""
    _, test = logs(spark, base_dir)
    return audit_ranking(ranked_list(test, read_ranker_scores(spark, base_dir)), test)


RANKING_AUDIT_SQL = """
WITH r AS (SELECT t.srch_id, t.prop_id FROM test_log t JOIN ranker_scores s USING (row_id))
SELECT (SELECT count(*) FROM r) AS ranked_rows,
  (SELECT count(*) FILTER (WHERE srch_id IS NULL) + count(*) FILTER (WHERE prop_id IS NULL) FROM r) AS null_cells,
  (SELECT count(DISTINCT srch_id) FROM r) AS ranked_searches,
  (SELECT count(*) FROM test_log) AS test_rows, (SELECT count(DISTINCT srch_id) FROM test_log) AS test_searches,
  (SELECT count(*) FROM r) = (SELECT count(*) FROM test_log)
   AND (SELECT count(DISTINCT srch_id) FROM r) = (SELECT count(DISTINCT srch_id) FROM test_log) AS complete
"""


def assemble_training_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows ordered by search then row id, with relevance, group size and ordinal."""
    train, _ = logs(spark, base_dir)
    sizes = train.groupBy("srch_id").agg(F.count(F.lit(1)).alias("group_size"))
    rows = train.select("row_id", "srch_id", relevance().alias("relevance")).join(sizes, "srch_id")
    return global_ordinal(rows, ["srch_id", "row_id"]).select(
        "row_id", "srch_id", "relevance", "group_size", "ordinal"
    )


ASSEMBLE_TRAINING_MATRIX_SQL = f"""
SELECT row_id, srch_id, {_REL} AS relevance, count(*) OVER (PARTITION BY srch_id) AS group_size,
  row_number() OVER (ORDER BY srch_id, row_id) AS ordinal
FROM search_log
"""


def split_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled searches into 'train' and 'valid' folds."""
    train, _ = logs(spark, base_dir)
    return split_groups(train, "srch_id", 0.2, 42)


def auto_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns present in both logs and not on the deny list, in log order."""
    train, test = logs(spark, base_dir)
    names = auto_select_features(train, test, AUTO_FEATURE_DENY)
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "feature string, ordinal int")


def matrix_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape, all-zero features and null cells of the raw labelled feature matrix."""
    train, test = logs(spark, base_dir)
    names = auto_select_features(train, test, AUTO_FEATURE_DENY)
    agg = train.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.bool_and(F.coalesce(F.col(c) == 0, F.lit(False))).alias(f"z{i}") for i, c in enumerate(names)],
        *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(names)],
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(names)],
    )
    zero = sum(
        (F.when(F.col(f"z{i}") & (F.col(f"c{i}") > 0), 1).otherwise(0) for i in range(len(names))), F.lit(0)
    )
    nulls = sum((F.col(f"n{i}") for i in range(len(names))), F.lit(0))
    return agg.select(
        F.col("n_rows").cast("long"),
        F.lit(len(names)).cast("int").alias("n_features"),
        zero.cast("int").alias("zero_features"),
        nulls.cast("long").alias("null_cells"),
    )


# ---------------------------------------------------------------- LambdaMART ranker


def tuned_params(**overrides) -> RankerParams:
    p = {k: v for k, v in TUNED_RANKER.items()}
    p.update(overrides)
    return RankerParams(**p)


def _fingerprint(rows: DataFrame) -> list[int]:
    """Row count and an order-free checksum of all values."""
    row = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*rows.columns)), F.sum(F.xxhash64(*rows.columns) % (1 << 31))).first()
    return [int(x or 0) for x in row]


def model_path(spark: SparkSession, name: str, log_rows: DataFrame, params: RankerParams, features: list[str]) -> str:
    """A model location in the shared folder, named by the labelled log's content and the settings.

    A stopped run resumes from it and later reports reuse the fitted model; a changed log
    gets a model of its own.
    """
    known = [__version__, _fingerprint(log_rows), params.__dict__, features]
    digest = hashlib.sha1(json.dumps(known, sort_keys=True).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/').rpartition('/')[0]}/models/{name}-{digest}"


def _holdout_frame(spark: SparkSession, base_dir: str):
    train, test = logs(spark, base_dir)
    features = auto_select_features(train, test, AUTO_FEATURE_DENY)
    df = train.withColumn("relevance", relevance()).withColumn(
        "held", (F.col("srch_id") % 5 == 0).cast("int")
    )
    return train, test, features, df


def fit_holdout_ranker(spark: SparkSession, base_dir: str, **settings) -> tuple[Ensemble, DataFrame, DataFrame]:
    """LambdaMART (tuned settings, early stopping after 50 rounds) trained on searches
    whose id is not a multiple of 5 and evaluated on the others; ``settings`` replace tuned ones."""
    train, test, features, df = _holdout_frame(spark, base_dir)
    params = tuned_params(**{"early_stopping": 50, **settings})
    path = model_path(spark, "holdout_ranker", train, params, features)
    saved = load_ensemble(spark, path)
    if saved is not None and _complete(saved, params):
        return saved, df, test
    return train_lambdamart(df, features, params, valid="held", model_path=path), df, test


def _complete(model: Ensemble, params: RankerParams) -> bool:
    if len(model.trees) >= params.max_rounds:
        return True
    return bool(params.early_stopping and len(model.trees) - model.best_round >= params.early_stopping)


def train_ranker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of held-out labelled rows and of unlabelled rows from the held-out ranker."""
    model, df, test = fit_holdout_ranker(spark, base_dir)
    held = score_frame(df.where(F.col("held") == 1), model, ["row_id"])
    unl = score_frame(test, model, ["row_id"])
    return held.unionByName(unl)


def training_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out NDCG@5 after each boosting round, with the best round flagged."""
    model, _, _ = fit_holdout_ranker(spark, base_dir)
    rows = [(i + 1, float(v), i + 1 == model.best_round) for i, v in enumerate(model.curve)]
    return spark.createDataFrame(rows, "round int, ndcg_at_5 double, is_best boolean")


#: Pairs of depth and learning rate that are compared unless others are given.
CANDIDATES = ((5, 0.01536), (5, 0.05), (7, 0.01536), (7, 0.05))


def tune_ranker(
    spark: SparkSession, base_dir: str, candidates: Sequence[tuple[int, float]] = CANDIDATES, out_path: str | None = None
) -> DataFrame:
    """Train one ranker for each pair of depth and learning rate and compare them on held-out searches.

    The best has the highest held-out NDCG@5; ties go to fewer rounds, then the smaller
    depth and rate. Its settings are also written as JSON for later training. Each
    candidate's model is saved, so a stopped comparison goes on where it was.
    """
    rows = []
    for depth, rate in dict.fromkeys(candidates):
        model, _, _ = fit_holdout_ranker(spark, base_dir, max_depth=depth, learning_rate=rate)
        rows.append((depth, rate, model.best_round, model.curve[model.best_round - 1]))
    best = min(rows, key=lambda r: (-r[3], r[2], r[0], r[1]))
    path = out_path or scratch_path(spark, "best_settings")
    columns = "max_depth int, learning_rate double, best_round int, ndcg_at_5 double"
    spark.createDataFrame([best], columns).write.json(path)
    log.info("best settings written to %s", path)
    return spark.createDataFrame([(*r, r == best) for r in rows], columns + ", is_best boolean")


def score_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unlabelled rows scored by the held-out ranker's trees up to its best round."""
    model, _, test = fit_holdout_ranker(spark, base_dir)
    return score_frame(test, model, ["row_id", "srch_id", "prop_id"])


def feature_importance(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Split count and total gain per feature of the held-out ranker, written sorted."""
    model, _, _ = fit_holdout_ranker(spark, base_dir)
    imp = importance_frame(spark, model)
    path = out_path or scratch_path(spark, "feature_importance")
    write_csv(imp.orderBy(F.col("splits").desc(), F.col("gain").desc(), F.col("feature")), path)
    zero = [r["feature"] for r in imp.where("zero").collect()]
    log.info("zero-importance features: %s", zero)
    return imp


def _matrix_audit_sql() -> str:
    from rankforge.sources.logs import TEST_SCHEMA, TRAIN_SCHEMA

    test_cols = {f.name for f in TEST_SCHEMA.fields}
    names = [
        f.name
        for f in TRAIN_SCHEMA.fields
        if f.dataType.simpleString() in ("int", "bigint", "double", "float")
        and f.name in test_cols
        and f.name not in AUTO_FEATURE_DENY
    ]
    zero = " + ".join(f"(count({c}) > 0 AND bool_and(coalesce({c} = 0, false)))::INT" for c in names)
    nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in names)
    return (
        f"SELECT count(*) AS n_rows, {len(names)}::INT AS n_features, ({zero})::INT AS zero_features, "
        f"({nulls})::BIGINT AS null_cells FROM search_log"
    )


MATRIX_AUDIT_SQL = _matrix_audit_sql()
