"""Text quality by pairwise ranking: Bradley-Terry scores learned from preferences.

A document's score is linear in its features. Of a preferred and a rejected document,
the first wins with the logistic probability of their score difference, so the weights
are fitted by logistic loss on feature differences. The decision threshold is a quantile
of the training scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.rules import measure
from rankforge.llm.words import WordNames, map_batches, text_bytes
from rankforge.operators.quantiles import exact_quantiles

FEATURES = (
    "symbols", "repeated_lines", "repeated_words", "letter_words", "capitals", "word_length",
    "distinct_words", "marks", "digits", "pipes", "long_lines", "log_words",
)
_MARKS = b"!?.,;:'\"()-"
_DIGITS = b"0123456789"


def features(data: bytes, names: WordNames) -> list[float]:
    """Shares and averages of a UTF-8 text, in the order of ``FEATURES``; all bounded."""
    n_words, chars, symbols, lines, dup_lines, repeat_words, letter_words, capitals = measure(data, names)
    words, size = max(n_words, 1), max(len(data), 1)
    return [
        min(symbols / words, 2.0),
        dup_lines / max(lines, 1),
        repeat_words / words,
        letter_words / words,
        capitals / size,
        min(chars / words, 30.0) / 10,
        len(set(data.split())) / words,
        (len(data) - len(data.translate(None, _MARKS))) / size * 5,
        (len(data) - len(data.translate(None, _DIGITS))) / size * 5,
        min(data.count(b"|") / words, 1.0),
        min(words / max(lines, 1), 200.0) / 100,
        float(np.log1p(min(n_words, 10_000))) / 10,
    ]


def text_features(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's key and its features; null texts count as empty."""
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def work():
        names = WordNames()

        def run(batch: pa.RecordBatch) -> dict:
            rows = np.array([features(data, names) for data in text_bytes(batch)])
            return {"key": batch.column("key"), **dict(zip(FEATURES, rows.T, strict=True))}

        return run

    kind = dict(source.dtypes)["key"]
    schema = f"key {kind}, " + ", ".join(f"{name} double" for name in FEATURES)
    return map_batches(source, work, schema).withColumnRenamed("key", key)


@dataclass
class PreferenceModel:
    """Weights of the features, and the threshold and width that turn scores into 0 to 1."""

    weights: np.ndarray
    threshold: float
    width: float


def fit_preferences(labelled: DataFrame, label: str = "label", rows: int = 40_000, pairs: int = 100_000, seed: int = 3) -> PreferenceModel | None:
    """Learn from rows with ``FEATURES`` and a 0/1 label, where 1 is preferred to 0.

    The weights come from at most about ``rows`` rows, drawn by a hash of their features, and
    up to ``pairs`` pairs of a preferred and a rejected row. The threshold is the quantile
    of all rows' scores at the share of rejected rows. Without both labels there is no model.
    """
    known = labelled.where(F.col(label).isNotNull())
    total = known.count()
    if not total:
        return None
    draw = F.pmod(F.xxhash64(*FEATURES, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    table = np.array(
        [list(r) for r in known.where(draw < rows / total).select(F.col(label).cast("double"), *FEATURES).limit(2 * rows).collect()]
    ).reshape(-1, len(FEATURES) + 1)
    table = table[np.lexsort(table.T)]
    good, bad = table[table[:, 0] == 1, 1:], table[table[:, 0] == 0, 1:]
    if not len(good) or not len(bad):
        return None
    rng = np.random.default_rng(seed)
    differences = good[rng.integers(len(good), size=pairs)] - bad[rng.integers(len(bad), size=pairs)]
    spread = differences.std(axis=0) + 1e-6
    scaled, weights = differences / spread, np.zeros(len(FEATURES))
    for _ in range(25):  # Newton's method with a small penalty settles in far fewer steps
        wins = 1 / (1 + np.exp(-scaled @ weights))
        slope = scaled.T @ (wins - 1) / pairs + 1e-3 * weights
        curve = (scaled * (wins * (1 - wins))[:, None]).T @ scaled / pairs + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    weights /= spread
    scored = known.select(F.col(label).alias("label"), _total(weights).alias("total"))
    facts = scored.agg(F.avg((F.col("label") == 0).cast("double")), F.stddev_pop("total")).first()
    low, high = exact_quantiles(scored, "total", [max(0.0, facts[0] - 0.005), min(1.0, facts[0] + 0.005)])[()]
    return PreferenceModel(weights, float(low + high) / 2, float(facts[1]) / 4 + 1e-9)


def _total(weights: np.ndarray) -> Column:
    return sum((F.col(f) * float(w) for f, w in zip(FEATURES, weights, strict=True)), F.lit(0.0))


def score_quality(featured: DataFrame, model: PreferenceModel | None, keep: list[str]) -> DataFrame:
    """The named columns, ``score`` (0 to 1) and ``predicted`` (1 from one half on) of rows with ``FEATURES``.

    Scores at the threshold give one half. Without a model every score is one half.
    """
    if model is None:
        score = F.lit(0.5)
    else:
        score = 1 / (1 + F.exp((model.threshold - _total(model.weights)) / model.width))
    return featured.select(*keep, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
