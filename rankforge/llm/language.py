"""Language of each document by a byte convolutional network over fixed-length windows."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.llm.convnet import ByteConvNet, softmax
from rankforge.llm.words import map_batches, texts

#: The answer for texts without a letter.
UNDETERMINED = "und"
#: Letters, and numbers that are no plain digits, such as "½".
_LETTER_LIKE = re.compile(r"[^\W\d_]")
_PAD = 32


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _LETTER_LIKE.finditer(text))


@dataclass
class LanguageModel:
    net: ByteConvNet
    languages: list[str]
    length: int

    def windows(self, text: str) -> np.ndarray:
        """The whole text's bytes in rows of equal length, the last one filled with spaces."""
        data = np.frombuffer(text.lower().encode(), np.uint8)
        rows = -(-len(data) // self.length)
        out = np.full(rows * self.length, _PAD, np.uint8)
        out[: len(data)] = data
        return out.reshape(rows, self.length)

    def predict(self, batch: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: window probabilities averaged by their bytes."""
        lettered = [i for i, text in enumerate(batch) if has_letter(text)]
        names, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
        if not lettered:
            return names, scores
        rows = [self.windows(batch[i]) for i in lettered]
        ends = np.cumsum([len(r) for r in rows])
        windows = np.concatenate(rows)
        filled = (windows != _PAD).sum(axis=1)[:, None]
        shares = np.add.reduceat(softmax(self.net.logits(windows)) * filled, np.r_[0, ends[:-1]], axis=0)
        shares /= shares.sum(axis=1, keepdims=True)
        for i, best, share in zip(lettered, shares.argmax(axis=1), shares.max(axis=1), strict=True):
            names[i], scores[i] = self.languages[best], min(float(share), 1.0)
        return names, scores


def fit_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1500, length: int = 256, seed: int = 7
) -> LanguageModel | None:
    """Train on a bounded sample: one passage from about ``per_language`` texts of each language.

    Rows without a language or a letter are left out; without any others there is no
    model. The sample is chosen by hashes, so equal tables give equal models.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])[F.col("lang")]
    place = F.pmod(F.xxhash64("text", F.lit(seed + 1)), F.greatest(F.length("text") - length, F.lit(1)))
    sample = (
        rows.where(draw < share)
        .select("lang", F.substring("text", place.cast("int") + 1, F.lit(length)).alias("text"))
        .orderBy(F.xxhash64("text", F.lit(seed)), "lang")
        .limit(2 * per_language * len(counts))
        .collect()
    )
    sample = [r for r in sample if has_letter(r.text)]
    if not sample:
        return None
    languages = sorted({r.lang for r in sample})
    rng = np.random.default_rng(seed)
    windows = np.full((2 * len(sample), length), _PAD, np.uint8)
    for i, row in enumerate(sample):
        data = np.frombuffer(row.text.lower().encode()[:length], np.uint8)
        windows[i, : len(data)] = data
        # The same passage cut short, as most short texts are one part-filled window.
        short = data[: int(rng.integers(12, 80))]
        windows[len(sample) + i, : len(short)] = short
    labels = np.array([languages.index(r.lang) for r in sample] * 2)
    net = ByteConvNet(len(languages), seed=seed).fit(windows, labels, seed=seed)
    return LanguageModel(net, languages, length)


def predict_language(documents: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Null texts and texts without a letter give ``und`` and 0, as do all texts without
    a model; each repeated row keeps its row; other columns are left out.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work():
        model = shared.value

        def run(batch: pa.RecordBatch) -> dict:
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            if model:
                values = texts(batch)
                for at in range(0, len(values), 256):
                    names[at : at + 256], scores[at : at + 256] = model.predict(values[at : at + 256])
            return {"key": batch.column("key"), "lang_pred": pa.array(names, pa.string()), "score": scores}

        return run

    kind = dict(source.dtypes)["key"]
    return map_batches(source, work, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
