"""Toxic spans and document scores by a linear-chain conditional random field.

Every word of a text is tagged toxic or not. The field weighs the word, its first letters
and the tag of the word before it; the forward-backward algorithm gives each word's
probability of being toxic, given its whole text. A document's score comes from how many
toxic words are expected in it and how dense they are.

Only whole documents are labelled. Words of clean documents are labelled clean; those of
toxic documents are labelled toxic if they, or their first letters, are significantly more
common there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.words import Powers, map_batches, mixed, span_names, text_chunks

#: Bits of a feature's place in the table of weights.
_BITS = 18
#: Lengths in bytes of the word beginnings that are features; 0 is the whole word.
_STARTS = (0, 3, 4, 5, 6, 7, 8)
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Tokens of one block of a recurrence, which is followed for all blocks at once.
_BLOCK = 256
#: Bounds of a word's score, so that its exponential stays finite.
_MOST = 30.0


@dataclass
class Words:
    """Words of several texts: their places in the joined bytes, their texts and their features."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    features: np.ndarray


def read_words(values: list[bytes], powers: Powers) -> Words:
    """Runs of ASCII letters, digits and characters beyond ASCII; capitals count as small letters."""
    data = np.frombuffer(b" ".join([b"", *values, b""]), np.uint8)
    inside = _WORD_BYTE[data]
    starts = np.flatnonzero(~inside[:-1] & inside[1:]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    small = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    # The capitals from À to Þ are the byte 195 and one from 128 on; their small letters lie 32 further.
    small[1:] += np.uint8(32) * ((data[:-1] == 195) & (data[1:] >= 128) & (data[1:] <= 158))
    name = span_names(_BYTES[small], powers)
    whole = name(starts, ends)
    features = np.empty((len(starts), len(_STARTS)), np.int32)
    for i, length in enumerate(_STARTS):
        # A word that is no longer than the beginning has the feature of the whole word twice instead.
        part = np.where(ends - starts > length, name(starts, np.minimum(starts + length, ends)), whole) if length else whole
        features[:, i] = (part * np.uint64(2 * i + 1)) >> np.uint64(64 - _BITS)
    firsts = np.cumsum([1, *(len(value) + 1 for value in values)])
    return Words(data, starts, ends, np.searchsorted(firsts, starts, "right") - 1, features)


def follow(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """All values of x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + d[t]), from x = 0 on; no coefficient is negative.

    Steps combine like matrices, so blocks are combined first, then followed side by side
    from the values at their starts.
    """
    count = len(a)
    blocks = -(-count // _BLOCK)
    steps = np.zeros((4, blocks * _BLOCK))
    steps[0], steps[3] = 1, 1
    steps[:, :count] = a, b, c, d
    a, b, c, d = np.ascontiguousarray(steps.reshape(4, blocks, _BLOCK).transpose(0, 2, 1))
    x = np.zeros(blocks)
    if blocks > 1:
        p, q, r, s = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
        for t in range(_BLOCK):
            p, q, r, s = a[t] * p + b[t] * r, a[t] * q + b[t] * s, c[t] * p + d[t] * r, c[t] * q + d[t] * s
            size = p + q + r + s
            p, q, r, s = p / size, q / size, r / size, s / size
        x[1:] = follow(p, q, r, s)[:-1]
    out = np.empty((_BLOCK, blocks))
    for t in range(_BLOCK):
        x = out[t] = (a[t] * x + b[t]) / (c[t] * x + d[t])
    return out.T.ravel()[:count]


@dataclass
class ToxicTagger:
    """Weights of the features, of a word's tag in general, and of being toxic before, after and beside toxic words."""

    weights: np.ndarray
    bias: float = -4.0
    enter: float = 0.0
    leave: float = 0.0
    stay: float = 0.0

    def chain(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Odds of the tag toxic from the words up to each one, and from those after it.

        ``first`` marks the first word of each text: nothing passes from one text to another.
        """
        odds = np.exp(np.clip(scores, -_MOST, _MOST))
        enter, leave, stay = np.exp((self.enter, self.leave, self.stay))
        go = ~first
        forward = follow(odds * stay * go, odds * np.where(first, 1, enter), leave * go, np.ones(len(odds)))
        # Seen from the end, each word takes up its successor, unless that starts another text.
        go, after = np.append(go[1:], False)[::-1], np.append(odds[1:], 1)[::-1]
        backward = follow(stay * after * go, np.where(go, leave, 1), enter * after * go, np.ones(len(odds)))[::-1]
        return forward, backward

    def probabilities(self, words: Words) -> np.ndarray:
        """The probability of each word to be toxic, given its text."""
        if not len(words.starts):
            return np.empty(0)
        scores = self.bias + sum(self.weights[words.features[:, i]] for i in range(len(_STARTS)))
        odds = np.multiply(*self.chain(scores, np.diff(words.text, prepend=-1) > 0))
        return odds / (1 + odds)


def label_words(words: Words, toxic: np.ndarray, least_ratio: float = 4.0, least_z: float = 3.5, least_texts: int = 5) -> np.ndarray:
    """Whether each word is labelled toxic, from labels of whole texts.

    A word of a toxic text is, if one of its features occurs in ``least_texts`` toxic texts,
    in a ``least_ratio`` times greater share of them than of clean ones, and if this
    difference is at least ``least_z`` standard errors.
    """
    known = toxic[words.text]
    counts = np.zeros((2, len(_STARTS), 1 << _BITS))
    for i in range(len(_STARTS)):
        pairs = np.unique(words.text.astype(np.int64) << _BITS | words.features[:, i])
        texts, places = pairs >> _BITS, pairs & ((1 << _BITS) - 1)
        for label in (0, 1):
            counts[label, i] = np.bincount(places[toxic[texts] == label], minlength=1 << _BITS)
    sizes = np.maximum([np.sum(toxic == 0), np.sum(toxic == 1)], 1)
    clean, bad = counts[0] / sizes[0], counts[1] / sizes[1]
    both = counts.sum(axis=0) / sizes.sum()
    error = np.sqrt(both * (1 - both) * (1 / sizes).sum()) + 1e-12
    marked = (counts[1] >= least_texts) & (bad >= least_ratio * clean) & (bad - clean >= least_z * error)
    return (known == 1) & np.any([marked[i][words.features[:, i]] for i in range(len(_STARTS))], axis=0)


def fit_tagger(words: Words, tags: np.ndarray, steps: int = 80, rate: float = 0.2, penalty: float = 1e-4) -> ToxicTagger:
    """Maximise the likelihood of the tags given the words, by Adam over all of them."""
    _, index, inverse = np.unique(words.features[:, 0], return_index=True, return_inverse=True)
    distinct = words.features[index]  # equal words have equal features
    first = np.diff(words.text, prepend=-1) > 0
    inner = np.flatnonzero(~first)
    pairs = tags[inner - 1] * 2 + tags[inner]
    seen = np.array([np.sum(pairs == kind) for kind in (1, 2, 3)], float)
    tagger = ToxicTagger(np.zeros(1 << _BITS))
    state = np.zeros(4)  # bias, enter, leave, stay
    state[0] = tagger.bias
    moments = [np.zeros_like(tagger.weights), np.zeros_like(tagger.weights), np.zeros(4), np.zeros(4)]
    for step in range(1, steps + 1):
        tagger.bias, tagger.enter, tagger.leave, tagger.stay = state.tolist()
        scores = (tagger.bias + tagger.weights[distinct].sum(axis=1))[inverse]
        forward, backward = tagger.chain(scores, first)
        odds = forward * backward
        error = odds / (1 + odds) - tags
        before, now = forward[inner - 1], np.exp(np.clip(scores[inner], -_MOST, _MOST)) * backward[inner]
        ways = np.array([np.exp(tagger.enter) * now, np.exp(tagger.leave) * before, np.exp(tagger.stay) * before * now])
        expected = (ways / (1 + ways.sum(axis=0))).sum(axis=1)
        by_word = np.bincount(inverse, error, len(distinct))
        slope = np.bincount(distinct.ravel(), np.repeat(by_word, len(_STARTS)), 1 << _BITS) / len(tags)
        slopes = [slope + penalty * tagger.weights, np.append(error.sum(), expected - seen) / len(tags)]
        for k, (values, grad) in enumerate(zip((tagger.weights, state), slopes, strict=True)):
            mean, square = moments[2 * k : 2 * k + 2]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            values -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return tagger


def learn_tagger(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label",
    per_label: int = 2000, length: int = 1500, seed: int = 11,
) -> ToxicTagger | None:
    """Train on a bounded sample: a passage of ``length`` characters from about ``per_label`` distinct texts of each label.

    ``labels`` has a label, 0 or 1, for some keys. Null labels and texts are left out;
    without texts of both labels there is no tagger. The sample is chosen by hashes, so
    equal tables give equal taggers. Only keys and hashes are shuffled to choose it.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if not (counts.get(0) and counts.get(1)):
        return None
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).dropna()
    draws = texts.select("key", F.xxhash64("text", F.lit(seed)).alias("draw"))
    # Copies have equal draws, and one of them is enough.
    share = F.when(F.col("label") == 1, per_label / counts[1]).otherwise(per_label / counts[0])
    drawn = known.join(draws, "key").where(F.pmod("draw", F.lit(1 << 30)) / float(1 << 30) < share)
    picked = drawn.groupBy("draw", "label").agg(F.min("key").alias("key")).orderBy("draw", "label").limit(4 * per_label)
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - length, F.lit(1))).cast("int") + 1
    passage = F.substring("text", place, F.lit(length)).alias("text")
    sample = texts.join(F.broadcast(picked), "key").select("draw", "label", passage).orderBy("draw", "label", "text").collect()
    if len({r.label for r in sample}) < 2:
        return None
    words = read_words([r.text.encode() for r in sample], Powers())
    tags = label_words(words, np.array([r.label for r in sample]))
    return fit_tagger(words, tags) if tags.any() else None


def tag_documents(documents: DataFrame, tagger: ToxicTagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Toxic words of every whole text: the key, n_words, expected, highest and spans.

    ``expected`` is the sum of the words' probabilities and ``highest`` the greatest of
    them. ``spans`` lists neighbouring words with a probability of one half or more as
    start:end in characters, comma-joined. A null text counts as empty; repeated rows
    each keep their row; without a tagger nothing is toxic; other columns are left out.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def work():
        tagger, powers = shared.value, Powers()

        def run(batch: pa.RecordBatch) -> dict:
            n_words, expected, highest = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            spans: list[list[str]] = [[] for _ in range(batch.num_rows)]
            for row, values in text_chunks(batch):
                words = read_words(values, powers)
                own = slice(row, row + len(values))
                n_words[own] = np.bincount(words.text, minlength=len(values))
                if not tagger or not len(words.starts):
                    continue
                chance = tagger.probabilities(words)
                expected[own] = np.bincount(words.text, chance, len(values))
                np.maximum.at(highest[own], words.text, chance)
                for at, start, end in toxic_spans(words, chance, values):
                    spans[row + at].append(f"{start}:{end}")
            return {
                "key": batch.column("key"), "n_words": n_words, "expected": expected, "highest": highest,
                "spans": [",".join(found) for found in spans],
            }

        return run

    kind = dict(source.dtypes)["key"]
    schema = f"key {kind}, n_words long, expected double, highest double, spans string"
    return map_batches(source, work, schema).withColumnRenamed("key", key)


def toxic_spans(words: Words, chance: np.ndarray, values: list[bytes]) -> list[tuple[int, int, int]]:
    """Stretches of words that are more likely toxic than not: the text and the characters where they start and end."""
    found = np.flatnonzero(chance >= 0.5)
    if not len(found):
        return []
    text = words.text[found]
    joined = (np.diff(found) == 1) & (np.diff(text) == 0)
    first, last = found[np.append(True, ~joined)], found[np.append(~joined, True)]
    chars = np.append(0, np.cumsum(words.data & 0xC0 != 0x80))
    begins = np.cumsum([1, *(len(value) + 1 for value in values)])
    before = chars[begins[words.text[first]]]
    places = words.text[first], chars[words.starts[first]] - before, chars[words.ends[last]] - before
    return list(zip(*(place.tolist() for place in places), strict=True))


def _traits() -> list[Column]:
    """What a document's score depends on: toxic words expected, their density, and the most likely one."""
    amount = F.log(F.col("expected") + 0.1)
    return [amount, amount - F.log(F.col("n_words") + 10.0), F.col("highest"), F.lit(1.0)]


def fit_document_score(tagged: DataFrame, label: str = "label", sample: int = 20_000, seed: int = 11) -> list[float]:
    """Weights of the documents' traits by logistic regression on about ``sample`` labelled documents."""
    draw = F.pmod(F.xxhash64(*[c for c in tagged.columns if c != label], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rows = tagged.where(F.col(label).isNotNull())
    rows = rows.select(*[t.alias(f"t{i}") for i, t in enumerate(_traits())], F.col(label).alias("label"), draw.alias("draw"))
    drawn = rows.where(F.col("draw") < sample / max(rows.count(), 1)).drop("draw").limit(2 * sample).collect()
    data = np.array([tuple(r) for r in drawn], float).reshape(-1, 5)
    traits, truth = data[:, :4], data[:, 4]
    weights = np.zeros(4)
    for _ in range(30):  # Newton's method; the penalty keeps separable data finite
        chance = 1 / (1 + np.exp(-np.clip(traits @ weights, -_MOST, _MOST)))
        slope = traits.T @ (chance - truth) + 0.1 * weights
        curve = (traits.T * (chance * (1 - chance))) @ traits + 0.1 * np.eye(4)
        weights -= np.linalg.solve(curve, slope)
    return weights.tolist()


def score_documents(tagged: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``score``, the probability that a tagged document is toxic, and ``predicted``, 1 from one half on."""
    total = sum((t * w for t, w in zip(_traits(), weights, strict=True)), F.lit(0.0))
    scored = tagged.withColumn("score", 1 / (1 + F.exp(-total)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
