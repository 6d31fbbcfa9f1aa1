"""Find secrets in texts: fixed patterns, and a character network for what they miss.

Every long unbroken token is a candidate, or what the patterns leave of it. The network
sees the candidate and the characters around it, a long one in overlapping windows, and
gives the probability that it holds a secret; candidates with a window at or over the
threshold become spans of kind ``model``.
"""

from __future__ import annotations

import copy
import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.llm.convnet import ByteConvNet
from rankforge.llm.words import map_batches, texts
from rankforge.session import scratch_path

#: Kinds of the fixed patterns, in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_KEYWORDS = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Characters of the shortest candidate.
_LEAST = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{_LEAST},}}")

_BEFORE, _VALUE, _AFTER = 16, 40, 8
#: Characters from one window of a long candidate to the next; any 30 in a row share a window.
_STEP = 10
_ALPHABETS = (
    "0123456789abcdef",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)

#: Findings in a block, about. A block is what one task trains on between two means.
_BLOCK = 20_000
#: Passes over all findings.
_PASSES = 8
#: Steps that a difference of 1 between two logits is counted in.
_STEPS = 256

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the fixed patterns, leftmost and not overlapping within a kind."""
    spans: list[Span] = []
    folded = text.lower()
    if any(word in folded for word in _KEYWORDS):
        spans += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def windows(text: str, start: int, end: int) -> Iterator[bytes]:
    """A candidate with its context as bytes: 16 before, 40 of the candidate, 8 after.

    A longer candidate gives several windows, which together show all its characters.
    Gaps are spaces and characters beyond Latin-1 question marks.
    """
    last = max(start, end - _VALUE)
    for at in (*range(start, last, _STEP), last):
        stop = min(at + _VALUE, end)
        shown = text[max(0, at - _BEFORE) : at].rjust(_BEFORE) + text[at:stop].ljust(_VALUE) + text[stop : stop + _AFTER].ljust(_AFTER)
        yield shown.encode("latin-1", "replace")


def candidates(text: str, known: list[Span]) -> list[tuple[int, int, bool]]:
    """Long tokens (start, end, whether known spans cover them), cut where a known span starts or ends.

    Parts shorter than the shortest candidate are left out.
    """
    covered, reach = [], 0  # stretches that known spans cover, in order and apart from each other
    for _, start, end in known:
        if end > reach:
            covered.append((max(start, reach), end))
            reach = end
    found, at = [], 0
    for m in _CANDIDATE.finditer(text):
        done, end = m.span()
        while at < len(covered) and covered[at][1] <= done:
            at += 1
        own = at
        while own < len(covered) and covered[own][0] < end:
            s, e = covered[own]
            found += [(done, s, False), (max(done, s), min(e, end), True)]
            done, own = min(e, end), own + 1
        found.append((done, end, False))
    return [part for part in found if part[1] - part[0] >= _LEAST]


@dataclass
class SecretModel:
    """A fitted network, the scale that calibrates its logits, and the decision threshold.

    ``precision`` is the share of secrets among the held-out windows at or over the threshold.
    """

    net: ByteConvNet
    scale: float
    shift: float
    threshold: float
    precision: float | None = None

    def probabilities(self, windows: list[bytes]) -> np.ndarray:
        logits = self.net.logits(np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1))
        return 1 / (1 + np.exp(-(self.scale * (logits[:, 1] - logits[:, 0]) + self.shift)))


def labelled_findings(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every distinct candidate window, labelled by whether a fixed pattern covers it."""
    source = documents.select(F.col(text).cast("string").alias("text"))

    def work():
        def run(batch: pa.RecordBatch) -> dict:
            rows = {}
            for value in texts(batch):
                known = pattern_spans(value)
                rows.update(((shown, int(hit)), None) for s, e, hit in candidates(value, known) for shown in windows(value, s, e))
            return {"window": pa.array([r[0] for r in rows], pa.binary()), "label": pa.array([r[1] for r in rows], pa.int32())}

        return run

    return map_batches(source, work, "window binary, label int").distinct()


def _random_string(i: int, rng: np.random.Generator) -> bytes:
    return "".join(rng.choice(list(_ALPHABETS[i % 3]), int(rng.integers(20, _VALUE + 1)))).encode()


def _made_up(negatives: list[bytes], count: int, rng: np.random.Generator) -> list[bytes]:
    """Invented secrets, random strings over common alphabets, in the context of real candidates."""
    out = []
    for i in range(count):
        context = negatives[i % len(negatives)]
        out.append(context[:_BEFORE] + _random_string(i, rng).ljust(_VALUE) + context[_BEFORE + _VALUE :])
    return out


def _made_up_paths(negatives: list[bytes], count: int, rng: np.random.Generator) -> tuple[list[bytes], list[bytes]]:
    """Windows inside invented long tokens of joined real candidates: with a random string among them, and without."""
    size, values = _BEFORE + _VALUE + _AFTER, [shown[_BEFORE : _BEFORE + _VALUE].strip() for shown in negatives]
    with_secret, without = [], []
    for i in range(count):
        mark = b"/-_="[i % 4 : i % 4 + 1]
        path = mark.join(values[k] for k in rng.integers(len(values), size=2 * size // _LEAST))
        at = int(rng.integers(len(path) - size))
        without.append(path[at : at + size])
        secret = _random_string(i, rng)
        before = _BEFORE + int(rng.integers(_VALUE - len(secret) + 1))
        with_secret.append((path[at : at + before - 1] + mark + secret + mark + path[at + before :])[:size])
    return with_secret, without


def _examples(rows: list[tuple[bytes, int]], seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows, labels and which are held out, a fifth: the given ones and invented secrets in their context."""
    rng = np.random.default_rng(seed)
    positives = [shown for shown, label in rows if label]
    negatives = [shown for shown, label in rows if not label]
    if negatives:
        negatives += [shown.upper() for shown in negatives[:: 4]]  # ordinary words in capitals are no secrets either
        count = max(600, len(negatives) // 4)
        inside, ordinary = _made_up_paths(negatives, count, rng)
        positives += _made_up(negatives, count, rng) + inside
        negatives += ordinary
    shown = np.frombuffer(b"".join(positives + negatives), np.uint8).reshape(len(positives) + len(negatives), -1)
    labels = np.r_[np.ones(len(positives), int), np.zeros(len(negatives), int)]
    return shown, labels, rng.random(len(labels)) < 0.2


def _example_blocks(findings: DataFrame, seed: int) -> RDD | None:
    """All findings with their invented company, in blocks that a task can hold. None without unlabelled findings."""
    spark = findings.sparkSession
    path = scratch_path(spark, "findings")
    findings.write.parquet(path)
    rows = spark.read.parquet(path)
    total, unlabelled = rows.agg(F.count("label"), F.count_if(F.col("label") == 0)).first()
    if not unlabelled:
        return None

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        own = sorted(zip(map(bytes, frame["window"]), frame["label"], strict=True))
        shown, labels, held = _examples(own, seed + int(key[0]))
        return pd.DataFrame({"shown": [shown.tobytes()], "labels": [labels.astype(np.uint8).tobytes()], "held": [held.tobytes()]})

    block = F.pmod(F.xxhash64("window", F.lit(seed)), F.lit(-(-total // _BLOCK))).alias("block")
    blocks = scratch_path(spark, "examples")
    rows.groupBy(block).applyInPandas(pack, "shown binary, labels binary, held binary").write.parquet(blocks)

    def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels = np.frombuffer(row.labels, np.uint8).astype(int)
        return np.frombuffer(row.shown, np.uint8).reshape(len(labels), -1), labels, np.frombuffer(row.held, bool)

    return spark.read.parquet(blocks).rdd.map(unpack)


def _trained(blocks: RDD, seed: int) -> ByteConvNet:
    """A network trained on all blocks at once: after each pass, the mean of those that went on from it on one block."""
    net = ByteConvNet(2, seed=seed)
    moments = net.moments()
    for turn in range(_PASSES):
        rate = 0.01 * (1 - turn / _PASSES)

        def learn(block, start=(net, moments), rate=rate, turn=turn):
            shown, labels, held = block
            own, past = copy.deepcopy(start)
            own.fit(shown[~held], labels[~held], epochs=1, rate=rate, seed=seed + turn, moments=past)
            rows = int((~held).sum())
            return rows, [w.astype(float) * rows for w in own.weights() + past]

        rows, sums = blocks.map(learn).treeReduce(lambda a, b: (a[0] + b[0], [x + y for x, y in zip(a[1], b[1], strict=True)]))
        for value, total in zip(net.weights() + moments, sums, strict=True):
            value[...] = total / rows
    return net


def fit_secret_model(findings: DataFrame, recall: float = 0.98, seed: int = 5) -> SecretModel | None:
    """Train on all labelled findings (window, label), then calibrate and choose the threshold.

    Invented secrets join the positives, so that a corpus with few findings still
    teaches what random strings look like, alone and inside long tokens. A fifth of the windows is held out: on it
    the logits are scaled to probabilities by logistic regression, and the threshold is
    the largest at which the given share of held-out secrets is found; the model
    states the precision there. Without unlabelled candidates for contrast there is no model.
    """
    blocks = _example_blocks(findings, seed)
    if blocks is None:
        return None
    net = _trained(blocks, seed)

    def margins(block) -> Counter:
        """Held-out windows by the step their margin is on and their label."""
        shown, labels, held = block
        logits = net.logits(shown[held])
        steps = np.floor((logits[:, 1] - logits[:, 0]).astype(float) * _STEPS).astype(int)
        return Counter(zip(steps.tolist(), labels[held].tolist(), strict=True))

    counted = sorted(blocks.map(margins).treeReduce(lambda a, b: a + b).items())
    margin = np.array([step / _STEPS for (step, _), _ in counted])
    truth, share = np.array([label for (_, label), _ in counted]), np.array([n for _, n in counted], float)
    scale, shift = 1.0, 0.0
    for _ in range(500):
        error = 1 / (1 + np.exp(-(scale * margin + shift))) - truth
        scale -= 0.05 * (np.average(error * margin, weights=share) + 1e-3 * (scale - 1))
        shift -= 0.05 * np.average(error, weights=share)
    model = SecretModel(net, max(scale, 1e-3), shift, 0.5)
    secrets = share * truth
    if secrets.any():
        below = np.cumsum(secrets)  # secrets up to each step
        least = margin[np.searchsorted(below, (1 - recall) * below[-1], side="right")]
        model.threshold = float(1 / (1 + np.exp(-(model.scale * least + model.shift))))
        model.precision = float(secrets[margin >= least].sum() / share[margin >= least].sum())
    return model


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_spans(values: list[str], model: SecretModel | None) -> tuple[list[list[Span]], list[list[Span]]]:
    """For each text, the spans of the fixed patterns and those that the model adds."""
    known = [pattern_spans(value) for value in values]
    added: list[list[Span]] = [[] for _ in values]
    if model:
        unknown = (
            ((row, s, e), shown)
            for row, value in enumerate(values)
            for s, e, hit in candidates(value, known[row])
            if not hit
            for shown in windows(value, s, e)
        )
        secret: dict[tuple[int, int, int], None] = {}
        for part in batched(unknown, 4096):
            chance = model.probabilities([shown for _, shown in part])
            secret.update((part[i][0], None) for i in np.flatnonzero(chance >= model.threshold))
        for row, s, e in secret:
            added[row].append(("model", s, e))
    return known, added


def masked(text: str, spans: list[Span], mask: str) -> str:
    """The text with each stretch covered by spans replaced by the mask."""
    parts, done = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact(documents: DataFrame, model: SecretModel | None, text: str = "text", mask: str = "[removed]") -> DataFrame:
    """All rows and columns as they are, but for secrets in the text, which the mask replaces.

    A column n_chars, if there is one, follows the text's new length. Null texts stay null.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place, sized = documents.columns.index(text), "n_chars" in documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(place).to_pylist()
            known, added = find_spans([value or "" for value in values], shared.value)
            clean = [
                masked(value, own + more, mask) if own or more else value
                for value, own, more in zip(values, known, added, strict=True)
            ]
            columns = batch.columns
            columns[place] = pa.array(clean, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    clean = documents.mapInArrow(run, documents.schema)
    return clean.withColumn("n_chars", F.length(text).cast(documents.schema["n_chars"].dataType)) if sized else clean


def scan(documents: DataFrame, model: SecretModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the pattern spans, and all spans.

    Returns the key, n_assign, n_access, n_hex, base_sha256, spans (kind:start:end in
    code points, comma-joined) and n_model. A null text counts as empty; each repeated
    row keeps its row; other columns are left out.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work():
        model = shared.value

        def run(batch: pa.RecordBatch) -> dict:
            known, added = find_spans(texts(batch), model)
            counts = np.array([[sum(k == kind for k, _, _ in own) for kind in KINDS] for own in known], np.int64).T
            return {
                "key": batch.column("key"), "n_assign": counts[0], "n_access": counts[1], "n_hex": counts[2],
                "base_sha256": [hashlib.sha256(listed(own).encode()).hexdigest() for own in known],
                "spans": [
                    listed(sorted([*own, *more], key=lambda s: (s[1], (*KINDS, "model").index(s[0]))))
                    for own, more in zip(known, added, strict=True)
                ],
                "n_model": np.array([len(more) for more in added], np.int64),
            }

        return run

    kind = dict(source.dtypes)["key"]
    schema = f"key {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_model long"
    return map_batches(source, work, schema).withColumnRenamed("key", key)
