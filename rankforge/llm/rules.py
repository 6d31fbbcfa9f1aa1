"""Quality rules as a ledger: measure each text once, keep failure bits, apply policies later.

The ledger has one row per document with its measurements and ``failed``, a bitmask
in which bit i is set when rule i of ``RULES`` fails. A policy names the rules that
remove a document, so a new policy or an ablation needs no second look at the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.words import WordNames, map_batches, text_bytes, window_names

#: A rule's name and the SQL condition under which a document fails it. The order fixes the bits.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "few_letter_words": "10 * n_letter_words < 6 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}

#: Versions of the policy: the rules that remove a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

_WIDTH = 5
_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: ASCII characters that are neither letters nor white space; others count as letters.
_NO_LETTERS = bytes(i for i in range(128) if not chr(i).isalpha() and i not in _SPACES)
_MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words", "n_capitals",
)


def repeated_words(names: np.ndarray, width: int = _WIDTH) -> int:
    """Words inside a window of ``width`` words that occurs twice or more, first occurrence included."""
    windows = window_names(names, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(len(windows) + 1, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    steps = np.zeros(len(names) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return int((np.cumsum(steps[:-1]) > 0).sum())


def measure(data: bytes, names: WordNames) -> tuple[int, ...]:
    """The measurements of one text in UTF-8, in the order of ``_MEASURES``."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    packed = data.translate(None, _SPACES)
    chars = len(packed) if packed.isascii() else len(packed.decode())
    return (
        len(words),
        chars,
        len(packed) - len(packed.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(names.of(words)),
        len(data.translate(None, _NO_LETTERS).split()),
        len(packed) - len(packed.translate(None, _CAPITALS)),
    )


def ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, its measurements and the bitmask of failed rules.

    A null text counts as empty; repeated rows each keep their own row; other
    columns are left out. An empty table gives an empty ledger.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def work():
        names = WordNames()

        def run(batch: pa.RecordBatch) -> dict:
            rows = [measure(data, names) for data in text_bytes(batch)]
            columns = np.array(rows, np.int64).T
            return {"key": batch.column("key"), **dict(zip(_MEASURES, columns, strict=True))}

        return run

    kind = dict(source.dtypes)["key"]
    measured = map_batches(source, work, f"key {kind}, " + ", ".join(f"{m} long" for m in _MEASURES))
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.select(F.col("key").alias(key), *_MEASURES, failed.cast("long").alias("failed"))


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) != 0


def ablation(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those only this rule removes.

    Rows are first counted by bitmask, so at most ``2 ** len(RULES)`` rows are left
    to combine, whatever the size of the ledger.
    """
    mask = policy_mask(POLICIES[policy])
    counts = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    named = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, n in enumerate(RULES) if n in POLICIES[policy]]))
    return (
        counts.select("bits", "count", named.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
        )
    )
