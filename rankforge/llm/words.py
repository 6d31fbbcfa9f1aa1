"""Words of a text and 64-bit names for words and word windows, equal on every executor.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, which is what ``bytes.split()`` returns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Odd multiplier of the polynomial hashes.
BASE = 0x9E3779B97F4A7C1B
#: Bytes of text that are named at once. Naming takes about 45 times as much memory.
_CHUNK = 1 << 18
#: A byte that no UTF-8 text holds stands between documents.
_WALL = b" \xff "
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True


class WordNames(dict):
    """Word (bytes) to its 64-bit hash; remembers at most ``limit`` words at a time."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        name = self[word] = xxhash.xxh64_intdigest(word)
        return name

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """The 64-bit name of each window of ``width`` consecutive words, by its start.

    Names of windows of 1, 2, 4, ... words are joined, so the cost grows with the
    logarithm of the width.
    """
    count = len(names) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, block, size = None, 0, names, 1
    while True:
        if width & size:
            if total is None:
                total = block
            else:
                power = np.uint64(pow(BASE, size, 1 << 64))
                length = len(names) - done - size + 1
                total = total[:length] * power + block[done : done + length]
            done += size
        if done == width:
            return mixed(total[:count])
        power = np.uint64(pow(BASE, size, 1 << 64))
        block = block[:-size] * power + block[size:]
        size *= 2


def map_batches(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict | None]], schema: str
) -> DataFrame:
    """Run a function over Arrow batches; ``make`` is called once in each task.

    The function returns the output columns by name in the order of ``schema``,
    or None for no rows.
    """
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            if batch.num_rows and (out := work(batch)) is not None:
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in (out[n] for n in names)],
                    names=names,
                )

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's strings; null counts as empty."""
    return [x or "" for x in batch.column(column).to_pylist()]


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's strings in UTF-8; null counts as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of an odd number modulo 2 ** 64 and of its inverse, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = max(count, 1 << 16)
            base, inverse = np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(size, b))) for b in (base, inverse))
        return self.up[:count], self.down[:count]


def span_names(values: np.ndarray, powers: Powers):
    """A function that names any spans [start, end) of a sequence by their content."""
    up, down = powers.to(len(values) + 1)
    sums = np.append(np.uint64(0), np.cumsum(values * up[:-1]))
    return lambda start, end: mixed((sums[end] - sums[start]) * down[start])


def named_words(batch: list[bytes], powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Names of the words of several texts in one array, and the places of the walls around each text."""
    data = np.frombuffer(_WALL.join([b"", *batch, b""]), np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return span_names(_LETTERS[data], powers)(starts, ends), np.flatnonzero(data[starts] == 0xFF)


def text_chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of a batch in groups of about ``_CHUNK`` bytes, each with the row it starts at."""
    start, size, own = 0, 0, []
    for row, data in enumerate(text_bytes(batch)):
        own.append(data)
        size += len(data)
        if size >= _CHUNK:
            yield start, own
            start, size, own = row + 1, 0, []
    if own:
        yield start, own
