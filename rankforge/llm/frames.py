"""Texts as independent compressed frames, and fill-in-the-middle documents made from them.

A stored text is a row of zstandard frames, each of which can be read alone, with the
counts of units and characters up to the end of each frame. A unit is a word with the
white space before it; white space at the end of a text is a unit of its own. A cut
after any number of units is found by decompressing a single frame, and the parts of a
text are put in another order by moving whole frames: only the frames that a cut goes
through are compressed anew. Frames in a row are themselves a valid zstandard stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.llm.words import map_batches, text_bytes

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
#: Marks of the prefix, the suffix and the middle in a rearranged text.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


@cache
def _codec(level: int = 1) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    """The compressor and decompressor that the tasks of a Python worker share."""
    return zstandard.ZstdCompressor(level=level), zstandard.ZstdDecompressor()


def unit_ends(data: bytes) -> np.ndarray:
    """The end of each unit of a UTF-8 text, in bytes."""
    if not data:
        return np.empty(0, np.int64)
    space = _SPACE[np.frombuffer(data, np.uint8)]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(data)) if space[-1] else ends


def n_chars(data: bytes) -> int:
    """Characters of a UTF-8 text: its bytes without those that continue a character."""
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


def compress_text(data: bytes, frame_units: int, level: int = 1) -> tuple[list[bytes], list[int], list[int]]:
    """Frames of ``frame_units`` units, the last one shorter, and the units and characters up to the end of each."""
    ends = unit_ends(data)
    units = [*range(frame_units, len(ends), frame_units), len(ends)] if len(ends) else []
    writer, _ = _codec(level)
    frames, chars, start, total = [], [], 0, 0
    for end in (int(ends[n - 1]) for n in units):
        part = data[start:end]
        total, start = total + n_chars(part), end
        frames.append(writer.compress(part))
        chars.append(total)
    return frames, units, chars


def store_texts(
    documents: DataFrame, path: str, frame_units: int = 4096, level: int = 1, key: str = "doc_id", text: str = "text"
) -> None:
    """Write every text as frames: the key, frames, units and chars, and whether a mark is part of the text.

    A null text counts as empty and has no frames. Repeated rows and null keys are
    kept; an empty table gives an empty folder; other columns are left out.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def work():
        def run(batch: pa.RecordBatch) -> dict:
            data = text_bytes(batch)
            frames, units, chars = zip(*(compress_text(value, frame_units, level) for value in data), strict=True)
            return {
                "key": batch.column("key"), "frames": pa.array(frames, pa.list_(pa.binary())),
                "units": pa.array(units, pa.list_(pa.int64())), "chars": pa.array(chars, pa.list_(pa.int64())),
                "marked": [any(mark in value for mark in (PREFIX, SUFFIX, MIDDLE)) for value in data],
            }

        return run

    kind = dict(source.dtypes)["key"]
    schema = f"key {kind}, frames array<binary>, units array<long>, chars array<long>, marked boolean"
    map_batches(source, work, schema).withColumnRenamed("key", key).write.parquet(path)


class StoredText:
    """A text's frames, cut and read without decompressing the others."""

    def __init__(self, frames: list[bytes], units: list[int], chars: list[int]):
        self.frames, self.units, self.chars = frames, units, chars
        self.writer, self.reader = _codec()

    def cut(self, unit: int) -> tuple[int, bytes, bytes, int]:
        """The frame in which the text's first ``unit`` units end, its parts before and after, and the characters before."""
        at = int(np.searchsorted(self.units, unit))
        data = self.reader.decompress(self.frames[at])
        first = self.units[at - 1] if at else 0
        end = int(unit_ends(data)[unit - first - 1]) if unit > first else 0
        return at, data[:end], data[end:], (self.chars[at - 1] if at else 0) + n_chars(data[:end])

    def parts(self, low: int, high: int) -> tuple[list[list[bytes]], int, int]:
        """Frames of the text up to unit ``low``, from there to ``high`` and beyond, and characters of the first two."""
        i, before, rest, start = self.cut(low)
        j, middle, after, stop = self.cut(high)
        pack = lambda data: [self.writer.compress(data)] if data else []
        if i == j:
            inner = pack(middle[len(before) :])
        else:
            inner = pack(rest) + self.frames[i + 1 : j] + pack(middle)
        return [self.frames[:i] + pack(before), inner, pack(after) + self.frames[j + 1 :]], start, stop - start


def _numbers(key: object, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]


def fill_in_middle(
    stored: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42, key: str = "doc_id"
) -> DataFrame:
    """Move the middle of some stored texts to their end, for training models to fill gaps.

    Hashes of the seed and the key choose ``share`` percent of the texts and two cuts in
    each. Of these texts, ``suffix_first`` percent take the form ``spm``, with suffix, prefix and
    middle in this order, the others ``psm``. Empty texts and those that hold a mark stay ``plain``.

    Returns the key, n (units), form, prefix_chars and middle_chars (null if plain), and
    output, the new text as frames. Equal keys give equal choices, a null key those of an empty one.
    """
    mark = {m: _codec()[0].compress(m) for m in (PREFIX, SUFFIX, MIDDLE)}

    def arranged(own: object, row: StoredText, marked: bool) -> tuple:
        n = row.units[-1] if row.units else 0
        h1, h2, h3, h4 = _numbers(own, seed)
        if not n or marked or h3 % 100 >= share:
            return n, "plain", None, None, row.frames
        (prefix, middle, suffix), before, inside = row.parts(*sorted((h1 % (n + 1), h2 % (n + 1))))
        if h4 % 100 < suffix_first:
            return n, "spm", before, inside, [mark[SUFFIX], *suffix, mark[PREFIX], *prefix, mark[MIDDLE], *middle]
        return n, "psm", before, inside, [mark[PREFIX], *prefix, mark[SUFFIX], *suffix, mark[MIDDLE], *middle]

    def work():
        def run(batch: pa.RecordBatch) -> dict:
            keys, frames, units, chars, marked = (c.to_pylist() for c in batch.columns)
            n, form, before, inside, output = zip(
                *(arranged(k, StoredText(f, u, c), m) for k, f, u, c, m in zip(keys, frames, units, chars, marked, strict=True)),
                strict=True,
            )
            return {
                "key": batch.column(0), "n": pa.array(n, pa.int64()), "form": form, "prefix_chars": pa.array(before, pa.int64()),
                "middle_chars": pa.array(inside, pa.int64()), "output": pa.array(output, pa.list_(pa.binary())),
            }

        return run

    kind = dict(stored.dtypes)[key]
    schema = f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
    source = stored.select(F.col(key).alias("key"), "frames", "units", "chars", "marked")
    return map_batches(source, work, schema).withColumnRenamed("key", key)


def restored(stream: Iterator[bytes], form: str) -> Iterator[bytes]:
    """The original text from the parts of a rearranged one, whose marks are parts of their own.

    Parts that come before their turn are held back.
    """
    if form == "plain":
        yield from stream
        return
    held: dict[bytes, list[bytes]] = {PREFIX: [], SUFFIX: [], MIDDLE: []}
    current = b""
    for part in stream:
        if part in held:
            current = part
        elif current == PREFIX:
            yield part
        else:
            held[current].append(part)
    yield from held[MIDDLE]
    yield from held[SUFFIX]


def frame_digests(arranged: DataFrame, key: str = "doc_id") -> DataFrame:
    """Digests of each rearranged text and of the original rebuilt from it, read frame by frame.

    Adds output_sha256 and restored_sha256 (lowercase hexadecimal) and leaves the output out.
    """
    others = [name for name in arranged.columns if name not in (key, "output")]

    def work():
        _, reader = _codec()

        def digests(frames: list[bytes], form: str) -> tuple[str, str]:
            output, original = hashlib.sha256(), hashlib.sha256()

            def stream() -> Iterator[bytes]:
                for frame in frames:
                    part = reader.decompress(frame)
                    output.update(part)
                    yield part

            for part in restored(stream(), form):
                original.update(part)
            return output.hexdigest(), original.hexdigest()

        def run(batch: pa.RecordBatch) -> dict:
            pairs = map(digests, batch.column("output").to_pylist(), batch.column("form").to_pylist())
            output, original = zip(*pairs, strict=True)
            return {name: batch.column(name) for name in (key, *others)} | {"output_sha256": output, "restored_sha256": original}

        return run

    kinds = dict(arranged.dtypes)
    schema = ", ".join(f"`{name}` {kinds[name]}" for name in (key, *others)) + ", output_sha256 string, restored_sha256 string"
    return map_batches(arranged, work, schema)
