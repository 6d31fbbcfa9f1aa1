"""Remove long word sequences that an earlier document already has, by recompression.

A text is a sequence of symbols, at first its words. Runs of one word are named first;
then every round names pairs of neighbours, a left symbol followed by a right one. Which
symbols are left or right, and every new name, depends on the symbols alone, so equal
passages get equal symbols in their interior wherever they stand. For each symbol the
rounds also keep the stretch of words that decided it, so it is known exactly which
windows of words are bound to show it.

A window of words is represented by the first symbol that was decided inside it; windows
can only be equal if these symbols are. Neighbouring windows with one representative make
a region. Spark brings together the regions of each symbol: equal regions settle all
their windows at once, and only where a symbol stands in different regions are single
windows compared, which happens at the ends of repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.llm.words import BASE, Powers, map_batches, mixed, named_words, span_names, text_bytes, text_chunks
from rankforge.session import scratch_path

#: Rounds of naming pairs. After them a symbol covers about six words.
ROUNDS = 6
_ROWS = "symbol long, region long, doc long, first int, count int, settled boolean"


def symbols(names: np.ndarray, walls: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Top symbols of a sequence: their names, and the start and end of the stretch that decided each.

    Walls join with nothing, so a symbol decided by a wall has it in its stretch.
    """
    wall = np.zeros(len(names), bool)
    wall[walls] = True
    # A run is known by its words and the two different words around it.
    first = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | wall[1:]))
    end = np.append(first[1:], len(names))
    size = (end - first).astype(np.uint64)
    symbol = np.where(size > 1, mixed(names[first] + size * np.uint64(BASE)), names[first])
    wall, low, high = wall[first], first - 1, end + 1
    for number in range(rounds):
        left = (mixed(symbol + np.uint64(number + 1)) & np.uint64(1)).astype(bool)
        joins = np.append(left[:-1] & ~left[1:] & ~wall[:-1] & ~wall[1:], False)
        pair = mixed(mixed(symbol) + np.append(symbol[1:], symbol[:1]))
        # A left symbol is decided together with what follows it, a right one with what precedes it.
        new_high = np.where(left, np.append(high[1:], high[-1]), high)
        new_low = np.where(left, low, np.append(low[0], low[:-1]))
        kept = ~np.append(False, joins[:-1])
        symbol, wall, low, high = np.where(joins, pair, symbol)[kept], wall[kept], new_low[kept], new_high[kept]
    return symbol, low, high


def regions(names: np.ndarray, walls: np.ndarray, width: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Regions of a sequence: symbol, name of the region's words, first window and number of windows.

    Windows without a symbol, as in long runs of one word, stand for themselves; equal
    ones that follow each other make one region.
    """
    name = span_names(names, powers)
    symbol, low, high = symbols(names, walls)
    gaps = np.diff(walls) - 1
    fits = np.maximum(gaps - width + 1, 0)
    ends = np.cumsum(fits)
    starts = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(walls[:-1] + 1 - (ends - fits), fits)
    if not len(starts):
        return (np.empty(0, np.uint64), np.empty(0, np.uint64), starts, starts)
    place = np.searchsorted(low, starts)
    shown = place < len(symbol)
    place[~shown] = 0
    shown &= high[place] <= starts + width
    own = np.where(shown, place.astype(np.uint64), 0)
    bare = np.flatnonzero(~shown)
    own[bare] = name(starts[bare], starts[bare] + width)
    new = np.append(True, (own[1:] != own[:-1]) | (shown[1:] != shown[:-1]) | (starts[1:] != starts[:-1] + 1))
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin, real = starts[first], shown[first]
    region = np.where(real, name(begin, begin + count - 1 + width), own[first])
    return np.where(real, symbol[place[first]], own[first]), region, begin, count


def _settle(table: list[np.ndarray]) -> list[np.ndarray]:
    """Sort rows by symbol, region and document, and settle those whose region a smaller document here has."""
    order = np.lexsort((table[2], table[1], table[0]))
    symbol, region, doc, first, count = (column[order] for column in table)
    new = np.flatnonzero(np.append(True, (symbol[1:] != symbol[:-1]) | (region[1:] != region[:-1])))
    settled = doc > np.repeat(doc[new], np.diff(np.append(new, len(doc))))
    # Settled rows need no company; their document spreads them over the tasks.
    symbol = np.where(settled, mixed(doc.view(np.uint64)), symbol)
    return [symbol.view(np.int64), region.view(np.int64), doc, first.astype(np.int32), count.astype(np.int32), settled]


def _record_batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


_NAMES = [part.split()[0] for part in _ROWS.split(", ")]


def _text_regions(width: int):
    """All regions of each document; of ``wanted`` ones, where given, each single window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            keys = batch.column("key").to_numpy()
            wanted = batch.column("wanted").to_pylist() if "wanted" in batch.schema.names else None
            for row, own in text_chunks(batch):
                names, walls = named_words(own, powers)
                if wanted is None:
                    symbol, region, begin, count = regions(names, walls, width, powers)
                else:
                    spans = [(walls[i] + 1 + s["first"], s["count"]) for i in range(len(own)) for s in wanted[row + i] or ()]
                    sizes = np.array([n for _, n in spans], np.int64)
                    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    begin = np.repeat(np.array([s for s, _ in spans], np.int64), sizes) + within
                    symbol = region = span_names(names, powers)(begin, begin + width)
                    count = np.ones(len(begin), np.int64)
                if len(begin):
                    place = np.searchsorted(walls, begin) - 1
                    yield _record_batch(_settle([symbol, region, keys[row + place], begin - walls[place] - 1, count]), _NAMES)

    return run


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by symbol, region and document: settled regions, and those left to compare by windows.

    Keeps the last region's smallest document, and the rows of a symbol that has shown
    one region so far, so a symbol of any frequency passes through in little memory.
    """
    last, waiting = None, None
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(6)]
        done = columns[5].astype(bool)
        if done.any():
            yield _record_batch([c[done] for c in columns[2:]], _NAMES[2:])
        columns = [c[~done] for c in columns]
        if waiting is not None:
            columns = [np.concatenate(pair) for pair in zip(waiting, columns, strict=True)]
            waiting = None
        symbol, region, doc = columns[:3]
        if not len(doc):
            continue
        new_symbol = np.append(True, symbol[1:] != symbol[:-1])
        new = new_symbol | np.append(True, region[1:] != region[:-1])
        starts = np.flatnonzero(new)
        smallest = np.repeat(doc[starts], np.diff(np.append(starts, len(doc))))
        group = np.cumsum(new_symbol) - 1
        several = np.bincount(group[starts]) > 1
        if last is not None and symbol[0] == last[0]:
            several[0] = True
            if region[0] == last[1]:
                smallest[: starts[1] if len(starts) > 1 else len(doc)] = last[2]
        settled = doc > smallest
        open_ones = ~settled & several[group]
        if several[-1]:
            last = (symbol[-1], region[-1], smallest[-1])
        else:
            last, held = None, ~settled & (group == group[-1])
            waiting = [c[held] for c in columns]
        out = settled | open_ones
        yield _record_batch([*(c[out] for c in columns[2:5]), settled[out]], _NAMES[2:])


def _by_symbol(rows: DataFrame) -> DataFrame:
    return rows.repartition("symbol").sortWithinPartitions("symbol", "region", "doc").mapInArrow(_compared, _ROWS.split(", ", 2)[2])


def remove_repeats(documents: DataFrame, width: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word inside a window of ``width`` words that also stands in a document with a smaller key.

    Returns the key (a whole number), n_words, n_removed, kept_text (the other words
    joined by spaces) and its kept_sha256. Windows are judged on the input. Null texts
    have no words; repeated keys do not remove each other's words; an empty table gives
    no rows; other columns are left out.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    path = scratch_path(spark, "repeated-regions")
    _by_symbol(source.mapInArrow(_text_regions(width), _ROWS)).write.parquet(path)
    found = spark.read.parquet(path)

    def by_document(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("doc").alias("key")).agg(F.collect_list(F.struct("first", "count")).alias("wanted"))

    # Both joins below read this one exchange of the texts.
    placed = source.repartition("key")
    unsure = placed.join(by_document(found.where("not settled")), "key", "left")
    windows = _by_symbol(unsure.mapInArrow(_text_regions(width), _ROWS)).where("settled")
    covered = placed.join(by_document(found.where("settled").unionAll(windows)), "key", "left")

    def work():
        def run(batch: pa.RecordBatch) -> dict:
            rows = []
            for data, spans in zip(text_bytes(batch), batch.column("wanted").to_pylist(), strict=True):
                words = data.split()
                total = len(words)
                if spans:
                    steps = np.zeros(total + 1, np.int64)
                    first = np.array([s["first"] for s in spans])
                    np.add.at(steps, first, 1)
                    np.add.at(steps, first + np.array([s["count"] for s in spans]) - 1 + width, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                kept = b" ".join(words)
                rows.append((total, total - len(words), kept.decode(), hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows, strict=True))
            return {"key": batch.column("key"), **dict(zip(("n_words", "n_removed", "kept_text", "kept_sha256"), columns, strict=True))}

        return run

    schema = "key long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    return map_batches(covered, work, schema).withColumnRenamed("key", key)
