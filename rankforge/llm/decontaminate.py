"""Find benchmark items inside documents, also with small edits.

Words are the symbols. An item is present where a window of the document is within the
edit limit of it. Each item is cut into one piece more than the limit, so such a window
holds at least one piece unedited, whatever the edits are. Pieces are looked up in the
documents, and the stretches that an item could fill around one are then checked exactly;
no match within the limit is lost.

Only stretches that hold enough word pairs of the benchmark are checked: an edit destroys
at most two pairs, so a stretch without them cannot be within the limit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.llm.words import Powers, map_batches, named_words, text_chunks, window_names

#: A-Z to lower case, other ASCII characters that are no letters or digits to a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Bits of a name that a first look-up uses.
_NAME_BITS = 20
#: Words of a piece that are looked up; longer pieces are known by their first ones.
_PIECE = 8
#: Finds of pieces that are handled at once.
_FINDS = 1 << 20


def plain_names(batch: list[bytes], powers: Powers) -> list[np.ndarray]:
    """For each UTF-8 text the names of its lower-cased words, without ASCII punctuation."""
    names, walls = named_words([data.translate(_PLAIN) for data in batch], powers)
    return [names[start + 1 : end] for start, end in zip(walls[:-1], walls[1:], strict=True)]


def edit_distance_inside(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The smallest edit distance of the item to any window of the text, and where that window ends.

    Columns of the distance table are kept as bits of whole numbers, one bit for each
    word of the item.
    """
    rows = len(item)
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        places[word] |= 1 << i
    full, top = (1 << rows) - 1, 1 << (rows - 1)
    rises, falls, distance, best, end = full, 0, rows, rows, 0
    for at, word in enumerate(text.tolist(), 1):
        same = places.get(word, 0)
        diagonal = same | falls
        across = (((same & rises) + rises) ^ rises) | same
        up, down = (falls | ~(across | rises)) & full, rises & across
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = (down | ~(diagonal | up)) & full, up & diagonal
        if distance < best:
            best, end = distance, at
    return best, end


class NameSet:
    """Sorted 64-bit names, with a table of their first bits that rules out most others."""

    def __init__(self, names: np.ndarray):
        self.names = np.sort(names)
        self.bits = np.zeros(1 << _NAME_BITS, bool)
        self.bits[self.names >> np.uint64(64 - _NAME_BITS)] = True

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the known ones among the given names, and the range of each in the sorted names."""
        hits = np.flatnonzero(self.bits[names >> np.uint64(64 - _NAME_BITS)])
        low, high = (np.searchsorted(self.names, names[hits], side) for side in ("left", "right"))
        known = high > low
        return hits[known], low[known], high[known]


@dataclass
class BenchmarkIndex:
    """Items as word names, their word pairs, and their pieces by the number of words looked up."""

    items: list[tuple[int, np.ndarray]]
    edit_share: float
    lengths: np.ndarray = field(init=False)
    limits: np.ndarray = field(init=False)
    pairs: NameSet = field(init=False)
    pieces: dict[int, tuple[NameSet, np.ndarray, np.ndarray]] = field(init=False)

    def __post_init__(self) -> None:
        self.lengths = np.array([len(words) for _, words in self.items], np.int64)
        self.limits = np.array([self.limit(len(words)) for _, words in self.items], np.int64)
        self.pairs = NameSet(np.unique(np.concatenate([np.empty(0, np.uint64), *(window_names(words, 2) for _, words in self.items)])))
        found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for i, (_, words) in enumerate(self.items):
            count = int(self.limits[i]) + 1
            width = min(len(words) // count, _PIECE)
            names = window_names(words, width)
            found[width] += [(int(names[at]), i, at) for at in (j * len(words) // count for j in range(count))]
        self.pieces = {}
        for width, rows in found.items():
            names, items, places = (np.array(c, kind) for c, kind in zip(zip(*sorted(rows), strict=True), ("u8", "i8", "i8"), strict=True))
            self.pieces[width] = NameSet(names), items, places

    def limit(self, length: int) -> int:
        """Edits allowed in an item of so many words."""
        return int(self.edit_share * length)


def stretches(words: np.ndarray, index: BenchmarkIndex) -> Iterator[tuple[int, int, int]]:
    """Stretches of a document that could hold an item: (item's place in the index, first word, end)."""
    count = None
    for width, (names, items, places) in index.pieces.items():
        hits, low, high = names.find(window_names(words, width))
        if not len(hits):
            continue
        if count is None:
            count = np.zeros(len(words) + 1, np.int64)
            count[index.pairs.find(window_names(words, 2))[0] + 1] = 1
            count = np.cumsum(count)
        total = np.cumsum(high - low)
        cuts = np.searchsorted(total, np.arange(_FINDS, total[-1], _FINDS))
        for own in np.split(np.arange(len(hits)), np.unique(cuts)):
            sizes = high[own] - low[own]
            ends = np.cumsum(sizes)
            entry = np.arange(sizes.sum()) + np.repeat(low[own] - (ends - sizes), sizes)
            item = items[entry]
            start = np.repeat(hits[own], sizes) - places[entry]
            limit, length = index.limits[item], index.lengths[item]
            first, end = np.maximum(start - limit, 0), np.minimum(start + length + limit, len(words))
            full = count[end] - count[first] >= length - 1 - 2 * limit
            item, first, end = item[full], first[full], end[full]
            order = np.lexsort((end, first, item))
            item, first, end = item[order], first[order], end[order]
            # Stretches of one item that overlap are checked as one.
            opens = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (first[1:] > end[:-1]))[: len(item)])
            closes = np.append(opens[1:], len(item))[: len(opens)] - 1
            yield from zip(item[opens].tolist(), first[opens].tolist(), end[closes].tolist(), strict=True)


def item_matches(words: np.ndarray, index: BenchmarkIndex) -> list[tuple[int, int, int, int]]:
    """Items present in a document: (item's place in the index, distance, first word, end)."""
    best: dict[int, tuple[int, int, int, int]] = {}
    for item, first, end in stretches(words, index):
        pattern = index.items[item][1]
        distance, last = edit_distance_inside(pattern, words[first:end])
        if distance <= index.limits[item] and (item not in best or distance < best[item][1]):
            best[item] = (item, distance, max(0, first + last - len(pattern)), first + last)
    return list(best.values())


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.2, min_words: int = 8,
    block: int = 20_000, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item it holds, with at most ``edit_share`` of the item's words edited.

    Returns the key, item_id, distance (in words), item_words, first_word and end_word of
    the best match. Items of fewer than ``min_words`` words occur by chance and are
    not searched for; null texts hold nothing. Repeated documents each give their
    rows, repeated items are searched once. The benchmark is read in blocks of
    ``block`` items, which bounds what is sent to the executors.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    powers = Powers()
    items, blocks = [], []
    known = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_key).cast("long"), F.col(item_text).cast("string"))
    for item_id, value in known.distinct().toLocalIterator():
        words = plain_names([value.encode()], powers)[0]
        if len(words) >= min_words:
            items.append((item_id, words))
        if len(items) == block:
            blocks.append(items)
            items = []
    kind = dict(source.dtypes)["key"]
    schema = f"key {kind}, item_id long, distance int, item_words int, first_word int, end_word int"
    found = None
    for part in [*blocks, items]:
        shared = spark.sparkContext.broadcast(BenchmarkIndex(part, edit_share))

        def work(shared=shared):
            index, powers = shared.value, Powers()

            def run(batch: pa.RecordBatch) -> dict:
                rows = [
                    (row, index.items[item][0], distance, len(index.items[item][1]), first, end)
                    for start, own in text_chunks(batch)
                    for row, words in enumerate(plain_names(own, powers), start)
                    for item, distance, first, end in item_matches(words, index)
                ]
                columns = np.array(rows, np.int64).reshape(-1, 6).T
                return {
                    "key": batch.column("key").take(pa.array(columns[0])), "item_id": columns[1],
                    **{n: c.astype(np.int32) for n, c in zip(("distance", "item_words", "first_word", "end_word"), columns[2:], strict=True)},
                }

            return run

        own = map_batches(source, work, schema)
        found = own if found is None else found.unionAll(own)
    return found.withColumnRenamed("key", key)
