"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Distinct fingerprints are laid out in tiles by the population counts of their four
16-bit parts. Flipping a bit changes one of these counts by one, so two fingerprints
within the radius lie in tiles whose counts differ by no more than the radius in all;
every other pair of tiles is skipped. The remaining pairs are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.components import connected_components, star_links
from rankforge.llm.words import map_batches, text_bytes
from rankforge.session import scratch_path

_PARTS = 4
_BITS = 64 // _PARTS
#: Pairs compared at once in a task.
_BLOCK = 1 << 20
#: Links held in a task before they are thinned to stars.
_LINKS = 1 << 20


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes.

    A-Z are lower-cased; a text with fewer words than a shingle is one shingle, and
    a text without words has the fingerprint zero.
    """
    words = data.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65535):
        bits = np.unpackbits(hashes[at : at + 65535].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's key and fingerprint (its 64 bits as a long)."""
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def work():
        def run(batch: pa.RecordBatch) -> dict:
            values = np.array([fingerprint(data, shingle_words) for data in text_bytes(batch)], np.uint64)
            return {"key": batch.column("key"), "fingerprint": values.view(np.int64)}

        return run

    kind = dict(source.dtypes)["key"]
    return map_batches(source, work, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def _tile(value: Column) -> Column:
    """Population counts of the parts, five bits and a margin for each."""
    counts = [F.bit_count(F.shiftrightunsigned(value, _BITS * i).bitwiseAND(F.lit((1 << _BITS) - 1))) for i in range(_PARTS)]
    return sum((count.cast("long") * (1 << 6 * i) for i, count in enumerate(counts)), F.lit(0).cast("long"))


def _near_tiles(radius: int) -> list[int]:
    """Steps from a tile to itself and to half of the tiles that may hold links; the other half looks back."""
    steps = (d for d in product(range(-radius, radius + 1), repeat=_PARTS) if sum(map(abs, d)) <= radius and d >= (0,) * _PARTS)
    return [sum(x << 6 * i for i, x in enumerate(d)) for d in steps]


def _compared(radius: int):
    """Compares, tile by tile, the fingerprints that live there with those that visit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, own, own_nodes = None, np.empty(0, np.uint64), np.empty(0, np.int64)
        found_a, found_b, held = [], [], 0

        def thinned() -> None:
            nonlocal found_a, found_b, held
            a, b = star_links(np.concatenate(found_a), np.concatenate(found_b))
            found_a, found_b, held = [a], [b], len(a)

        def links() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found_a[0]), pa.array(found_b[0])], names=["a", "b"])

        for batch in batches:
            tile, part, visits, value, node = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            value = value.view(np.uint64)
            cuts = np.flatnonzero((np.diff(tile) != 0) | (np.diff(part) != 0) | (np.diff(visits) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(tile)], strict=True):
                if end == start:
                    continue
                place = (tile[start], part[start])
                if place != here:
                    here, own, own_nodes = place, value[:0], node[:0]
                if not visits[start]:
                    own, own_nodes = np.append(own, value[start:end]), np.append(own_nodes, node[start:end])
                    continue
                step = max(1, _BLOCK // max(1, len(own)))
                for at in range(start, end, step):
                    stop = min(at + step, end)
                    i, j = np.nonzero(np.bitwise_count(value[at:stop, None] ^ own[None, :]) <= radius)
                    a, b = node[at:stop][i], own_nodes[j]
                    apart = a != b
                    if apart.any():
                        found_a.append(a[apart])
                        found_b.append(b[apart])
                        held += int(apart.sum())
                        if held > _LINKS:
                            thinned()
                            if held > _LINKS // 2:
                                yield links()
                                found_a, found_b, held = [], [], 0
        if found_a:
            thinned()
            yield links()

    return run


def near_links(distinct: DataFrame, radius: int = 2, tile_rows: int = 16_384) -> DataFrame:
    """Links (a, b) that join all nodes whose distinct fingerprints are within the radius.

    ``distinct`` has one row for each fingerprint, with its ``node``. Links found in
    one task are thinned to stars, so a large group of near copies gives about as many
    links as it has members. Tiles of more than ``tile_rows`` rows are split over tasks.
    """
    tiled = distinct.select("fingerprint", "node", _tile(F.col("fingerprint")).alias("tile"))
    # At most 17 ** 4 tiles exist, about 1 MB, whatever the number of documents.
    sizes = F.broadcast(
        tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("parts"))
    )
    homes = tiled.join(sizes, "tile").select(
        "tile", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int").alias("part"), F.lit(0).alias("visits"), "fingerprint", "node"
    )
    steps = F.explode(F.array(*[F.lit(s).cast("long") for s in _near_tiles(radius)]))
    visits = (
        tiled.select("fingerprint", "node", "tile", steps.alias("step"))
        .select("fingerprint", "node", (F.col("tile") + F.col("step")).alias("tile"))
        .join(sizes, "tile")
        .select("tile", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("visits"), "fingerprint", "node")
    )
    return (
        homes.unionAll(visits)
        .repartition("tile", "part")
        .sortWithinPartitions("tile", "part", "visits")
        .mapInArrow(_compared(radius), "a long, b long")
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns the key (a whole number), ``fingerprint`` as 16 hexadecimal digits and
    ``component_id``, the smallest key reachable. Null and empty texts have the
    fingerprint zero and are linked like any other; each repeated row keeps its row;
    an empty table gives no rows; other columns are left out.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(documents, shingle_words, key, text).write.parquet(path)
    marked = spark.read.parquet(path)
    distinct = marked.groupBy("fingerprint").agg(F.min(key).cast("long").alias("node"))
    groups = connected_components(near_links(distinct, radius))
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(named, "fingerprint").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
