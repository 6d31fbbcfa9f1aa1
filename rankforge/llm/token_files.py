"""Token ids of a corpus in compressed binary form, in the order of the documents' keys.

The format is a Parquet folder whose rows are segments. A segment holds whole documents:
their keys and lengths, one frequency table, and the ids as independent coded blocks that
share this table, each with checkpoints and a checksum. ``task`` and ``segment`` number
the segments in key order, so any of them can be found and decoded alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.llm.rans import FrequencyTable, decode_block, encode_block
from rankforge.llm.tokens import text_ids
from rankforge.llm.words import texts

_SCHEMA = "task int, segment int, n_tokens long, keys binary, lengths binary, counts binary, blocks array<binary>"


def pack_segment(keys: list[int], parts: list[bytes], block_tokens: int) -> dict:
    """The stored columns of a segment, from its documents' keys and ids (four bytes each)."""
    ids = np.frombuffer(b"".join(parts), "<u4")
    counts = np.bincount(ids, minlength=1)
    table = FrequencyTable(counts)
    return {
        "n_tokens": len(ids),
        "keys": np.array(keys, "<i8").tobytes(),
        "lengths": np.array([len(p) // 4 for p in parts], "<u4").tobytes(),
        "counts": zlib.compress(counts.astype("<u4").tobytes(), 1),
        "blocks": [encode_block(ids[at : at + block_tokens], table) for at in range(0, len(ids), block_tokens)],
    }


def unpack_segment(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, lengths and all ids of a segment's documents."""
    table = FrequencyTable(np.frombuffer(zlib.decompress(row["counts"]), "<u4"))
    ids = np.concatenate([np.empty(0, np.uint32), *[decode_block(block, table) for block in row["blocks"]]])
    return np.frombuffer(row["keys"], "<i8"), np.frombuffer(row["lengths"], "<u4"), ids


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int = 2, segment_tokens: int = 1 << 22,
    block_tokens: int = 1 << 19, key: str = "doc_id", text: str = "text",
) -> None:
    """Tokenize every text, append ``end_id`` and write the ids in ascending order of the keys.

    Keys are whole numbers. A null text counts as empty; repeated rows are each written;
    an empty table gives an empty folder; other columns are left out. A task holds one
    segment at a time, which ends with the document that fills ``segment_tokens``.
    """
    source = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ids_of, task = text_ids(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        keys, parts, size, segment = [], [], 0, 0

        def full() -> pa.RecordBatch:
            row = {"task": task, "segment": segment, **pack_segment(keys, parts, block_tokens)}
            types = {"task": pa.int32(), "segment": pa.int32(), "n_tokens": pa.int64(), "blocks": pa.list_(pa.binary())}
            return pa.RecordBatch.from_arrays(
                [pa.array([value], types.get(name, pa.binary())) for name, value in row.items()], names=list(row)
            )

        for batch in batches:
            for own, ids in zip(batch.column("key").to_pylist(), ids_of.encode_all(texts(batch)), strict=True):
                keys.append(own)
                parts.append(ids + end)
                size += len(parts[-1]) // 4
                if size >= segment_tokens:
                    yield full()
                    keys, parts, size, segment = [], [], 0, segment + 1
        if keys:
            yield full()

    source.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, _SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document of a written folder: key, start (ids of all documents before it), n_tokens and ids_crc32.

    Damaged blocks raise an error.
    """
    stored = spark.read.schema(_SCHEMA).parquet(path)
    sizes = stored.select("task", "segment", "n_tokens")
    # One row for each writing task is ordered in a single place; segments are ordered within their task.
    tasks = sizes.groupBy("task").agg(F.sum("n_tokens").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(before.orderBy("task")), F.lit(0)).alias("task_start"))
    inside = F.coalesce(F.sum("n_tokens").over(before.partitionBy("task").orderBy("segment")), F.lit(0))
    starts = sizes.withColumn("inside", inside).join(tasks, "task").select(
        "task", "segment", (F.col("task_start") + F.col("inside")).alias("segment_start")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, lengths, ids = unpack_segment(row)
                ends = np.cumsum(lengths.astype(np.int64))
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (end - n) : 4 * end]) for end, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(keys), row["task"], np.int32)), pa.array(np.full(len(keys), row["segment"], np.int32)),
                        pa.array(keys), pa.array(ends - lengths), pa.array(lengths.astype(np.int64)), pa.array(sums, pa.int64()),
                    ],
                    names=["task", "segment", "key", "offset", "n_tokens", "ids_crc32"],
                )

    decoded = stored.mapInArrow(run, "task int, segment int, key long, offset long, n_tokens long, ids_crc32 long")
    return decoded.join(starts, ["task", "segment"]).select(
        F.col("key").alias(key), (F.col("segment_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
