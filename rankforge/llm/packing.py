"""Pack documents into as few fixed-length token sequences as possible.

Best fit is planned on the histogram of piece lengths, which has at most
``capacity`` entries for any corpus. The plan says which ranks of each length go
to which sequences; pieces then take their places by their rank within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankforge.llm.tokens import text_ids
from rankforge.llm.words import map_batches, texts
from rankforge.session import scratch_path

#: Columns of a plan: pieces of ``length`` from rank ``first`` on go to sequences from
#: ``sequence`` on, ``each`` to a sequence, the first of them at ``offset``.
PLAN = ("length", "first", "sequence", "each", "offset")


def plan_best_fit(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over counts of equal lengths, one row of ``PLAN`` for each step.

    Sequences with the same room are handled together: a length goes to the
    sequences with the least room that still holds it, as many to each as fit.
    """
    steps: list[tuple[int, int, int, int, int]] = []
    rooms: list[int] = []
    open_by_room: dict[int, list[tuple[int, int]]] = {}  # room: ranges of sequences (first, count)
    sequences = 0

    def put(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in open_by_room:
                insort(rooms, room)
                open_by_room[room] = []
            open_by_room[room].append((first, count))

    for length in sorted((n for n in histogram if n > 0), reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                first, count, room = sequences, -(-left // each), capacity
                sequences += count
            else:
                room = rooms[at]
                each = room // length
                first, count = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            full = min(count, left // each)
            steps.append((length, rank, first, each, capacity - room))
            put(room - each * length, first, full)
            rank, left, first, count = rank + full * each, left - full * each, first + full, count - full
            if count and left:
                put(room - left * length, first, 1)
                rank, left, first, count = rank + left, 0, first + 1, count - 1
            put(room, first, count)
    return np.array(steps, np.int64).reshape(-1, len(PLAN))


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and cut what is longer than ``capacity``.

    Each piece carries the checksum of its ids, the task that made it and its
    ordinal among that task's pieces of the same length.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def work():
        from pyspark import TaskContext

        ids_of, seen, task = text_ids(tokenizer), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()

        def run(batch: pa.RecordBatch) -> dict:
            rows = []
            for row, ids in enumerate(ids_of.encode_all(texts(batch))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((row, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            row, piece, start, length, crc, tasks, ordinal = np.array(rows, np.int64).T
            return {
                "key": batch.column("key").take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
                "length": length, "ids_crc32": crc, "task": tasks, "ordinal": ordinal,
            }

        return run

    kind = dict(source.dtypes)["key"]
    return map_batches(
        source, work, f"key {kind}, piece int, start long, length long, ids_crc32 long, task long, ordinal long"
    )


def pack(
    documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns the key, piece, start, length, ids_crc32, sequence_id and offset. A
    null or empty text is one piece with the end id alone; repeated rows are packed
    each for itself; an empty table gives no rows; other columns are left out.

    The pieces, without their texts, are written to the shared folder first: ranks
    then stay the same when a lost executor's tasks run again.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "pieces")
    token_pieces(documents, tokenizer, capacity, end_id, key, text).write.parquet(path)
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_best_fit(histogram, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("ordinal"))

    # One number orders the steps by length and first rank, so that one search finds a piece's step.
    steps = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    widest = max([*histogram.values(), 1])
    shared = spark.sparkContext.broadcast((steps, steps[:, 0] * widest + steps[:, 1]))

    def work():
        steps, firsts = shared.value

        def run(batch: pa.RecordBatch) -> dict:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            step = steps[np.searchsorted(firsts, length * widest + rank, "right") - 1]
            nth = rank - step[:, 1]
            out = {name: batch.column(name) for name in ("key", "piece", "start", "length", "ids_crc32")}
            return out | {
                "sequence_id": step[:, 2] + nth // step[:, 3],
                "offset": step[:, 4] + nth % step[:, 3] * length,
            }

        return run

    kind = dict(pieces.dtypes)["key"]
    placed = map_batches(
        ranked.select("key", "piece", "start", "length", "ids_crc32", "rank"), work,
        f"key {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
    return placed.withColumnRenamed("key", key)
