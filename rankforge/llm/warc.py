"""Write web pages as WARC archives with Spark's text writer, and read archives in parallel.

Reading cuts the files at every version line, ``WARC/1.1``, wherever it stands, so a
payload that holds such a line gives false records. Each piece names its successor: the
offset at which, by its Content-Length, the next record begins. Only records on the chain
from the start of a file are real. Chains are followed inside each split first; pointer
jumping over the splits' entries then finds where each split is entered, in a number of
steps that grows with the logarithm of the splits. Pieces off the chain are joined back
to the record whose payload they belong to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.session import checkpoint_dir, scratch_path

VERSION = b"WARC/1.1\r\n"
_BREAK = b"\r\n\r\n"
_PAGE_ID = "urn:page:"


def page_records(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """One WARC record (column ``value``, without its closing break) for each page.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest page_id is a response; the others are revisits that refer to it and carry
    only the HTTP header. Null html is an empty payload, null urls are written as empty.
    """
    known = pages.select(
        "page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    digests = known.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("size"))
    large = digests.where(F.col("size") >= least_bytes)
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Only page ids and digests meet by digest; the payloads are joined by page id, which no page shares.
    revisits = large.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    def page_uri(column: str) -> Column:
        return F.concat(F.lit(f"<{_PAGE_ID}"), F.col(column).cast("string"), F.lit(">"))

    again = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit(_BREAK.decode()),
    )
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html")))
    header = F.concat(
        F.lit(VERSION.decode()),
        line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page_uri("page_id")),
        line("WARC-Date", "1970-01-01T00:00:00Z"),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        F.when(again, F.concat(
            line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            line("WARC-Refers-To", page_uri("refers_to")),
        )).otherwise(F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2("html", 256))),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    return known.join(revisits, "page_id", "left").withColumn("block", block).select(F.concat(header, "block").alias("value"))


def write_archives(pages: DataFrame, path: str, compression: str = "none", least_bytes: int = 100) -> None:
    """Write the pages' records as WARC files into a new folder."""
    records = page_records(pages, least_bytes)
    records.write.option("lineSep", _BREAK.decode()).option("compression", compression).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The bytes between version lines, in order within each split of a file."""
    return (
        spark.read.option("lineSep", VERSION.decode()).text(path)
        .select(
            F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
        )
    )


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _jump(value: bytes) -> int:
    """Bytes from the end of a piece's version line to the end of the next record's; 0 if it is no record."""
    head, found, _ = value.partition(_BREAK)
    length = _headers(head).get("content-length", "") if found else ""
    return len(head) + int(length) + 2 * len(_BREAK) + len(VERSION) if length.isdecimal() else 0


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split its length (``at`` is -1), and per piece where its chain leaves the split."""
    here, starts, jumps, end = None, [], [], 0

    def followed() -> pa.RecordBatch:
        at = np.array(starts, np.int64)
        after = at + np.array(jumps, np.int64)
        place = np.searchsorted(at, after).clip(max=len(at) - 1)
        target = np.where((at[place] == after) & (after > at), place, np.arange(len(at)))
        while not np.array_equal(further := target[target], target):
            target = further
        file, split = here
        return pa.RecordBatch.from_pydict({
            "file": [file] * (len(at) + 1), "split": pa.array([split] * (len(at) + 1), pa.int64()),
            "at": np.append(at, -1), "leaves": np.append(after[target], end),
        })

    for batch in batches:
        for value, file, split in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if (file, split) != here:
                if starts:
                    yield followed()
                here, starts, jumps, end = (file, split), [], [], 0
            starts.append(end)
            # What stands before a file's first version line leads to its first record.
            jumps.append(len(value) + len(VERSION) if split == 0 and end == 0 else _jump(value))
            end += len(value) + len(VERSION)
    if starts:
        yield followed()


def _entries(spark: SparkSession, path: str) -> DataFrame:
    """For each split of each file, the place of its first real record, counted from its first piece."""
    links_path = scratch_path(spark, "warc-links")
    _pieces(spark, path).mapInArrow(_links, "file string, split long, at long, leaves long").write.parquet(links_path)
    links = spark.read.parquet(links_path)
    in_file = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = links.where("at = -1").select(
        "file", "split", F.coalesce(F.sum("leaves").over(in_file), F.lit(0)).alias("base"), F.col("leaves").alias("size")
    )
    jumps = links.where("at >= 0").join(bases, ["file", "split"]).select(
        "file", (F.col("base") + F.col("at")).alias("at"), (F.col("base") + F.col("leaves")).alias("to")
    )
    ends = bases.groupBy("file").agg(F.max(F.col("base") + F.col("size")).alias("at"))
    reached, count = ends.select("file", F.lit(0).cast("long").alias("at")), 0
    while True:
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = reached.unionAll(further).distinct().checkpoint()
        now = reached.count()
        if now == count or not now:
            break
        count = now
        jumps = jumps.join(jumps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond")), ["file", "to"]).select(
            "file", "at", F.col("beyond").alias("to")
        ).checkpoint()
    if broken := ends.join(reached, ["file", "at"], "left_anti").first():
        raise ValueError(f"the records of {broken.file} do not lead to its end")
    inside = reached.join(bases, "file").where("at >= base and at < base + size")
    return bases.join(
        inside.groupBy("file", "split").agg(F.min(F.col("at") - F.col("base")).alias("entry")), ["file", "split"], "left"
    ).select("file", "split", "base", F.coalesce("entry", F.lit(-1)).alias("entry")).checkpoint()


_RECORDS = (
    "file string, at long, missing long, record_type string, record_id string, refers_to string, digest string, "
    "http_length long, payload binary"
)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each split, joined over false version lines; pieces before its entry have no type."""
    rows: list[tuple] = []
    here, wanted, end, own, parts = None, 0, 0, 0, []

    def closed() -> None:
        if parts and own >= 0:
            head, _, block = VERSION.join(parts).partition(_BREAK)
            fields = _headers(head)
            length = int(fields["content-length"])
            http, _, payload = block[:length].partition(_BREAK)
            rows.append((
                here[0], base + own, max(0, length - len(block)), fields.get("warc-type", ""), fields.get("warc-record-id"),
                fields.get("warc-refers-to"), fields.get("warc-payload-digest"),
                int(_headers(http).get("content-length", len(payload))), payload,
            ))

    def out() -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.binary()]
        names = [part.split()[0] for part in _RECORDS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    for batch in batches:
        for value, file, split, start, entry in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            if (file, split) != here:
                closed()
                here, base, wanted, end, own, parts = (file, split), start, entry, 0, -1, []
            if end == wanted:
                closed()
                first = split == 0 and end == 0
                own, parts = (-1, []) if first else (end, [value])
                wanted = end + (len(value) + len(VERSION) if first else _jump(value))
            elif own >= 0:
                parts.append(value)
            else:
                rows.append((file, base + end, 0, None, None, None, None, None, VERSION + value))
            end += len(value) + len(VERSION)
        if rows:
            yield out()
            rows.clear()
    closed()
    if rows:
        yield out()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder: record_type, record_id, refers_to, digest, http_length and payload.

    ``payload`` is binary; ``http_length`` is the length that the HTTP header states,
    which a revisit keeps from the full page. An archive whose chain of records breaks
    off before its end raises an error; empty files give no rows.
    """
    checkpoint_dir(spark)
    entries = _entries(spark, path)
    # One short row for each split, about a millionth of the archives' size.
    known = F.broadcast(entries.select(F.col("file").alias("in_file"), F.col("split").alias("in_split"), "base", "entry"))
    pieces = _pieces(spark, path)
    parts = (
        pieces.join(known, (pieces.file == known.in_file) & (pieces.split == known.in_split))
        .select("value", "file", "split", "base", "entry")
        .mapInArrow(_records, _RECORDS)
    )
    shown = ["record_type", "record_id", "refers_to", "digest", "http_length", "payload"]
    whole = parts.where("record_type is not null and missing = 0").select(shown)
    if entries.where("entry != 0").isEmpty():
        return whole
    # A payload with a false version line goes on in later splits, whose first pieces belong to it.
    cut = parts.where("missing > 0")
    owners = cut.select("file", F.col("at").alias("owner"))
    tails = (
        parts.where("record_type is null").select("file", "at", F.col("payload").alias("more"))
        .join(owners, "file").where("at > owner")
        .groupBy("file", "at").agg(F.max("owner").alias("owner"), F.first("more").alias("more"))
        .groupBy("file", F.col("owner").alias("at"))
        .agg(F.array_sort(F.collect_list(F.struct(F.col("at").alias("place"), "more"))).alias("tail"))
    )
    joined = "aggregate(tail, payload, (whole, part) -> whole || part.more)"
    mended = cut.join(tails, ["file", "at"]).withColumn(
        "payload", F.expr(f"substring({joined}, 1, int(length(payload) + missing))")
    )
    return whole.unionAll(mended.select(shown))
