"""Fill-in-the-middle documents against a plain version that works on whole strings."""

from __future__ import annotations

import hashlib
import re

import zstandard

from rankforge.llm import frames

TEXTS = [
    None, "", " ", "\n\t", "one", " one", "one ", "two  words\n", "É! è\n\n  ça va bien", "a <P> b", "<S>", "x" * 3000,
    "same text here", "same text here", *(" ".join(f"w{i}-{k}" for k in range(i * 3)) + "\n" * (i % 3) for i in range(40)),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(key: int, text: str) -> tuple:
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha(f"42:{key}")
    h = [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, sha(text), sha(text)
    if h[3] % 100 < 80:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), sha(output), sha(text)


def test_like_whole_strings(spark, tmp_path):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, key string")
    for frame_units in (1, 5, 4096):
        path = f"file://{tmp_path}/{frame_units}"
        frames.store_texts(documents, path, frame_units=frame_units)
        arranged = frames.fill_in_middle(spark.read.parquet(path))
        found = {r[0]: tuple(r[1:]) for r in frames.frame_digests(arranged).collect()}
        assert found == {i: plain_version(i, t or "") for i, t in enumerate(TEXTS)}
    row = arranged.where("form = 'psm'").first()
    stream = zstandard.ZstdDecompressor().stream_reader(b"".join(row.output), read_across_frames=True)
    assert stream.read().startswith(b"<P>")


def test_no_rows_and_null_keys(spark, tmp_path):
    schema = "doc_id long, text string"
    for name, rows in (("none", []), ("null", [(None, "a b c d e f"), (None, "a b c d e f")])):
        frames.store_texts(spark.createDataFrame(rows, schema), f"file://{tmp_path}/{name}")
        found = frames.frame_digests(frames.fill_in_middle(spark.read.parquet(f"file://{tmp_path}/{name}"))).collect()
        assert len(found) == len(rows) and len(set(found)) <= 1
