"""WARC archives of made-up pages, written and read back."""

from __future__ import annotations

import hashlib

import pytest

from rankforge.llm import warc

TRAP = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 7\r\n\r\nHTTP/1.1 200 OK\r\n\r\n"


def pages(spark):
    html = [None, "", "small", "small", "é" * 60, "é" * 60, "a" * 100, "x" + TRAP * 40 + "end", TRAP, "\r\n\r\n" * 50, "long " * 30_000 + TRAP * 3]
    html += [f"page {i} " * 300 + (TRAP if i % 3 == 0 else "") for i in range(60)]
    rows = [(i, f"http://a.example/{i}" if i % 2 else None, h, "x") for i, h in enumerate(html)]
    return html, spark.createDataFrame(rows, "page_id long, url string, html string, value string")


@pytest.mark.parametrize(("compression", "split"), [("none", "128m"), ("none", "9k"), ("gzip", "9k")])
def test_round_trip_rejects_false_records(spark, tmp_path, compression, split):
    html, table = pages(spark)
    warc.write_archives(table.repartition(3), f"file://{tmp_path}/warc", compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = warc.read_archives(spark, f"file://{tmp_path}/warc").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {int(r.record_id[len("<urn:page:") : -1]): r for r in rows}
    assert len(rows) == len(found) == len(html)
    for page, text in enumerate(html):
        data, row = (text or "").encode(), found[page]
        assert row.digest == "sha256:" + hashlib.sha256(data).hexdigest()
        assert row.http_length == len(data)
        if page == 5:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("revisit", "<urn:page:4>", b"")
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, data)


def test_empty_and_broken_archives(spark, tmp_path):
    _, table = pages(spark)
    warc.write_archives(table.limit(0), f"file://{tmp_path}/none")
    assert warc.read_archives(spark, f"file://{tmp_path}/none").count() == 0
    warc.write_archives(table.coalesce(1), f"file://{tmp_path}/cut")
    file = next((tmp_path / "cut").glob("part-*"))
    broken = file.read_bytes()[:-3000]
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "a.warc").write_bytes(broken)
    with pytest.raises(ValueError, match="do not lead"):
        warc.read_archives(spark, f"file://{tmp_path}/broken")
