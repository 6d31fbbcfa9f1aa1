"""The tree of digests against one built from Python lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rankforge.llm import manifest

SCHEMA = "id long, source string, text string, tree string, place int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and for each leaf what stands before and after its node on every level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place // arity * arity
            steps[leaf].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + arity])))
            at[leaf] = place // arity
        nodes = [digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], steps


@pytest.mark.parametrize("arity", [2, 3])
def test_like_lists(spark, arity):
    sizes = {None: 2, "": 1, "B": 1, "a": 14, "é": 9}
    rows = [(i, source, f"text {i}" if i else None, "x", 7) for source, n in sizes.items() for i in range(n)]
    rows += [rows[-1], (None, "a", "no id", "x", 7)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("own", manifest.row_digest(["id", "source", "text"]))
    found = manifest.prove_rows(df, "own", "source", ["id"], arity).withColumn("again", manifest.folded("leaf", "steps"))

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row: digest(*map(field, row[:3]))
    tops, proofs = [], []
    for source in sizes:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0))
        top, steps = grow([leaf(r) for r in own], arity)
        tops.append(top)
        proofs.append((own, steps))
    root, above = grow(tops, arity)
    expected = [
        (r[0], r[1], leaf(r), top, root, below + beyond, root)
        for (own, steps), top, beyond in zip(proofs, tops, above) for r, below in zip(own, steps)
    ]
    got = [
        (r.row.id, r.row.source, r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps], r.again) for r in found.collect()
    ]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_changed_rows_do_not_fit(spark):
    df = spark.range(20).select("id", F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("own"))
    found = manifest.prove_rows(df, "own", "source", ["id"])
    assert found.where(manifest.folded(F.sha2(F.lit("other"), 256), "steps") == F.col("root")).count() == 0
    assert manifest.prove_rows(df.where("id < 0"), "own", "source", ["id"]).count() == 0
