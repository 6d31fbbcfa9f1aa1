"""A Merkle tree over the rows of a dataset, with a proof for each row.

Rows are leaves, in order within their group; runs of neighbouring nodes are hashed to
their parents until each group has one node left, and these nodes form a tree of their
own with a single root. A row's proof lists what stands beside it on every level, so that
anyone with the row and the root can check that the row belongs to the dataset unchanged.

All nodes of a level join their siblings by computed places, and the first of each run
emits the parent. Proofs travel down from the root, so each level moves only its parents.
Digests are lowercase hexadecimal SHA-256 of concatenated text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.session import scratch_path

_STEPS = "array<struct<before:string,after:string>>"
#: The rows of one Spark task share the upper bits of their increasing ids.
_TASK_ROWS = 1 << 33


def row_digest(columns: list[str | Column]) -> Column:
    """Digest of a row: of each value as text its length in bytes, a colon and the value, or a hyphen if it is null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    Rows are sorted across tasks and written, so that places never change; a task then
    counts what stands before its rows of a tree in earlier tasks.
    """
    ordered = rows.repartitionByRange("tree", *order, "digest").sortWithinPartitions("tree", *order, "digest")
    number = F.monotonically_increasing_id()
    rows = _written(ordered.withColumn("number", number), "leaves").withColumn("task", F.floor(F.col("number") / _TASK_ROWS))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy("tree", "task").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("first"))
    parts = parts.select(
        "tree", "task", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    placed = rows.join(parts, ["tree", "task"]).withColumn("place", F.col("number") + F.col("shift"))
    return placed.drop("number", "task", "shift")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add what stands before and after each node in its run of ``arity`` nodes, as joined digests."""
    slot = F.col("place") % arity
    out = nodes
    for shift in range(1, arity):
        sibling = F.col("place") - slot + (slot + shift) % arity
        other = nodes.select("tree", F.col("place").alias("sibling"), F.col("digest").alias(f"digest{shift}"))
        out = out.withColumn("sibling", sibling).join(other, ["tree", "sibling"], "left").drop("sibling")
    # A sibling stands before the node if its shift goes past the end of the run.
    digests = {shift: F.coalesce(f"digest{shift}", F.lit("")) for shift in range(1, arity)}
    before = F.concat(*[F.when(slot + shift >= arity, digest).otherwise("") for shift, digest in digests.items()])
    after = F.concat(*[F.when(slot + shift < arity, digest).otherwise("") for shift, digest in digests.items()])
    return out.select(*nodes.columns, before.alias("before"), after.alias("after"))


def _grown(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Every level with its siblings, and the top node of each tree: tree, digest and height.

    A tree is part of a level as long as it has more than one node there.
    """
    size = leaves.agg(F.max("size")).first()[0] or 1
    nodes, levels = leaves, []
    tops = [nodes.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))]
    while size > 1:
        level = _written(_with_siblings(nodes.where("size > 1"), arity), "level")
        levels.append(level)
        nodes = level.where(F.col("place") % arity == 0).select(
            "tree",
            F.floor(F.col("place") / arity).alias("place"),
            F.ceil(F.col("size") / arity).alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )
        tops.append(nodes.where("size = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
        size = -(-size // arity)
    return levels, reduce(DataFrame.unionByName, tops)


def _proofs(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Leaves with the steps to the root: their own, then those of the tops, whose other columns they take over too.

    ``tops`` has the columns tree, height, steps and others.
    """
    carried = [name for name in tops.columns if name not in ("tree", "height")]
    found = None
    for height in range(len(levels), 0, -1):
        parents = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("parent"), *carried)
        if found is not None:
            parents = parents.unionByName(found.select("tree", F.col("place").alias("parent"), *carried))
        level = levels[height - 1].withColumn("parent", F.floor(F.col("place") / arity))
        steps = F.concat(F.array(F.struct("before", "after")), F.col("steps")).alias("steps")
        own = leaves.columns if height == 1 else ["tree", "place"]
        found = level.join(parents, ["tree", "parent"]).select(*own, steps, *[c for c in carried if c != "steps"])
    alone = leaves.where("size = 1").join(tops.where("height = 0").drop("height"), "tree")
    return alone if found is None else found.unionByName(alone)


def prove_rows(rows: DataFrame, leaf: str, group: str, order: list[str], arity: int = 3) -> DataFrame:
    """Build the tree over all rows and return each row's proof.

    ``leaf`` names the column with the rows' digests. Groups are ordered as text, null
    first, and rows within a group by the columns ``order``, null first, then by digest.

    Returns ``row`` (all columns of the input), leaf, subroot (the group's last node), root,
    and steps: for each level up to the root the joined digests before and after the row's
    node. Repeated rows are leaves of their own, and an empty table gives no rows. All
    columns travel with the rows, so give only those that are needed.
    """
    named = {f"order{i}": F.col(name) for i, name in enumerate(order)}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree")
    source = rows.select(F.struct("*").alias("row"), tree, F.col(leaf).alias("digest"), *[c.alias(n) for n, c in named.items()])
    leaves = _placed(source, list(named)).drop(*named)
    levels, tops = _grown(leaves, arity)

    groups = tops.select(F.lit("").alias("tree"), "digest", F.struct("tree", "height").alias("group"))
    groups = _placed(groups.withColumn("name", F.col("group.tree")), ["name"]).drop("name")
    group_levels, root = _grown(groups, arity)
    root = root.select("tree", "height", F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("root"))
    above = _proofs(groups, group_levels, root, arity).select("group.*", "steps", F.col("digest").alias("subroot"), "root")

    proved = _proofs(leaves, levels, _written(above, "subroots"), arity)
    return proved.select("row", F.col("digest").alias("leaf"), "subroot", "root", "steps")


def folded(leaf: str | Column, steps: str | Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, start, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))
