"""A Merkle manifest: one digest for a table of documents, and a proof for each.

Every document is a leaf. The leaves of a source, in the order of their ids,
are hashed in runs of three until one node is left, and the sources' nodes
likewise, which gives the root of the table. Whoever holds the root can check
a copy of any document: its digest is hashed together with the siblings on
its way up, and must arrive at the same root.

Levels are built in strides. A stored node row links a node to its ancestor
``STRIDE`` levels above and holds the siblings in between, so a recursive
query that climbs from every leaf needs few steps for any number of leaves.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.tables import stored

RUN = 3
STRIDE = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Node rows are repeated for each stretch of this many leaves below them, so
# that no single row is looked up by more leaves than these.
SHARE = 1 << 16
# Node numbers: the number of the first leaf below, times this, plus the pass that made the node.
PASSES = 64

STEPS = "array<struct<left:binary,right:binary>>"
CLIMB = """
WITH RECURSIVE climb(doc_id, leaf, share, node, found, siblings, subroot, root) AS (
    SELECT doc_id, hash, share, parent,
           aggregate(steps, found, (hash, step) ->
                     unhex(sha2(lower(hex(concat(step.left, hash, step.right))), 256))),
           aggregate(steps, X'', (all, step) -> concat(all, step.left, step.right)),
           CASE WHEN closed THEN top END, top
    FROM {leaves}
    UNION ALL
    SELECT c.doc_id, c.leaf, c.share, n.parent,
           aggregate(n.steps, c.found, (hash, step) ->
                     unhex(sha2(lower(hex(concat(step.left, hash, step.right))), 256))),
           aggregate(n.steps, c.siblings, (all, step) -> concat(all, step.left, step.right)),
           coalesce(c.subroot, CASE WHEN n.closed THEN n.top END), n.top
    FROM climb c JOIN {nodes} n ON n.node = c.node AND n.share = c.share
)
SELECT doc_id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, lower(hex(root)) AS root,
       sha2(lower(hex(siblings)), 256) AS proof_sha256, lower(hex(found)) AS folded_root, found = root AS verified
FROM (SELECT * FROM climb LIMIT ALL)  -- LIMIT ALL lifts the limit on rows of a recursive query
WHERE node IS NULL
"""


def row_digest(**changed: Column) -> Column:
    """SHA-256 of a document row: each of ``FIELDS`` with its length in bytes
    before it, ``-`` for null. ``changed`` gives other values for some fields."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*(framed(changed.get(name, F.col(name))) for name in FIELDS)), 256))


def numbered(table: DataFrame, *order: str) -> DataFrame:
    """The table, stored, with ``row``, the place of each row in the given order
    (nulls first), and ``part``, the stretch of rows it was sorted in."""
    placed = stored(table.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("row", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("part", F.shiftright("row", 33))
    before = placed.groupBy("part").count().selectExpr(
        "part", "sum(count) OVER (ORDER BY part) - count - shiftleft(part, 33) AS shift")  # one row for each part
    return placed.join(before, "part").withColumn("row", F.col("row") + F.col("shift")).drop("shift")


def levels_above(width: int) -> int:
    """Levels from ``width`` nodes up to a single one."""
    levels = 0
    while width > 1:
        width, levels = -(-width // RUN), levels + 1
    return levels


def ways_up(hashes: list[bytes], levels: int) -> tuple[list[bytes], list[bytes], bytes]:
    """For each node and each of ``levels`` levels, the siblings to the left and to
    the right of its way up, and the node in which all ways end."""
    left, right = [], []
    count = len(hashes)
    for _ in range(levels):
        runs = [hashes[i:i + RUN] for i in range(0, len(hashes), RUN)]
        left.append([b"".join(run[:i]) for run in runs for i in range(len(run))])
        right.append([b"".join(run[i + 1:]) for run in runs for i in range(len(run))])
        hashes = [sha256(b"".join(run).hex().encode()).digest() for run in runs]
    spans = [RUN ** level for level in range(levels)]
    return ([side[node // span] for node in range(count) for side, span in zip(left, spans)],
            [side[node // span] for node in range(count) for side, span in zip(right, spans)], hashes[0])


def linked(nodes: DataFrame, number: int, stride: int) -> DataFrame:
    """Each node with the link to its ancestor ``stride`` levels above, or to the
    top of its tree if that comes first.

    ``nodes`` holds ``tree``, ``width`` (nodes of the tree on this level),
    ``place`` (of the node among them), ``hash`` and the leaves below it,
    ``row`` to ``last``. Added are ``steps`` (siblings level by level),
    ``parent``, its digest ``top``, its last leaf ``end``, and whether it
    is the top of the tree, ``closed``.
    """
    def link(block: pa.Table) -> pa.Table:
        block = block.sort_by("place").combine_chunks()
        levels = levels_above(block["width"][0].as_py())
        up = min(levels, stride)
        left, right, top = ways_up(block["hash"].to_pylist(), up)
        count = block.num_rows
        steps = pa.ListArray.from_arrays(
            pa.array(np.arange(count + 1) * up, pa.int32()),
            pa.StructArray.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["left", "right"]))
        parent = block["row"][0].as_py() * PASSES + number
        added = {"steps": steps, "parent": pa.array([parent] * count, pa.int64()),
                 "top": pa.array([top] * count, pa.binary()),
                 "end": pa.array([block["last"][count - 1].as_py()] * count, pa.int64()),
                 "closed": pa.array([levels <= stride] * count)}
        return reduce(lambda table, item: table.append_column(*item), added.items(), block)

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in nodes.schema)
    return stored(nodes.groupBy("tree", F.expr(f"place div {RUN ** stride}")).applyInArrow(
        link, f"{schema}, steps {STEPS}, parent long, top binary, end long, closed boolean"), "nodes")


def linked_trees(nodes: DataFrame, number: int, stride: int) -> list[DataFrame]:
    """All passes over the trees of ``nodes``, from the lowest level to their tops."""
    passes = [linked(nodes, number, stride)]
    block = RUN ** stride
    while not passes[-1].where("NOT closed").isEmpty():
        number += 1
        above = passes[-1].where(f"NOT closed AND place % {block} = 0").selectExpr(
            "parent AS node", "tree", f"(width + {block - 1}) div {block} AS width", f"place div {block} AS place",
            "top AS hash", "row", "end AS last")
        passes.append(linked(above, number, stride))
    return passes


def check_documents(leaves: DataFrame, stride: int = STRIDE) -> DataFrame:
    """Build the manifest of ``leaves`` and check a copy of each document with it.

    ``leaves`` has ``doc_id``, ``source``, ``hash`` (the document's digest) and
    ``found`` (that of the copy). One row for each of them: ``leaf``,
    ``subroot`` of its source, ``root``, ``proof_sha256`` of the siblings on
    the way up, ``folded_root`` as it follows from the copy, and
    ``verified``, whether it equals the root.

    Null sources are one source, and the first; null ids come first in theirs.
    Rows that repeat an id are leaves each, ordered by digest. Without rows
    there is no manifest and no result. ``stride`` changes how many levels a
    stored link spans, not the result.
    """
    rows = numbered(leaves.select("doc_id", "source", "hash", "found"), "source", "doc_id", "hash")
    spans = rows.groupBy("part", "source").agg(F.min("row").alias("low"), F.count("*").alias("count"))
    sources = spans.groupBy("source").agg(F.min("low").alias("tree"), F.sum("count").alias("width"))
    spans = (spans.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
             .select(F.col("part").alias("span"), "name", "tree", "width"))
    rows = (rows.join(spans, (F.col("part") == F.col("span")) & F.col("source").eqNullSafe(F.col("name")))
            .selectExpr("doc_id", "found", "tree", "width", "row - tree AS place", "hash", "row", "row AS last"))
    trees = linked_trees(rows, 1, stride)
    tops = reduce(DataFrame.unionByName, [
        level.where("closed AND place = 0").selectExpr("parent AS node", "top AS hash", "tree AS first", "end AS last")
        for level in trees])
    tops = numbered(tops, "first")
    width = tops.count()
    upper = linked_trees(tops.selectExpr("node", "0L AS tree", f"{width}L AS width", "row AS place", "hash",
                                         "first AS row", "last"), 1 + len(trees), stride)
    upper = [level.withColumn("parent", F.expr("CASE WHEN NOT closed THEN parent END")).withColumn("closed", F.lit(False))
             for level in upper]
    columns = ("node", "steps", "parent", "top", "closed")
    nodes = reduce(DataFrame.unionByName, [
        level.selectExpr(*columns, f"explode(sequence(row div {SHARE}, last div {SHARE})) AS share")
        for level in [*trees[1:], *upper]])
    climbing = trees[0].selectExpr("doc_id", "hash", "found", "steps", "parent", "top", "closed",
                                   f"row div {SHARE} AS share")
    return leaves.sparkSession.sql(CLIMB, leaves=climbing, nodes=stored(nodes, "links"))
