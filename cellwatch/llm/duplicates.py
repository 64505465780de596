"""Near-duplicate documents by weighted minwise signatures and exact checks.

1. Each text becomes its set of five-word shingles and a signature. Texts with
   equal sets are one class from here on.
2. Bands of the signature that agree tie texts into candidate clusters.
3. Texts of a cluster that agree in a band are linked if their similarity,
   computed exactly from the shingles, is high enough. A cluster too large for
   one task is dealt out twice at random, which finds enough of these links
   to tie nearly all of its similar texts together; texts that agree in a band
   and are still apart are then compared as well, so no candidate is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.components import connected_components
from cellwatch.llm.shingles import dart_signatures, mix, shingles
from cellwatch.llm.tables import read_table, slices, stored, texts_of

SIMILARITY = 0.8
# 24 bands of 6 coordinates miss a pair of similarity 0.8 once in 1,500 times.
BANDS, BAND_ROWS = 24, 6
# Shingles compared in one task; a text counts for 100 more.
TASK_SHINGLES = 100_000


def _sign(documents: DataFrame) -> DataFrame:
    """``doc_id``, digest of the shingle set, its size, and a hash per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            sets = [shingles(text) for text in texts_of(batch)]
            signatures = dart_signatures(sets, None, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
            bands = np.full(signatures.shape[:2], 1, dtype=np.uint64) * np.arange(BANDS, dtype=np.uint64)
            for row in range(BAND_ROWS):
                bands = mix(bands + signatures[:, :, row])
            digests = [int(np.add.reduce(mix(s + np.uint64(1)))) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.array(digests, np.uint64).view(np.int64)),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
                names=["doc_id", "digest", "size", "bands"])

    return documents.mapInArrow(sign, "doc_id long, digest long, size long, bands array<long>")


def pack_shingles(shingle_set: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, a quarter less to shuffle. Among the
    ``TASK_SHINGLES`` of a comparison, two that differ look alike once in
    50,000 comparisons, and then count as one shared shingle."""
    return np.unique(shingle_set >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack_shingles(data: bytes) -> np.ndarray:
    """The set of numbers that :func:`pack_shingles` wrote."""
    filled = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    filled[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return filled.view("<u8").ravel()


def link_similar(sets: list[np.ndarray], classes: np.ndarray, bands: np.ndarray,
                 similarity: float = SIMILARITY) -> np.ndarray:
    """For each set, the smallest class that links reach from its own. Linked are
    sets of at least ``similarity`` that agree in one of their ``bands``.

    Sets of the largest class are not compared with each other, since every
    link that matters has an end outside it.
    """
    sizes = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners, starts = np.repeat(np.arange(len(sets)), sizes), np.cumsum(sizes) - sizes
    group = classes.copy()
    names, counts = np.unique(classes, return_counts=True)
    marked = np.zeros(len(distinct), dtype=bool)
    for index in np.flatnonzero(classes != names[counts.argmax()]):
        own = codes[starts[index]:starts[index] + sizes[index]]
        marked[own] = True
        shared = np.bincount(owners[marked[codes]], minlength=len(sets))
        marked[own] = False
        near = group[(shared >= similarity * (sizes + sizes[index] - shared) - 1e-9)
                     & (bands == bands[index]).any(axis=1)]
        group[np.isin(group, near)] = near.min()
    return group


def _compare(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the classes whose documents are similar within a group.

    ``groups`` has ``key``, ``node`` and ``class``, the class that the node is
    already known to be in; classes that are the same need no link. The groups
    are written first: where they are small, the planner then knows it and
    sends them to the texts instead of shuffling the texts to them.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        classes = rows["class"].to_numpy()
        reached = link_similar([unpack_shingles(data) for data in rows["shingles"]], classes,
                               np.stack(rows["bands"].to_numpy()))
        links = pd.DataFrame({"a": classes, "b": reached})
        return links[links["a"] != links["b"]].drop_duplicates()

    return stored(groups, "groups").join(texts, "node").groupBy("key").applyInPandas(compare, "a long, b long")


def _part(seed: int) -> Column:
    """A random one of the parts that a group is dealt over."""
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.col("parts"))


def _link_clusters(members: DataFrame, bands: DataFrame, texts: DataFrame) -> DataFrame:
    """All links needed to tie similar members of each cluster together.

    ``members`` has ``cluster``, ``node`` and ``size``; ``bands`` has ``node``
    and ``band``.
    """
    weight = F.sum(F.col("size") + 100)
    parts = F.ceil(F.col("weight") / TASK_SHINGLES).cast("long").alias("parts")
    weights = members.groupBy("cluster").agg(weight.alias("weight")).select("cluster", parts)
    members = stored(members.join(weights, "cluster"), "members")
    small = members.where("parts = 1").select(F.xxhash64("cluster").alias("key"), "node")
    large = members.where("parts > 1")
    twice = [large.select(F.xxhash64("cluster", _part(seed), F.lit(seed)).alias("key"), "node") for seed in (1, 2)]
    dealt = small.unionByName(twice[0]).unionByName(twice[1]).withColumn("class", F.col("node"))
    links = stored(_compare(dealt, texts), "near-links")

    # What is left: members of large clusters that agree in a band and are not tied yet.
    classes = connected_components(links).withColumnRenamed("component", "class")
    placed = stored(bands.join(large.select("node", "size"), "node").join(classes, "node", "left")
                    .withColumn("class", F.coalesce("class", "node")), "placed")
    mixed = (placed.groupBy("band", "class").agg(F.count("*").alias("count"), weight.alias("weight"))
             .groupBy("band").agg(F.max_by("class", F.struct("count", "class")).alias("main"),
                                  F.count("*").alias("classes"), F.sum("weight").alias("weight"))
             .where("classes > 1").select("band", "main", parts))
    dealt = placed.join(mixed, "band").withColumn("part", _part(1))
    # Every part of a band meets every part of its members outside the main class.
    loose = dealt.where("class != main").select("band", "node", "class", F.col("part").alias("other"))
    meetings = (dealt.select("band", "part").distinct().join(loose.select("band", "other").distinct(), "band"))
    key = F.xxhash64("band", "part", "other").alias("key")
    met = (dealt.join(meetings, ["band", "part"]).select(key, "node", "class")
           .unionByName(loose.join(meetings, ["band", "other"]).select(key, "node", "class")))
    return links.unionByName(stored(_compare(met, texts), "loose-links"))


def group_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document.

    A class holds the documents that links of similarity 0.8 or more connect;
    its id is the smallest ``doc_id`` in it. Similarity is the share of common
    five-word shingles, without regard to case and punctuation. Null and empty
    texts are each a class of their own. Rows that repeat a ``doc_id`` count as
    one document if their texts agree, else their classes are joined; rows
    without ``doc_id`` are left out. Only ``doc_id`` and ``text`` are read.

    A link joins two texts that are similar and agree in a band of their
    signatures; a pair of similarity 0.8 agrees in none once in 1,500 times, and
    then shares a class only through links with other texts. This holds for
    clusters of any size.
    """
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = stored(_sign(documents), "signatures")
    # One node for each distinct set of shingles: the first document that has it.
    filled = signed.where("size > 0")
    nodes = stored(filled.groupBy("digest", "size", "bands").agg(F.min("doc_id").alias("node")), "nodes")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    candidates = bands.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(candidates).withColumnRenamed("component", "cluster")
    members = stored(clusters.join(nodes.select("node", "size", "bands"), "node"), "clusters")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("bands"),
                 pa.array([pack_shingles(shingles(text)) for text in texts_of(batch)], pa.binary())],
                names=["node", "bands", "shingles"])

    texts = stored(documents.withColumnRenamed("doc_id", "node").join(members.select("node", "bands"), "node")
                   .mapInArrow(cut, "node long, bands array<long>, shingles binary"), "shingles")
    copies = filled.join(nodes.select("digest", "size", "node"), ["digest", "size"]).select(
        F.col("doc_id").alias("a"), F.col("node").alias("b"))
    classes = connected_components(_link_clusters(members.drop("bands"), bands, texts).unionByName(copies))
    return (signed.select("doc_id").distinct().join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("class_id")))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return group_duplicates(read_table(spark, data_dir, "documents"))
