"""Near-duplicate embeddings by randomised-rotation binary codes.

A vector is normalised, rotated at random and kept as the signs of its
components, with the factor that corrects inner products estimated from the
signs. Vectors that lie on the same sides of some band of random hyperplanes
meet in a block; there the estimates, less their error bound, rule out most
pairs and the rest are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.components import connected_components
from cellwatch.llm.tables import read_table, slices, stored

COSINE = 0.98
# Chance that a pair at the threshold meets in some block.
RECALL = 0.9995
# Width of the confidence bound, in standard errors of the estimate.
BOUND = 4.0
# Vectors compared in one task; larger blocks are split into pairs of parts.
BLOCK_ROWS = 512
# Placed vectors that one call compares, in many blocks.
BIN_ROWS = 2048


@lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    basis, scale = np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))
    return basis * np.sign(np.diag(scale))


@lru_cache(maxsize=8)
def hyperplanes(dimensions: int, count: int) -> np.ndarray:
    """Normals of fixed random hyperplanes, one per column. They are drawn
    independently, so a pair that one band separates may still meet in any other."""
    return np.random.default_rng((dimensions, count)).normal(size=(dimensions, count))


def unit_vector(values: list | None) -> np.ndarray | None:
    """The vector scaled to length 1; None if it has no direction."""
    if not values or None in values:
        return None
    vector = np.array(values, dtype=np.float64)
    largest = np.abs(vector).max()
    if not 0 < largest < np.inf:  # false for NaN as well
        return None
    vector /= largest
    return vector / np.linalg.norm(vector)


def plan_bands(rows: int, cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Signs per band and number of bands for a table of ``rows`` vectors: more
    signs keep blocks small as the table grows, more bands keep the recall."""
    signs = max(8, math.ceil(math.log2(max(rows, 2))) - 3)
    agree = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def estimates(rotated: np.ndarray, signs: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Unbiased estimates of the inner products of unit vectors with coded ones."""
    return rotated @ signs.T / (math.sqrt(rotated.shape[1]) * factors)


def error_bound(factors: np.ndarray, dimensions: int, width: float = BOUND) -> np.ndarray:
    """What an estimate may be off by, per coded vector."""
    return width * np.sqrt(np.maximum(1 - factors ** 2, 0)) / factors / math.sqrt(max(dimensions - 1, 1))


def _code(vectors: DataFrame, signs: int, bands: int) -> DataFrame:
    """A row per vector: its unit vector, correction factor and the band values
    that place it, all null where the vector can link with nothing."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            ids, labels, units, factors, places = [], [], [], [], []
            for vec_id, label, values in zip(*(batch.column(n).to_pylist() for n in ("vec_id", "label", "embedding"))):
                unit = unit_vector(values) if vec_id is not None and label is not None else None
                ids.append(vec_id)
                labels.append(label)
                units.append(None if unit is None else unit.tobytes())
                if unit is None:
                    factors.append(None)
                    places.append(None)
                    continue
                rotated = unit @ rotation(len(unit))
                sides = (unit @ hyperplanes(len(unit), bands * signs)).reshape(bands, signs) > 0
                factors.append(np.abs(rotated).sum() / math.sqrt(len(unit)))
                places.append(sides @ (1 << np.arange(signs, dtype=np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(labels, pa.string()), pa.array(units, pa.binary()),
                 pa.array(factors, pa.float64()), pa.array(places, pa.list_(pa.int64()))],
                names=["vec_id", "label", "unit", "factor", "places"])

    return vectors.select("vec_id", F.col("label").cast("string"), "embedding").mapInArrow(
        code, "vec_id long, label string, unit binary, factor double, places array<long>")


def compare_block(rows: pd.DataFrame, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked copies of each vector found in this block, and the first vector
    that links in the block reach from it.

    Where two parts of a split block meet, only pairs across them count. A pair
    that meets in several bands counts in the first.
    """
    units = np.frombuffer(b"".join(rows["unit"])).reshape(len(rows), -1)
    places, copies, part = np.stack(rows["places"].to_numpy()), rows["copies"].to_numpy(), rows["part"].to_numpy()
    band, factors = int(rows["band"].iloc[0]), rows["factor"].to_numpy()
    rotated = units @ rotation(units.shape[1])
    signs = np.where(rotated > 0, 1.0, -1.0)
    bound = error_bound(factors, units.shape[1])
    split = bool((rows["part"] != rows["other"]).any())
    links, group = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    for start in range(0, len(rows), 128):
        here = slice(start, start + 128)
        possible = estimates(rotated[here], signs, factors) + bound >= cosine
        left, right = np.flatnonzero(possible.any(axis=1)) + start, np.flatnonzero(possible.any(axis=0))
        close = (units[left] @ units[right].T >= cosine) & possible[np.ix_(left - start, right)]
        if split:
            close &= part[left][:, None] != part[right]
        a, b = (side[found] for side, found in zip((left, right), np.nonzero(close)))
        fresh = (a != b) & ~(places[a, :band] == places[b, :band]).any(axis=1)
        np.add.at(links, a[fresh], copies[b[fresh]])
        for one in np.unique(a[fresh]):
            near = np.append(group[b[fresh & (a == one)]], group[one])
            group[np.isin(group, near)] = near.min()
    return links, group


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``.

    One row per row of ``vectors``: ``n_links`` other vectors linked directly,
    ``component_id``, the smallest ``vec_id`` that links reach, and ``kept``,
    true for that vector itself. Rows with a null label or with a vector that
    is null, empty, zero or not finite link with nothing. Vectors of
    different lengths do not link. Rows that repeat a ``vec_id`` count as
    vectors of their own; a null ``vec_id`` links with nothing. Columns other
    than ``vec_id``, ``embedding`` and ``label`` are not read.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    total = vectors.count()
    signs, bands = plan_bands(total, cosine)
    coded = stored(_code(vectors, signs, bands), "vector-codes")
    # Equal vectors are one node that counts for all its copies.
    nodes = stored(coded.where("unit IS NOT NULL").groupBy("label", "unit", "factor", "places").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-nodes")
    placed = nodes.select("*", F.posexplode("places").alias("band", "place")).withColumn(
        "block", F.xxhash64("label", F.length("unit"), "band", "place"))
    sizes = placed.groupBy("block").count().where("count > 1")
    parts = F.ceil(F.col("count") / BLOCK_ROWS).alias("parts")
    dealt = (placed.join(sizes.select("block", parts), "block")
             .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("key", F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other"))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Blocks are small, so a task takes many of them in one frame."""
        rows = rows.sort_values(["key", "node"], ignore_index=True)
        nodes, first = rows["node"].to_numpy(), np.arange(len(rows))
        links = np.zeros(len(rows), dtype=np.int64)
        keys = rows["key"].to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(rows)]
        for start, end in zip(starts[:-1], starts[1:]):
            links[start:end], group = compare_block(rows.iloc[start:end], cosine)
            first[start:end] = group + start
        found = links > 0
        return pd.DataFrame({"node": nodes[found], "links": links[found], "first": nodes[first[found]]})

    columns = ("key", "node", "copies", "unit", "factor", "places", "band", "part", "other")
    bins = max(1, math.ceil(total * bands / BIN_ROWS))
    found = stored(dealt.select(*columns).groupBy(F.pmod("key", F.lit(bins)).alias("bin")).applyInPandas(
        compare, "node long, links long, first long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    linked = (nodes.select("label", "unit", "node", "copies")
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(components, "node", "left")
              .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    return (coded.select("vec_id", "label", "unit").join(linked, ["label", "unit"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the whole table."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
