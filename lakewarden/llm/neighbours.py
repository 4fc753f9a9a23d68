"""Approximate nearest neighbours by a permutation index.

A vector is described by the order in which a fixed set of pivots lies around
it: vectors close to each other see the nearest pivots in nearly the same
order.  Every pivot has an inverted file with the place it takes in each
vector's order.  A query reads the files of its own nearest pivots, ranks all
vectors by the footrule distance between the orders, and computes the exact
inner product only for the best of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.frames import corpus_table
from lakewarden.operators.ordered import top_k_per_group

PIVOTS = 256
# Pivots are chosen far apart from a sample of so many vectors.
PIVOT_SAMPLE = 2048
# A vector is posted in the files of its nearest pivots, at most so many.
POSTED = 128
# Share of each block that is ranked exactly, and the footrule distance (as a
# share of the largest sum) up to which a vector is too close to be left out.
EXACT_SHARE = 0.2
CLOSE = 0.15
# Numbers held by one block of vectors; queries come in blocks of as many rows.
BLOCK_NUMBERS = 1 << 18
SCHEMA = "query_id bigint, vec_id bigint, score double"


def usable(vector: Column) -> Column:
    """True for vectors that have components, all finite, and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows of ``sample``, each the one farthest from those before; copies are no use as pivots."""
    chosen = [0]
    gap = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(sample)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


class PivotOrders:
    """Orders of the pivots around vectors.

    Nearness is by largest inner product, so vectors get one more component
    that brings all to the length of the longest; the angle then decides.
    """

    def __init__(self, pivots: np.ndarray, longest: float):
        self.longest = longest
        self.pivots = self._levelled(pivots)
        self.posted = min(POSTED, len(pivots))

    def _levelled(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return np.column_stack([scaled, rest])

    def nearest(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """The nearest pivots of each vector, nearest first. A query points along its own direction only."""
        level = np.column_stack([vectors, np.zeros(len(vectors))]) if query else self._levelled(vectors)
        return np.argsort(-(level @ self.pivots.T), axis=1, kind="stable")[:, :self.posted]

    def files(self, vectors: np.ndarray) -> np.ndarray:
        """One row per pivot: its place in each vector's order, ``posted`` where the vector isn't posted."""
        places = np.full((len(vectors), len(self.pivots)), self.posted, np.uint8)
        np.put_along_axis(places, self.nearest(vectors), np.arange(self.posted, dtype=np.uint8)[None], 1)
        return np.ascontiguousarray(places.T)


def search_block(
    orders: PivotOrders, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and inner products of its best ``k`` vectors of one block."""
    files = orders.files(vectors)
    own = np.arange(orders.posted, dtype=np.uint8)[:, None]
    exact = max(10 * k, int(EXACT_SHARE * len(ids)))
    found = []
    for query_id, query, pivots in zip(query_ids, queries, orders.nearest(queries, query=True)):
        places = files[pivots]
        footrule = (np.maximum(places, own) - np.minimum(places, own)).sum(axis=0, dtype=np.int32)
        bound = np.partition(footrule, exact - 1)[exact - 1] if exact < len(ids) else footrule.max()
        near = np.flatnonzero((footrule <= max(bound, CLOSE * orders.posted**2)) & (ids != query_id))
        scores = np.einsum("ij,j->i", vectors[near], query)
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((ids[near][best], scores[best]))
    return found


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Nearness is the inner product in double precision, ties go to the smaller
    id, and rows with the query's own id are left out.  Vectors that are null,
    zero, of another than the most common length, or that hold null or
    non-finite components take no part.  Every block of vectors meets every
    block of queries; tasks hold one pair of blocks at a time.  Near copies of
    a query are all ranked exactly, however many there are.
    """
    spark = vectors.sparkSession
    pick = [F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]
    index, asked = (df.select(*pick).where("id is not null").where(usable(F.col("vector"))) for df in (vectors, queries))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = index.groupBy(F.size("vector").alias("d")).agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"))
    common = sizes.orderBy(F.desc("n"), "d").first()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    d = common.d
    index, asked = index.where(F.size("vector") == d), asked.where(F.size("vector") == d)
    sample = index.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).toArrow()
    orders = PivotOrders(spread_pivots(_matrix(sample.column("vector"), d), PIVOTS), common.longest)
    rows = max(1, BLOCK_NUMBERS // d)
    index_blocks, query_blocks = -(-common.n // rows), max(1, -(-asked.count() // rows))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        results = []
        if block.num_rows and wanted.num_rows:
            query_ids = wanted.column("id").to_numpy()
            results = list(zip(query_ids, search_block(
                orders, block.column("id").to_numpy(), _matrix(block.column("vector"), d), query_ids,
                _matrix(wanted.column("vector"), d), k)))
        none = np.zeros(0)
        return pa.table({
            "query_id": np.concatenate([none.astype(np.int64), *[np.full(len(i), q) for q, (i, _) in results]]),
            "vec_id": np.concatenate([none.astype(np.int64), *[i for _, (i, _) in results]]),
            "score": np.concatenate([none, *[s for _, (_, s) in results]]),
        })

    left = dealt(index, "block", index_blocks, "wanted", query_blocks).groupBy("block", "wanted")
    right = dealt(asked, "wanted", query_blocks, "block", index_blocks).groupBy("block", "wanted")
    found = left.cogroup(right).applyInArrow(search, SCHEMA)
    best = top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k, ["vec_id"])
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = corpus_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
