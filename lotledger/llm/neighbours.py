"""Nearest neighbours by inner product with query-aware collision counting.

Vectors get one more component that makes all norms equal, so the largest
inner product is the smallest distance. A query opens a window around its own
value in each of many random projections and widens all windows step by step
(virtual rehashing: nothing is hashed again). Vectors that lie in enough
windows at once are compared with the query exactly. The windows hold much of
a block, so they are read off its whole projections, not off sorted ones.

The stated queries meet all vectors in blocks, and the best of each block are
merged. So a task holds one block of vectors and one of queries at any size.
A block holds vectors of similar length only, since one very long vector would
make all others look alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

PROJECTIONS = 128
#: Share of the projections in whose windows a vector must lie.
COLLISIONS = 0.7
#: Windows widen by this factor until enough vectors collide.
WIDEN = 1.25
#: Least share of a block's vectors that is compared exactly, and least number. With fewer, or with
#: fewer projections, true neighbours are lost in full blocks of vectors without clusters.
COMPARED_SHARE, COMPARED = 0.2, 200
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096

FOUND = "query_id long, vec_id long, score double"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector divided by its largest component, so that no square overflows."""
    return vectors / np.abs(vectors).max(1, keepdims=True)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The ``k`` best vectors of the block that each query finds: (query numbers, vector numbers, scores)."""
    n, dim = vectors.shape
    # Scores are those of the vectors as given; the search is the same for scaled ones.
    given, given_queries = vectors, queries
    vectors, queries = vectors / np.abs(vectors).max(), _scaled(queries)
    longest = float(np.sqrt((vectors ** 2).sum(1)).max())
    rng = np.random.default_rng(20170)
    directions = rng.standard_normal((dim + 1, PROJECTIONS))
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    projected = (np.column_stack([vectors, rest]) @ directions).T.astype(np.float32, order="C")
    scale = longest / np.maximum(np.sqrt((queries ** 2).sum(1)), 1e-300)
    centres = ((queries * scale[:, None]) @ directions[:-1]).astype(np.float32)
    away, inside = np.empty_like(projected), np.empty(projected.shape, bool)
    needed = min(n, max(COMPARED, k + 1, int(COMPARED_SHARE * n)))
    threshold = int(COLLISIONS * PROJECTIONS)
    width = 0.5 * longest
    found = []
    for q in range(len(queries)):
        half = width
        np.abs(np.subtract(projected, centres[q][:, None], out=away), out=away)
        while True:
            np.less_equal(away, np.float32(half), out=inside)
            near = np.flatnonzero(inside.view(np.uint8).sum(0, dtype=np.uint8) >= threshold)
            if len(near) >= needed or half > 1e3 * longest:
                break
            half *= WIDEN
        if half > width * WIDEN:
            width = half / WIDEN
        elif len(near) > 3 * needed:
            width /= WIDEN
        near = near[ids[near] != query_ids[q]]
        scores = np.einsum("ij,j->i", given[near], given_queries[q])
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((np.full(len(best), q), near[best], scores[best]))
    return [np.concatenate(x) for x in zip(*found)]


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        ids, query_ids = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        q, v, score = search_block(ids, _matrix(vectors.column("embedding")), query_ids,
                                   _matrix(queries.column("embedding")), k)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[v], "score": score})
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without null ids and without null, zero or non-finite vectors."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest vectors found for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on them.
    Candidates are all vectors but those with the query's id. Nearest first,
    ties to the smaller id. Unusable vectors take no part. Only vectors of one
    length are compared.
    """
    vectors = usable(vectors)
    queries = vectors.where(is_query)
    # Doublings of the largest component; there are some two thousand of them at most.
    size = F.floor(F.log2(F.array_max(F.transform("embedding", F.abs)))).cast("int")
    vectors, queries = (df.withColumns({"size": size, "dim": F.size("embedding")}) for df in (vectors, queries))
    sizes = vectors.groupBy("size").agg(F.count("*").alias("n")).collect()
    blocks = {row.size: row.n // BLOCK_VECTORS + 1 for row in sizes}
    query_blocks = queries.count() // BLOCK_QUERIES + 1
    in_size = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]) if blocks else F.create_map(F.lit(0), F.lit(1))

    def dealt(count):
        return F.pmod(F.xxhash64("vec_id"), count).cast("int")

    def every(count):
        return F.explode(F.sequence(F.lit(0), count - 1))
    keys = ["size", "block", "query_block", "dim"]
    own = vectors.withColumn("block", dealt(in_size[F.col("size")])).withColumn("query_block", every(F.lit(query_blocks)))
    asked = (queries.withColumn("query_block", dealt(F.lit(query_blocks))).drop("size")
             .select("*", F.explode(in_size).alias("size", "blocks")).withColumn("block", every(F.col("blocks"))))
    found = own.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search(k), FOUND)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
