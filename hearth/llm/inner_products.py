"""Exact search for the vectors with the largest inner products with each query.

Vectors are met in the order of descending length, so that a query can stop where its own length times
the next vector's is below what it has already found.  Before that, both are rotated onto the directions in which
the vectors vary most: after some of the rotated components, the Cauchy-Schwarz inequality bounds what the rest can add,
and most vectors drop out.  What is left has its inner product computed in full.  The rotation only decides how
soon vectors drop out, never the result.

Queries and vectors are compared in blocks.  A first block of long vectors gives each query a bound, which
keeps it away from all later blocks that are too short to matter.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import checkpoint_root

#: Components in a block of vectors or queries, the most ranges of length, and the components that the rotation is fitted on.
BLOCK_VALUES, BANDS, SAMPLE_VALUES = 1 << 19, 64, 1 << 18

#: Rounding allowance of rotated sums, as a part of the product of both lengths.
_SLACK = 1e-9
_PAIRS = 1 << 21
_EXACT = float(1 << 53)


def _matrix(vectors: pa.ChunkedArray, wide: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), wide)


def _products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of all rows as whole numbers; those beyond the range of a long end at its limits."""
    if largest < _EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), -(1 << 63), (1 << 63) - 1).astype(np.int64)


def best_products(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, rotation: np.ndarray,
                  least: np.ndarray, pairs: int = _PAIRS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, id, score)`` of each query's ``k`` largest inner products, ties to smaller ids; none below ``least``.

    ``own`` holds the queries' ids, which they never find.  About ``pairs`` of a query and a vector are looked at in one go.
    """
    q, v = queries.astype(np.float64) @ rotation, vectors.astype(np.float64) @ rotation
    order = np.argsort(-(v * v).sum(axis=1), kind="stable")
    vectors, v, ids = vectors[order], v[order], ids[order]
    rest = [np.sqrt(np.cumsum(np.pad(m * m, ((0, 0), (0, 1)))[:, ::-1], axis=1)[:, ::-1]) for m in (q, v)]  # length from each component on
    size = [r[:, 0] for r in rest]
    cuts = sorted({0, *(ceil(q.shape[1] * part / 8) for part in (2, 4, 6, 7))})
    step = max(1, pairs // max(1, len(q)))
    bound, found = np.nextafter(least, -np.inf), np.zeros((3, 0), np.int64)
    for start in range(0, len(v), step):
        part = slice(start, start + step)
        rows = np.flatnonzero(size[0] * size[1][start] * (1 + _SLACK) >= bound)
        if not len(rows):
            break
        cols, total = np.arange(len(v))[part], np.zeros((len(rows), len(v[part])))
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            total += q[rows, lo:hi] @ v[cols, lo:hi].T
            limit = total + rest[0][rows, hi, None] * rest[1][cols, hi] + _SLACK * size[0][rows, None] * size[1][cols]
            alive = limit >= bound[rows, None]
            kept, left = alive.any(axis=1), alive.any(axis=0)
            rows, cols, total = rows[kept], cols[left], total[kept][:, left]
        if not total.size:
            continue
        score = _products(queries[rows], vectors[cols], size[0][rows].max() * size[1][cols].max())
        usable = (score >= bound[rows, None]) & (own[rows, None] != ids[cols])
        # The k-th best of this part alone already bounds the result.
        if score.shape[1] > k:
            usable &= score >= np.partition(np.where(usable, score, -(1 << 63)), -k, axis=1)[:, -k, None]
        row, col = np.nonzero(usable)
        found = _best(np.concatenate([found, np.array([rows[row], ids[cols[col]], score[row, col]])], axis=1), k)
        at, count = np.unique(found[0], return_counts=True)
        full = count == k
        worst = found[2][np.cumsum(count)[full] - 1]
        bound[at[full]] = np.maximum(bound[at[full]], np.nextafter(worst.astype(np.float64), -np.inf))
    return tuple(found)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest scores of each query."""
    found = found[:, np.lexsort((found[1], ~found[2], found[0]))]
    place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
    return found[:, place < k]


def largest_inner_products(vectors: DataFrame, queries: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                           block_values: int = BLOCK_VALUES) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` rows with the largest inner products for each row where ``queries`` holds.

    Components are whole numbers.  Ranks start at 1, ties go to the smaller id, and a query has fewer rows if there are fewer vectors.
    Null vectors and those with null components take no part; a shorter vector counts as filled up with zeros; scores beyond
    the range of a long end at its limits.  A query never finds rows of its own id; repeated rows are found as often as they come,
    and a query that is repeated is answered once for each distinct vector.  Other columns are not read, so their names cannot clash.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = F.coalesce(F.forall(vector_col, lambda x: x.isNotNull()), F.lit(False)) & F.col(id_col).isNotNull()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"),
                                        F.coalesce(queries, F.lit(False)).alias("query")).withColumn("length", length).checkpoint()
    n, wide, n_queries = rows.agg(F.count("*"), F.max(F.size("vector")), F.count_if("query")).first()
    if not n_queries:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score long")
    wide = max(1, wide)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(wide) - F.size("vector"))))
    block = max(1, block_values // wide)

    one_in = max(1, n * wide // SAMPLE_VALUES)
    some = rows.where(F.pmod(F.xxhash64("id", "vector"), F.lit(one_in)) == 0).select("vector").limit(max(1, 2 * SAMPLE_VALUES // wide)).toArrow()
    some = _matrix(some["vector"], wide).astype(np.float64)
    some /= max(1.0, np.abs(some).max(initial=0))
    rotation = np.linalg.svd(some.T @ some)[0]

    # Ranges of length, longest first, each in as many parts as its rows need.
    edges = sorted(set(rows.approxQuantile("length", [i / BANDS for i in range(1, BANDS)][::max(1, BANDS * block // n)], 1 / (4 * BANDS))), reverse=True)
    rows = rows.withColumn("band", sum(((F.col("length") <= e).cast("int") for e in edges), F.lit(0)))
    bands = sorted((band, ceil(count / block), longest) for band, count, longest in rows.groupBy("band").agg(F.count("*"), F.max("length")).collect())
    parts = F.element_at(F.create_map(*(F.lit(x) for band, count, _ in bands for x in (band, count))), F.col("band"))
    part = F.pmod(F.xxhash64("id", "vector", F.monotonically_increasing_id()), parts).cast("int")
    held = rows.select("id", "vector", "band", part.alias("part"))
    asking = ceil(n_queries / block)
    asked = rows.where("query").select("id", "vector", "length").distinct().withColumn("query", F.xxhash64("id", "vector"))
    tasks = max(spark.sparkContext.defaultParallelism, 2 * asking * sum(count for _, count, _ in bands))

    def search(table: pa.Table) -> pa.Table:
        asks = pc.is_valid(table["query"])
        queries, vectors = table.filter(asks), table.filter(pc.invert(asks))
        own = queries["id"].to_numpy()
        row, found, score = best_products(_matrix(queries["vector"], wide), own, _matrix(vectors["vector"], wide), vectors["id"].to_numpy(), k, rotation, queries["least"].to_numpy())
        return pa.table({"query": queries["query"].to_numpy()[row], "query_id": own[row], "id": found, "score": score})

    def best_of(asked: DataFrame, held: DataFrame, bands: list[tuple]) -> DataFrame:
        """Searches ``held`` for each query; ``bands`` lists ``(band, first part, last part, longest)``."""
        listed = F.array(*(F.struct(*(F.lit(x).alias(name) for name, x in zip(("band", "from", "to", "longest"), b, strict=True))) for b in bands))
        near = F.filter(listed, lambda b: b["longest"] * F.col("length") * (1 + _SLACK) >= F.col("least"))
        groups = ["asking", "band", "part"]
        asks = asked.withColumn("asking", F.pmod("query", F.lit(asking)).cast("int")).withColumn("near", F.explode(near)).select(
            "asking", "near.band", F.explode(F.sequence("near.from", "near.to")).alias("part"), "id", "vector", "query", "least")
        holds = held.select(F.explode(F.sequence(F.lit(0), F.lit(asking - 1))).alias("asking"), "band", "part", "id", "vector",
                            F.lit(None).cast("long").alias("query"), F.lit(None).cast("double").alias("least"))
        return asks.union(holds).repartition(tasks, *groups).groupBy(*groups).applyInArrow(search, "query long, query_id long, id long, score long")

    first, count, longest = bands[0]
    in_first = (F.col("band") == first) & (F.col("part") == 0)
    found = best_of(asked.withColumn("least", F.lit(float("-inf"))), held.where(in_first), [(first, 0, 0, longest)]).checkpoint()
    others = [(first, 1, count - 1, longest)] * (count > 1) + [(band, 0, count - 1, longest) for band, count, longest in bands[1:]]
    if others:
        bounds = found.groupBy("query").agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("least"))
        bounded = asked.join(bounds, "query", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        found = found.union(best_of(bounded, held.where(~in_first), others))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
