"""Near-duplicate vectors by an exact range join in a metric space.

On unit vectors a cosine bound is a bound on distance.  Pivots split the space into cells, each
vector at home in the cell of its nearest pivot.  By the triangle inequality a vector can only be near
something in another cell if it is not much farther from that cell's pivot than from its own; into those cells
it is copied as a visitor.  Every cell then finds all partners of its own vectors by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import connected_components, spanning_links
from hearth.session import checkpoint_root

#: Linked vectors have at least this cosine.
MIN_COSINE = 0.95

#: Vectors at home in a cell on average, the most pivots (held by the driver), and the most rows of one block of a cell.
CELL_ROWS, MAX_PIVOTS, BLOCK_ROWS = 8192, 4096, 8192

#: Rounding allowance on distances; cosines are compared without any.
_SLACK = 1e-9


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _unit(m: np.ndarray) -> np.ndarray:
    m = m / np.abs(m).max(axis=1, keepdims=True)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def _distances(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * units @ pivots.T))


def _cells(units: np.ndarray, pivots: np.ndarray, gaps: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell, and which cells it has to be in.

    A vector x at home with pivot p reaches what is nearer to pivot q only across the plane between
    them, which lies (|xq|^2 - |xp|^2) / 2|pq| away.  Never weaker than |xq| <= |xp| + 2 reach.
    """
    d = _distances(units, pivots)
    home = d.argmin(axis=1)
    own = d[np.arange(len(d)), home][:, None]
    return home, d * d - own * own <= 2 * (reach + _SLACK) * gaps[home] + _SLACK


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE,
                   cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` per row.

    ``n_links`` counts the other rows at ``min_cosine`` or more, ``component_id`` is the smallest id that links reach,
    and ``kept`` marks the row of that id.  Null, empty and zero vectors and those with null or non-finite components
    link with nothing; vectors of different lengths never link.  Equal vectors are compared once and counted as often as
    they come, so a group of copies costs no more than one vector.  A repeated id counts as another row.
    Other columns are left out, so their names cannot clash.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine lies above 0 and is 1 at most")
    spark = vectors.sparkSession
    checkpoint_root(spark)
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.select(id_col, F.when(finite & F.exists(vector_col, lambda x: x != 0), F.col(vector_col)).alias("vector"))
    distinct = rows.where("vector is not null").groupBy("vector").agg(
        F.min(id_col).alias("first_id"), F.count("*").alias("copies")).withColumn("node", F.xxhash64("vector", "first_id")).checkpoint()
    parts = [_linked_of_length(distinct.where(F.size("vector") == r[0]), r[1], min_cosine, cell_rows, block_rows)
             for r in distinct.groupBy(F.size("vector")).count().orderBy("count").collect()]
    if not parts:
        return rows.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    found = found.checkpoint()
    counts = found.where("partner is null").groupBy("node").agg(F.sum("n").alias("partners"))
    groups = connected_components(found.where("partner is not null"), "node", "partner")
    joined = distinct.join(counts, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(least, "component").select(
        "vector", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("links"), "component_id")
    return rows.join(named, "vector", "left").select(
        F.col(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", id_col).alias("component_id")).withColumn(
        "kept", F.col(id_col) == F.col("component_id"))


def _linked_of_length(distinct: DataFrame, n: int, min_cosine: float, cell_rows: int, block_rows: int) -> DataFrame:
    """Links between distinct vectors of one length: ``(node, partner, n)``.

    Rows without a partner give the number of rows linked with ``node``; those with one connect what is linked.
    """
    spark = distinct.sparkSession
    reach = float(np.sqrt(2 - 2 * min_cosine))
    k = min(MAX_PIVOTS, -(-n // cell_rows))
    pivots = _unit(np.array([r[0] for r in distinct.orderBy("node").limit(k).select("vector").collect()], np.float64))
    gaps = _distances(pivots, pivots)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, k), np.int64)
        for batch in batches:
            home, inside = _cells(_unit(_matrix(batch.column(0))), pivots, gaps, reach)
            total += [np.bincount(home, minlength=k), inside.sum(axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), *map(pa.array, total)], ["cell", "own", "all"])

    blocks = np.ones((2, k), np.int64)
    for cell, *size in distinct.select("vector").mapInArrow(sizes, "cell long, own long, all long").groupBy("cell").sum("own", "all").collect():
        blocks[:, cell] = [max(1, -(-s // block_rows)) for s in size]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector to the blocks it belongs to: as one whose partners are sought, and as a possible partner."""
        for batch in batches:
            node = batch.column(0).to_numpy().view(np.uint64)
            home, inside = _cells(_unit(_matrix(batch.column(2))), pivots, gaps, reach)
            for cell in range(k):
                own, every = np.flatnonzero(home == cell), np.flatnonzero(inside[:, cell])
                seekers, partners = blocks[:, cell]
                for sought, at, across in ((True, own, partners), (False, every, seekers)):
                    for other in range(across if len(at) else 0):
                        mine = (node[at] % np.uint64(seekers if sought else partners)).astype(np.int64)
                        other = np.full(len(at), other)
                        s, p = (mine, other) if sought else (other, mine)
                        some = batch.take(pa.array(at))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), cell)), pa.array(s), pa.array(p), pa.array(np.full(len(at), sought)), *some.columns],
                            ["cell", "seekers", "partners", "sought", "node", "copies", "vector"])

    def link(table: pa.Table) -> pa.Table:
        sought = table["sought"].to_numpy()
        units, ids, copies = _unit(_matrix(table["vector"].combine_chunks())), table["node"].to_numpy(), table["copies"].to_numpy()
        own, own_ids, other, other_ids, copies = units[sought], ids[sought], units[~sought], ids[~sought], copies[~sought]
        nodes, n, a, b = [], [], [], []
        for i in range(0, len(own), 128):
            row, col = np.nonzero(own[i:i + 128] @ other.T >= min_cosine)
            row, col = (x[own_ids[i + row] != other_ids[col]] for x in (row, col))
            total = np.bincount(row, weights=copies[col], minlength=len(own_ids[i:i + 128])).astype(np.int64)
            nodes.append(own_ids[i:i + 128][total > 0])
            n.append(total[total > 0])
            x, y = spanning_links(own_ids[i + row], other_ids[col])
            a.append(x)
            b.append(y)
        nodes, n, a, b = (np.concatenate(x) if x else np.zeros(0, ids.dtype) for x in (nodes, n, a, b))
        a, b = spanning_links(a, b)
        partner = pa.concat_arrays([pa.nulls(len(nodes), pa.int64()), pa.array(b)])
        return pa.table({"node": np.concatenate([nodes, a]), "partner": partner, "n": np.concatenate([n, np.zeros(len(a), np.int64)])})

    vector_type = distinct.schema["vector"].dataType.simpleString()
    dealt = distinct.select("node", "copies", "vector").mapInArrow(
        deal, f"cell long, seekers long, partners long, sought boolean, node long, copies long, vector {vector_type}")
    return dealt.groupBy("cell", "seekers", "partners").applyInArrow(link, "node long, partner long, n long")
