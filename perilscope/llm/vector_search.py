"""Nearest vectors through one-bit codes after a random rotation, with exact distances for the final order.

A vector is taken relative to a centre, scaled to length 1 and rotated; the signs of its coordinates are its
code, a bit each. The code, its inner product with the vector and the vector's length estimate distances to
a query within a known error. Only vectors whose lower bound beats the query's current tenth distance are
compared in full. All rows are candidates; queries are taken in blocks of bounded size, which every task
receives, and each task returns at most k rows for each query.

Vectors that are null, zero, or hold null or non-finite components take no part. Vectors of different
lengths are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Standard errors that the bound allows; at this width a true neighbour is lost about once in 30,000 times.
WIDTH = 4.0


def usable(vector: str) -> Column:
    return F.expr(f"{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists({vector}, x -> x != 0)")


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def codes(x: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed bits, the inner product of code and vector, and the distance from the centre."""
    moved = x - centre
    length = np.linalg.norm(moved, axis=1)
    turned = moved @ turn / np.maximum(length, 1e-300)[:, None]
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(x.shape[1]), length


class Block:
    """Queries of one length and the nearest vectors found for them so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.centre, self.turn = vectors.mean(axis=0), rotation(vectors.shape[1])
        moved = vectors - self.centre
        self.length = np.linalg.norm(moved, axis=1)
        self.turned = (moved @ self.turn / np.maximum(self.length, 1e-300)[:, None]).astype(np.float32)
        self.near = np.full((len(ids), k), np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def bounds(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated squared distances (vectors by queries) and how far below them the true ones may lie."""
        bits, fit, length = codes(x, self.centre, self.turn)
        size = x.shape[1]
        signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
        fit = np.maximum(fit, 1e-6)
        cosine = signs @ self.turned.T / (np.sqrt(size) * fit)[:, None]
        error = WIDTH * np.sqrt(np.maximum(1 - fit**2, 0) / fit**2 / max(size - 1, 1)) + 1e-5
        scale = 2 * length[:, None] * self.length[None, :]
        return length[:, None] ** 2 + self.length[None, :] ** 2 - scale * cosine, scale * error[:, None]

    def measure(self, ids: np.ndarray, x: np.ndarray, rows: np.ndarray, queries: np.ndarray) -> None:
        """Compare pairs exactly and keep each query's nearest."""
        for begin in range(0, len(rows), 1 << 16):
            r, q = rows[begin:begin + (1 << 16)], queries[begin:begin + (1 << 16)]
            distance = np.sqrt(((x[r] - self.vectors[q]) ** 2).sum(axis=1))
            some = (ids[r] != self.ids[q]) & (distance <= self.near[q, -1])
            r, q, distance = r[some], q[some], distance[some]
            if not len(r):
                continue
            touched = np.unique(q)
            near = np.concatenate((distance, self.near[touched].ravel()))
            found = np.concatenate((ids[r], self.found[touched].ravel()))
            owner = np.concatenate((q, np.repeat(touched, self.k)))
            order = np.lexsort((found, near, owner))
            first = np.searchsorted(owner[order], touched)
            take = order[first[:, None] + np.arange(self.k)]
            self.near[touched], self.found[touched] = near[take], found[take]

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        estimate, slack = self.bounds(x)
        if np.isinf(self.near[:, -1]).any():
            # The most promising vectors first, so that the bound has something to beat.
            few = min(len(x), 2 * self.k)
            rows = np.argpartition(estimate, few - 1, axis=0)[:few]
            self.measure(ids, x, rows.ravel(), np.tile(np.arange(len(self.ids)), few))
            estimate[rows, np.arange(len(self.ids))] = np.inf
        rows, queries = np.nonzero(estimate - slack <= self.near[:, -1] ** 2)
        self.measure(ids, x, rows, queries)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 2048, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), the neighbour's id and score (Euclidean distance), nearest first, ties to the smaller id.

    A query has all candidates if there are fewer than ``k``, and never finds its own id. Rows of ``queries`` that repeat
    an id count once. There is one pass over ``vectors`` for each ``block_rows`` queries, about.
    """
    vectors = vectors.where(usable(vector_column)).select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where("id is not null")
    queries = queries.where(usable(vector_column)).select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where("id is not null").dropDuplicates(["id"])
    blocks = max(1, -(-queries.count() // block_rows))
    found = [_search(vectors, queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    best = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    sizes: dict[int, list] = {}
    for row in sorted(queries.collect()):
        sizes.setdefault(len(row["vector"]), []).append(row)
    shared = vectors.sparkSession.sparkContext.broadcast({n: (np.array([r["id"] for r in rows]), np.array([r["vector"] for r in rows])) for n, rows in sizes.items()})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = {n: Block(ids, x, k) for n, (ids, x) in shared.value.items()}
        for rows in batches:
            for begin in range(0, rows.num_rows, 2048):
                part = rows.slice(begin, 2048)
                ids, lists = part.column(0).to_numpy(), part.column(1)
                lengths = np.diff(lists.offsets.to_numpy())
                for n in set(lengths.tolist()) & set(blocks):
                    own = np.flatnonzero(lengths == n)
                    blocks[n].add(ids[own], lists.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(-1, n))
        for block in blocks.values():
            q, r = np.nonzero(np.isfinite(block.near))
            yield pa.RecordBatch.from_pydict({"query_id": block.ids[q], "id": block.found[q, r], "score": block.near[q, r]})

    return vectors.mapInArrow(search, "query_id long, id long, score double")
