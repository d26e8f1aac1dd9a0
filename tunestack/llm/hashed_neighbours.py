"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each of several tables hashes a vector by a few random projections, cut into
cells of one width: near vectors often share all cells, a "bucket". A query
does not only look into its own bucket. For each other one it estimates how
likely a near neighbour lies there, and visits buckets in falling order of
this estimate until the table's share of the wanted recall is reached. What
the tables find is merged and ranked by the exact inner product.

Largest inner product becomes nearest distance by one more component, which
lifts every stored vector to the greatest length. A bucket that many vectors
or queries share is cut into blocks of bounded size.

How many tables and projections pay depends on the vectors. Where near ones
are hardly nearer than the rest, several tables compare the same rows again
and again, and many small buckets have to be visited. A sample tells.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Width of a cell, in lengths of the longest vector. A projection then tells about 2.75 cells apart.
WIDTH, TOLD_APART = 1.5, 2.75
#: Cells on each side of the middle; the outermost ones are open.
REACH = 3
CELLS = 2 * REACH + 1
#: A visit to a bucket takes about as long as comparing so many vectors.
VISIT_ROWS = 1000
VISIT = "bucket long, id long, v array<double>"
normal = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))), otypes=[float])


@dataclass(frozen=True)
class Hashes:
    """Random projections of ``tables`` tables, and how alike a near neighbour is (the cosine of the lifted vectors)."""

    directions: np.ndarray  # table, function, component
    shifts: np.ndarray  # table, function
    length: float
    alike: float
    share: float  # of a table's near neighbours, to be visited

    def projections(self, vectors: np.ndarray, lifted: bool) -> np.ndarray:
        """Row, table, function: projections in lengths of the longest vector."""
        squares = np.einsum("ij,ij->i", vectors, vectors)
        if lifted:
            more = np.sqrt(np.maximum(self.length ** 2 - squares, 0)) / self.length
            vectors = vectors / self.length
        else:
            more, vectors = np.zeros(len(vectors)), vectors / np.sqrt(squares)[:, None]
        return np.einsum("ij,tfj->itf", np.column_stack([vectors, more]), self.directions, optimize=True)

    def buckets(self, cells: np.ndarray) -> np.ndarray:
        """Row, table: one number for a table and its cells."""
        out = np.zeros(cells.shape[:2], np.int64)
        for function in range(cells.shape[2]):
            out = out * CELLS + cells[:, :, function]
        return out * len(self.directions) + np.arange(len(self.directions))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        at = np.floor((self.projections(vectors, True) + self.shifts) / WIDTH).astype(np.int64)
        return np.clip(at, -REACH, REACH) + REACH

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        """Row, table, function, cell: how likely a near neighbour of a query lies in the cell."""
        middle = self.alike * self.projections(vectors, False) + self.shifts
        edges = np.arange(1 - REACH, REACH + 1) * WIDTH
        below = normal((edges - middle[..., None]) / math.sqrt(max(1 - self.alike ** 2, 1e-9)))
        ends = [(*below.shape[:-1], 1)] * 2
        return np.diff(np.concatenate([np.zeros(ends[0]), below, np.ones(ends[1])], axis=-1), axis=-1)


def visiting_order(chances: np.ndarray, share: float) -> Iterator[tuple[int, ...]]:
    """Cells of each function, most likely bucket first, until the buckets hold ``share`` of near neighbours.

    Each choice of cells comes up once: it follows from the one in which its
    last lowered function still had the next likelier cell.
    """
    order = np.argsort(-chances, axis=1, kind="stable")
    sorted_ = np.take_along_axis(chances, order, axis=1).tolist()
    n, seen = len(sorted_), 0.0
    heap = [(-math.prod(c[0] for c in sorted_), (0,) * n, 0)]
    while heap and seen < share:
        chance, at, first = heapq.heappop(heap)
        seen -= chance
        yield tuple(int(order[f, a]) for f, a in enumerate(at))
        for f in range(first, n):
            if at[f] + 1 < CELLS:
                more = (*at[:f], at[f] + 1, *at[f + 1:])
                heapq.heappush(heap, (-math.prod(c[a] for c, a in zip(sorted_, more)), more, f))


def matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """One row a vector; shorter ones end in zeros."""
    out = np.zeros((len(vectors), size))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def clean_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and v of vectors that are neither null nor zero and hold finite numbers only; of several with one id, the greatest."""
    rows = table.select(table[id_col].cast("long").alias("id"), table[vector_col].cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (rows.where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(finite & F.exists("v", lambda x: x != 0))
            .groupBy("id").agg(F.max("v").alias("v")))


def rows_compared(hashes: Hashes, some: np.ndarray, n: int) -> float:
    """About how many of ``n`` vectors a query is compared with, visits included, judged by a sample of them."""
    stored, work = hashes.buckets(hashes.cells(some)), 0.0
    held = [dict(zip(*(x.tolist() for x in np.unique(own, return_counts=True)))) for own in stored.T]
    asked = some[:32]
    for own in hashes.chances(asked):
        for table, chances in enumerate(own):
            cells = np.array(list(visiting_order(chances, hashes.share)), np.int64)
            visited = hashes.buckets(cells[:, None, :].repeat(len(held), axis=1))[:, table].tolist()
            work += VISIT_ROWS * len(visited) + sum(held[table].get(b, 0) for b in visited) * n / len(some)
    return work / len(asked)


def fit_hashes(rows: DataFrame, k: int, recall: float, tables: int, bucket_rows: int, sample_rows: int, seed: int) -> tuple[Hashes, int]:
    """Projections for the table's size, and the vectors' number of components.

    How alike the k-th neighbour is comes from about ``sample_rows`` vectors:
    there, the neighbour of the same relative rank is looked up, or the
    nearest, which is farther off than the true one and so errs towards more
    visits. Of up to ``tables`` tables and the projections that leave about
    ``bucket_rows`` vectors in a bucket, as many are used as cost least.
    """
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    n, size, longest = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1)), F.coalesce(F.max(squares), F.lit(1.0))).first()
    part = rows.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) < int((1 << 30) * min(1, sample_rows / max(n, 1))))
    some = matrix(part.select("v").toPandas()["v"], size)
    length, alike = math.sqrt(longest), 0.0
    if len(some) > 1:
        asked = some[:512] / np.linalg.norm(some[:512], axis=1)[:, None]
        near = asked @ some.T / length
        near[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
        rank = min(len(some) - 1, max(1, math.ceil(k * len(some) / n)))
        alike = float(np.clip(np.partition(near, len(some) - rank, axis=1)[:, len(some) - rank].mean(), 0, 0.9999))
    most = max(0, round(math.log(max(n, 1) / bucket_rows) / math.log(TOLD_APART)))

    def hashes(tables: int, functions: int) -> Hashes:
        pick = np.random.default_rng(seed)
        return Hashes(pick.standard_normal((tables, functions, size + 1)), pick.uniform(0, WIDTH, (tables, functions)), length, alike,
                      1 - (1 - recall) ** (1 / tables))

    best, least = hashes(1, most), math.inf
    if most and len(some):
        for number in sorted({1, math.ceil(tables / 2), tables}):
            before = math.inf
            for functions in range(min(3, most), most + 1):
                work = rows_compared(tried := hashes(number, functions), some, n)
                if work < least:
                    best, least = tried, work
                if work > before:
                    break
                before = work
    return best, size


def _store(hashes: Hashes, size: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        buckets = hashes.buckets(hashes.cells(matrix(batch["v"], size)))
        for table in range(buckets.shape[1]):
            yield pd.DataFrame({"bucket": buckets[:, table], "id": batch["id"], "v": batch["v"]})


def _visit(hashes: Hashes, size: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch[start:start + 256]
            rows, cells, tables = [], [], []
            for row, own in enumerate(hashes.chances(matrix(part["v"], size))):
                for table, chances in enumerate(own):
                    found = list(visiting_order(chances, hashes.share))
                    rows += [row] * len(found)
                    tables += [table] * len(found)
                    cells += found
            cells = np.array(cells, np.int64).reshape(len(rows), 1, -1).repeat(len(hashes.directions), axis=1)
            buckets = hashes.buckets(cells)[np.arange(len(rows)), tables]
            yield pd.DataFrame({"bucket": buckets, "id": part["id"].to_numpy()[rows], "v": part["v"].to_numpy()[rows]})


def nearest(query: np.ndarray, number: int, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, least: float,
            k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` rows nearest to a query, itself left out; ties go to the smaller id.

    Only rows whose ``rough`` product is at least ``least`` can be among them.
    These are summed up once more, component by component, so equal vectors
    have equal scores.
    """
    able = np.flatnonzero(rough >= least)
    able = able[ids[able] != number]
    scores = np.cumsum(vectors[able] * query, axis=1)[:, -1]
    order = np.lexsort((ids[able], -scores))[:k]
    return ids[able][order], scores[order]


def _shortened(vectors: np.ndarray, lengths: np.ndarray | float) -> np.ndarray:
    return (vectors / lengths).astype(np.float32)


def _search(k: int, size: int):
    # Two products of vectors no longer than 1 may change places by so much in single precision.
    slack = 4 * (size + 4) * float(np.finfo(np.float32).eps)

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            ids, vectors, asked = rows["id"].to_numpy(), matrix(rows["v"], size), matrix(queries["v"], size)
            short = _shortened(vectors, np.linalg.norm(vectors, axis=1).max()).T
            numbers, place = queries["id"].to_numpy(), pd.Index(ids).get_indexer(queries["id"])
            for start in range(0, len(asked), 256):
                part, own = asked[start:start + 256], place[start:start + 256]
                rough = _shortened(part, np.linalg.norm(part, axis=1)[:, None]) @ short
                rough[np.flatnonzero(own >= 0), own[own >= 0]] = -np.inf
                least = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k] - slack if len(ids) > k else np.full(len(part), -np.inf)
                for number, query, near, bound in zip(numbers[start:start + 256].tolist(), part, rough, least):
                    out.append((number, *nearest(query, number, ids, vectors, near, bound, k)))
        return pd.DataFrame(out, columns=["query_id", "ids", "scores"])

    return search


def _cut(rows: DataFrame, sizes: DataFrame, own: str, other: str) -> DataFrame:
    """Each row in the block of its bucket that its id falls into, once for each block of the other side."""
    return (rows.join(sizes, "bucket").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).select("bucket", "band", "part", "id", "v"))


def near_vectors(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = 0.95,
                 tables: int = 4, bucket_rows: int = 2048, block: int = 8192, sample_rows: int = 8192, seed: int = 7) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the nearest vectors found for each query, by inner product.

    ``is_query`` picks the queries by column ``id``; all other rows are
    searched. Null and zero vectors and those with null or non-finite
    components take no part, nor do rows without an id. Missing components of
    shorter vectors count as zero. Ties go to the smaller vec_id.

    About ``recall`` of the true neighbours are found; up to ``bucket_rows``
    vectors there is one bucket, so all are. ``tables`` is the most to be used. ``block`` bounds the rows and the
    queries that a task compares at a time.
    """
    rows = clean_vectors(table, id_col, vector_col)
    hashes, size = fit_hashes(rows, k, recall, tables, bucket_rows, sample_rows, seed)
    stored = rows.mapInPandas(partial(_store, hashes, size), VISIT)
    visits = rows.where(is_query).mapInPandas(partial(_visit, hashes, size), VISIT)
    blocks = F.ceil(F.col("count") / block).cast("int")
    sizes = (stored.groupBy("bucket").count().select("bucket", blocks.alias("parts"))
             .join(visits.groupBy("bucket").count().select("bucket", blocks.alias("bands")), "bucket"))
    keys = ["bucket", "band", "part"]
    found = (_cut(visits, sizes, "band", "part").groupBy(*keys).cogroup(_cut(stored, sizes, "part", "band").groupBy(*keys))
             .applyInPandas(_search(k, size), "query_id long, ids array<long>, scores array<double>"))
    pairs = F.transform(F.arrays_zip("ids", "scores"), lambda p: F.struct((-p["scores"]).alias("far"), p["ids"].alias("id")))
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list(pairs)))), 1, k).alias("best"))
    return (best.select("query_id", F.posexplode("best").alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias("vec_id"), (-F.col("b.far")).alias("score")))
