"""Exact top-k search by inner product over sparse integer vectors.

Queries meet every stored row in blocks. Inside a block the stored rows are
turned into postings (one list of rows and weights per term); each query term
scatters its weighted posting into a dense array of scores, and a partition
selection keeps the block's best. A window merges the blocks' winners.

Memory per task is one block of rows and one array of scores, whatever the
size of the table. The work is queries times rows, as an exhaustive search is.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPARSE = "id long, terms array<int>, weights array<long>"


def sparse_rows(table: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """Sparse integer rows (:data:`SPARSE`) of dense float vectors: component x becomes floor(scale * x).

    Rows with a null id, and vectors that are null or hold a null or
    non-finite component, take no part. Of several rows with one id, the
    greatest vector counts. An empty or all-zero vector scores 0 everywhere.
    """
    rows = table.select(table[id_col].cast("long").alias("id"), table[vector_col].cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (rows.where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(finite)
            .select("id", F.transform("v", lambda x: F.floor(x * scale)).alias("v"))
            .groupBy("id").agg(F.max("v").alias("v")))
    places = F.filter(F.transform("v", lambda x, i: F.when(x != 0, i)), lambda i: i.isNotNull())
    return rows.select("id", places.cast("array<int>").alias("terms"), F.filter("v", lambda x: x != 0).alias("weights"))


def _postings(rows: pd.DataFrame) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    sizes = rows["terms"].map(len).to_numpy()
    at = np.repeat(np.arange(len(rows)), sizes)
    terms, weights = np.concatenate(rows["terms"].to_list()), np.concatenate(rows["weights"].to_list())
    order = np.argsort(terms, kind="stable")
    terms, weights, at = terms[order], weights[order], at[order]
    found, starts = np.unique(terms, return_index=True)
    lists = zip(found.tolist(), np.split(at, starts[1:]), np.split(weights, starts[1:]))
    # A list that names every row needs no index.
    return {t: (slice(None) if len(a) == len(rows) else a, w) for t, a, w in lists} if len(terms) else {}


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; ties go to the smaller place."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def _search_block(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(rows):
            rows = rows.sort_values("id", ignore_index=True)
            ids, postings = rows["id"].to_numpy(), _postings(rows)
            for query, terms, weights in zip(queries["id"], queries["terms"], queries["weights"]):
                scores = np.zeros(len(ids), np.int64)
                for term, weight in zip(terms.tolist(), weights.tolist()):
                    if term in postings:
                        places, listed = postings[term]
                        scores[places] += weight * listed
                others = np.flatnonzero(ids != query)
                top = others[best(scores[others], k)]
                out["query_id"] += [query] * len(top)
                out["vec_id"] += ids[top].tolist()
                out["score"] += scores[top].tolist()
        return pd.DataFrame(out).astype("int64")

    return search


def exact_top_k(rows: DataFrame, is_query: Column, k: int = 5, query_block: int | None = None, row_block: int | None = None) -> DataFrame:
    """The ``k`` rows of highest inner product for each query row, over all other rows.

    ``rows`` has the columns of :data:`SPARSE`, ids unique, terms distinct
    within a row; ``is_query`` picks the queries by column ``id``. Returns
    query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id, and
    a query with fewer than ``k`` others returns them all.

    Each row is sent once to every block of queries and each query once to
    every block of rows, so large blocks mean few copies. By default a block
    holds about two million weights, and at most 32,768 rows.
    """
    rows = rows.withColumn("is_query", is_query)
    n_rows, n_queries, terms = rows.agg(F.count("*"), F.count_if("is_query"), F.avg(F.size("terms"))).first()
    size = min(32_768, math.ceil(2_000_000 / max(terms or 0, 1)))
    # A table of few blocks is cut further, so that all cores have work.
    cores = min(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / 2048))
    bands, columns = max(1, math.ceil(n_queries / (query_block or size))), max(1, math.ceil(n_rows / (row_block or size)), cores)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.where("is_query").select("id", "terms", "weights", block(bands).alias("band"), every(columns).alias("col"))
    right = rows.select("id", "terms", "weights", block(columns).alias("col"), every(bands).alias("band"))
    found = (left.groupBy("band", "col").cogroup(right.groupBy("band", "col"))
             .applyInPandas(_search_block(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
