"""Ranked lexical search: the best documents for each query text, by a BM25-like score in whole numbers.

Documents become rows of (term, occurrences) for the queries' terms only. A
task takes a bounded block of these rows, sorts each term's list by falling
impact and answers every query without random access (NRA): it reads the
lists from the top, keeps for each document the score read so far and the
most that unread entries can add, and goes on until no other document can
enter the best ``k`` and the score of each of the best is final. Blocks are
independent; their winners are merged per query.

Memory is one block of postings and one block of queries, whatever the number
of documents. A word that every document holds only makes lists longer that
are cut into blocks anyway.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestack.llm.common import NO_ID, real_id, texts
from tunestack.llm.decontaminate import words
from tunestack.session import materialize, new_run_dir

POSTINGS = "doc_id long, n long, terms array<int>, times array<int>"
FOUND = "item int, doc_id long, score long"
#: A document's length weighs so many hundredths, the rest is the same for all.
LENGTH_SHARE = 90
ONE = 1_000_000_000


class _Vocabulary(dict):
    """Numbers of the queries' terms; -1 for any other word."""

    def __missing__(self, word: str) -> int:
        return -1


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values or [np.empty(0)]).astype(np.int32)))


def _count_terms(vocabulary: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = _Vocabulary(zip(vocabulary, range(len(vocabulary))))
    for batch in batches:
        sizes, terms, times = [], [], []
        for text in batch["text"]:
            found = words(text.as_py())
            own = np.fromiter(map(numbers.__getitem__, found), np.int32, len(found))
            held, counts = np.unique(own[own >= 0], return_counts=True)
            sizes.append(len(found))
            terms.append(held)
            times.append(counts)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), _lists(terms), _lists(times)],
                                         ["doc_id", "n", "terms", "times"])


def read_until_final(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, depth: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best of ``size`` documents, ties to the smaller place; scores of 0 are left out.

    ``lists`` holds, for each term, places and impacts by falling impact. All
    lists are read to the same depth, which grows by rounds. ``low`` is what a
    document has for sure, ``open_`` what its unread entries can add at most.
    """
    low = np.zeros(size, np.int64)
    lists = [x for x in lists if len(x[0])]
    start = 0
    while True:
        bounds = []
        for places, impacts in lists:
            low[places[start:depth]] += impacts[start:depth]
            bounds.append(int(impacts[depth - 1]) if depth < len(places) else 0)
        open_ = np.full(size, sum(bounds), np.int64)
        for (places, _), bound in zip(lists, bounds):
            if bound:
                open_[places[:depth]] -= bound
        least = max(1, int(np.partition(low, size - k)[size - k]) if size > k else 1)
        able = np.flatnonzero(low + open_ >= least)
        if not open_[able].any():
            scores = low[able]
            order = np.argsort(-scores, kind="stable")[:k]
            return able[order], scores[order]
        start, depth = depth, depth * 4


def _blocks(batches: Iterable[pa.RecordBatch], postings: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    total = 0
    for batch in batches:
        while batch.num_rows:
            ends = np.asarray(batch["terms"].offsets[1:]) - batch["terms"].offsets[0].as_py()
            rows = int(np.searchsorted(ends, postings - total, "right")) or (0 if held else 1)
            held.append(batch.slice(0, rows))
            total += int(ends[rows - 1]) if rows else 0
            batch = batch.slice(rows)
            if batch.num_rows:
                yield pa.Table.from_batches(held)
                held, total = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search(queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int, postings: int,
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, postings):
        block = block.sort_by("doc_id").combine_chunks()
        ids, sizes = block["doc_id"].to_numpy(), np.diff(block["terms"].combine_chunks().offsets.to_numpy())
        # Python's integers, since length times documents can pass 64 bits.
        norms = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_terms for n in block["n"].to_pylist()], np.int64)
        place = np.repeat(np.arange(len(ids)), sizes)
        terms, times = (block[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        shares = ONE * times // (1000 * times + 8 * norms[place])
        order = np.lexsort((place, -shares, terms))
        terms, place = terms[order], place[order]
        impacts = weights[terms] * shares[order]
        starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        found: list[list[np.ndarray]] = [[], [], []]
        for item, own in enumerate(queries):
            lists = [(place[starts[t]:starts[t + 1]], impacts[starts[t]:starts[t + 1]]) for t in own.tolist() if weights[t]]
            best, scores = read_until_final(lists, len(ids), k)
            for out, values in zip(found, (np.full(len(best), item), ids[best], scores)):
                out.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(f), t) for f, t in zip(found, (pa.int32(), pa.int64(), pa.int64()))],
                                         ["item", "doc_id", "score"])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(item, term) for item, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) for term in set(words(text))]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                         ["item_id", "term"])


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", block_terms: int = 500_000,
                   block_postings: int = 4_000_000) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` highest-scoring documents of each item.

    Words are runs of ASCII letters and digits and of anything beyond ASCII;
    only A-Z are lower-cased. With N documents that have words, L words in all
    and n in one document, a word held by df documents and tf times by this
    one adds ``w * (10^9 * tf div (1000 * tf + 8 * m))``, where ``w`` is
    ``floor(1000 * ln((2 N + 2) / (2 df + 1)))`` and ``m`` is
    ``10 + 90 * n * N div L``. Each word of an item counts once.

    Documents that score 0 are left out, so an item without words, a null one
    among them, has no rows. Equal scores go by ascending doc_id, null first.
    Rows with one item_id are one item with the words of all. Repeated
    documents are all ranked.

    Items are answered in blocks of about ``block_terms`` words, each with a
    pass over the documents; ``block_postings`` bounds what a task holds.
    """
    terms = materialize(texts(items, item_col, item_text_col).mapInArrow(_item_terms, "item_id long, term string").distinct())
    blocks = max(1, math.ceil(terms.count() / block_terms))
    own = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    answers = [_answer(docs, terms.where(own == b), k, id_col, text_col, block_postings) for b in range(blocks)]
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found


def _answer(docs: DataFrame, terms: DataFrame, k: int, id_col: str, text_col: str, block_postings: int) -> DataFrame:
    """The best documents for one block of items, whose words are small enough for every task to hold."""
    spark = docs.sparkSession
    queries = terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")).collect()
    vocabulary = sorted({t for q in queries for t in q["terms"]})
    numbers = {t: i for i, t in enumerate(vocabulary)}
    stored = new_run_dir(spark, "postings")
    (texts(docs, id_col, text_col).na.fill(NO_ID, "doc_id").mapInArrow(partial(_count_terms, vocabulary), POSTINGS)
     .write.parquet(stored))
    rows = spark.read.parquet(stored)
    n_docs, n_terms = rows.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    search = partial(_search, [np.array([numbers[t] for t in q["terms"]], np.int64) for q in queries], weights, n_docs, max(n_terms, 1), k,
                     block_postings)
    ids = spark.createDataFrame([(i, q["item_id"]) for i, q in enumerate(queries)], "item int, item_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (rows.where(F.size("terms") > 0).mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(ids, "item").select("item_id", "rank", real_id(), "score"))
