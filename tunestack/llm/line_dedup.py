"""Removal of lines that many documents share, by sorted line hashes.

The hashes of all long lines are range-partitioned and sorted by hash, then
document (largest id first), then position. One streaming pass per partition
sees each hash's documents in order: the first keeps its lines, and once
enough documents have shown the hash, the others' lines are marked. Because
the ranges also cut by document, a line that a third of all documents share
is spread over many tasks; a summary of the runs at partition edges, two
rows per task, joins the parts.

The result names lines, not text: per document a compressed bitmap of the
lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from tunestack.llm.common import UPPER, keyed, real_id
from tunestack.session import materialize

SPACE = " \t\n\x0b\f\r"
DROP, WAIT, EDGE = 0, 1, 2
#: DROP: a line to drop. WAIT: a line of an edge run that needs the totals. EDGE: an edge run's part in this task.
MARKS = "kind int, h1 long, h2 long, doc_id long, text_key long, line int, inner long, top long, low long"


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """A 128-bit hash, document and position of each line whose key has ``min_chars`` code points or more."""
    lines = docs.select("doc_id", "text_key", F.posexplode(F.split("text", "\n", -1)).alias("line", "key"))
    lines = lines.withColumn("key", F.btrim("key", F.lit(SPACE))).where(F.length("key") >= min_chars)
    key = F.translate("key", UPPER, UPPER.lower())
    return lines.select(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"),
                        "doc_id", "text_key", "line")


class _Run:
    """The run of one hash that is open at the end of a batch."""

    def __init__(self, rows: pd.DataFrame, first: bool):
        self.hash, self.first, self.top = (rows["h1"].iat[0], rows["h2"].iat[0]), first, rows["doc_id"].iat[0]
        self.n, self.low, self.held = 0, None, []

    def add(self, rows: pd.DataFrame, min_docs: int) -> list[pd.DataFrame]:
        ids = rows["doc_id"].to_numpy()
        self.n += int((ids[1:] != ids[:-1]).sum()) + (ids[0] != self.low)
        self.low = ids[-1]
        if self.first:  # earlier tasks may hold larger ids
            return [rows.assign(kind=WAIT)]
        self.held.append(rows)
        if self.n < min_docs:
            return []
        held, self.held = self.held, []
        return [x[x["doc_id"] != self.top].assign(kind=DROP) for x in held]

    def edge(self) -> list[pd.DataFrame]:
        ends = 1 if self.top == self.low else 2
        row = {"kind": EDGE, "h1": self.hash[0], "h2": self.hash[1], "inner": self.n - ends, "top": self.top, "low": self.low}
        return [pd.DataFrame([row]), *(x.assign(kind=WAIT) for x in self.held)]


def _stream(min_docs: int):
    columns = [c.split()[0] for c in MARKS.split(", ")]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, out = None, []
        for rows in batches:
            h1, h2, ids = (rows[c].to_numpy() for c in ("h1", "h2", "doc_id"))
            if not len(h1):
                continue
            new = np.concatenate([[True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
            starts = np.flatnonzero(new)
            stop, last = (starts[1] if len(starts) > 1 else len(h1)), starts[-1]
            if run and run.hash != (h1[0], h2[0]):
                out += run.edge() if run.first else []
                run = None
                first = False
            else:
                first = run is None
            run = run or _Run(rows[:1], first)
            out += run.add(rows[:stop], min_docs)
            if len(starts) > 1:
                out += run.edge() if run.first else []
                # Runs that begin and end in this batch, all at once.
                which = np.cumsum(new) - 1
                changes = new | np.concatenate([[True], ids[1:] != ids[:-1]])
                n_docs = np.add.reduceat(changes.astype(np.int64), starts)
                drop = (n_docs[which] >= min_docs) & (ids != ids[starts][which])
                drop[:stop] = drop[last:] = False
                out.append(rows[drop].assign(kind=DROP))
                run = _Run(rows[last:last + 1], False)
                out += run.add(rows[last:], min_docs)
            yield from (x.reindex(columns=columns).astype("Int64") for x in out if len(x))
            out = []
        yield from (x.reindex(columns=columns).astype("Int64") for x in (run.edge() if run else []) if len(x))

    return stream


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """doc_id, text_key and line (from 0) of each line to drop, for the output of :func:`common.keyed`."""
    order = ["h1", "h2", F.desc("doc_id"), "text_key", "line"]
    hashes = line_hashes(docs, min_chars)
    marks = materialize(hashes.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_stream(min_docs), MARKS))
    # Only a run's ends can show in two tasks; what lies between them counts once.
    edges = marks.where(F.col("kind") == EDGE)
    ends = edges.select("h1", "h2", "inner", "top", F.explode(F.array("top", "low")).alias("end"), F.col("top").alias("own"))
    total = (ends.groupBy("h1", "h2", "end").agg(F.lit(1).alias("one")).groupBy("h1", "h2").agg(F.sum("one").alias("ends"))
             .join(edges.groupBy("h1", "h2").agg(F.sum("inner").alias("inner"), F.max("top").alias("most")), ["h1", "h2"])
             .where(F.col("ends") + F.col("inner") >= min_docs).select("h1", "h2", "most"))
    late = (marks.where(F.col("kind") == WAIT).join(F.broadcast(total), ["h1", "h2"])  # two rows a task at most
            .where(F.col("doc_id") != F.col("most")))
    return marks.where(F.col("kind") == DROP).select("doc_id", "text_key", "line").union(late.select("doc_id", "text_key", "line"))


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def bits(lines: np.ndarray) -> bytes:
        keep = np.ones((int(max(lines)) // 8 + 1) * 8, bool)  # whole bytes
        keep[np.asarray(lines, np.int64)] = False
        return zlib.compress(np.packbits(keep).tobytes(), 1)

    return dropped.map(bits)


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """doc_id, text_key, n_dropped and ``keep`` of each document that loses lines.

    ``keep`` is a zlib-compressed bitmap with a 1 for each line that stays, up
    to the last dropped line; later lines stay.
    """
    lines = repeated_lines(docs, min_chars, min_docs).groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))
    return lines.select("doc_id", "text_key", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep"))


@F.pandas_udf(StructType().add("n_lines", LongType()).add("text", StringType()))
def _kept(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
    counts, kept = [], []
    for text, bitmap in zip(texts, bitmaps):
        if bitmap is None:
            counts.append(text.count("\n") + 1)
            kept.append(text)
            continue
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)].tolist()
        counts.append(len(lines))
        kept.append("\n".join([x for x, bit in zip(lines, bits) if bit] + lines[len(bits):]))
    return pd.DataFrame({"n_lines": counts, "text": kept})


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the lines that it shares with many others.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased. Keys of ``min_chars`` code points or more that ``min_docs``
    documents hold lose all their lines except in the largest id. Documents
    are told apart by id: rows that share an id count once, and a null id is
    one document, smaller than all others. A null or empty text is one empty
    line.

    Returns ``row`` (the input row), doc_id, text (what stays, joined by line
    feeds), n_lines (before) and n_dropped.
    """
    rows = keyed(docs, id_col, text_col)
    marks = keep_bitmaps(rows.select("doc_id", "text_key", "text"), min_chars, min_docs)
    both = rows.join(marks, ["doc_id", "text_key"], "left").select(
        "row", real_id(), F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"), _kept("text", "keep").alias("kept"))
    return both.select("row", "doc_id", "kept.text", "kept.n_lines", "n_dropped")
