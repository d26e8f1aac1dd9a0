"""Token ids of whole documents in patched frame-of-reference blocks.

Ids are cut into blocks of 128. A block stores its minimum and, for each id,
the distance from it in as many bits as the chosen percentile of distances
needs; the few larger distances ("exceptions") are listed in full behind the
block. An index of block starts gives access to any range of ids.

``write_token_blocks`` writes documents in ascending id order as Parquet rows
of encoded segments through Spark's committed writers, so a lost executor
costs a repeated task and never half a file. ``read_token_blocks`` returns
each document's ids and place from those files alone.
"""

from __future__ import annotations

import re
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestack.llm.common import in_worker, texts

BLOCK = 128
HEADER = struct.Struct("<4sIII")  # mark, ids, blocks, bytes of payload
MARK = b"PFR1"
SEGMENT_IDS = 1 << 18
SEGMENT = "shard int, segment int, first_id long, doc_ids array<long>, doc_sizes array<long>, data binary"


def _bit_length(x: np.ndarray) -> np.ndarray:
    return np.frexp(x.astype(np.float64))[1]


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values below 2**width as rows of BLOCK * width / 8 bytes: eight values fill ``width`` bytes."""
    eights = values.reshape(-1, 8)
    out = np.zeros((len(eights), width + 5), np.uint8)
    for j in range(8):
        first, shift = divmod(j * width, 8)
        moved = eights[:, j].astype(np.uint64) << np.uint64(shift)
        for b in range((shift + width + 7) // 8):
            out[:, first + b] |= (moved >> np.uint64(8 * b)).astype(np.uint8)
    return out[:, :width].reshape(len(values), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    eights = packed.reshape(-1, width)
    out = np.empty((len(eights), 8), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for j in range(8):
        first, shift = divmod(j * width, 8)
        value = np.zeros(len(eights), np.uint64)
        for b in range((shift + width + 7) // 8):
            value |= eights[:, first + b].astype(np.uint64) << np.uint64(8 * b)
        out[:, j] = (value >> np.uint64(shift)) & mask
    return out.reshape(len(packed), -1)


def encode_ids(ids: np.ndarray, percentile: float = 0.9) -> bytes:
    """Unsigned 32-bit ids as header, index (minimum, width, exceptions and start of each block) and blocks."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return HEADER.pack(MARK, 0, 0, 0)
    values = np.full(blocks * BLOCK, ids[-1], np.uint32)
    values[:n] = ids
    values = values.reshape(blocks, BLOCK)
    low = values.min(1)
    away = values - low[:, None]
    at = min(BLOCK - 1, int(percentile * BLOCK))
    widths = _bit_length(np.partition(away, at, axis=1)[:, at]).astype(np.uint8)
    late = (away.astype(np.uint64) >> widths[:, None].astype(np.uint64)) > 0
    rows, places = np.nonzero(late)
    counts = late.sum(1)
    sizes = BLOCK // 8 * widths.astype(np.int64) + 5 * counts
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths).tolist():
        if width:
            own = np.flatnonzero(widths == width)
            packed = _pack(away[own] & np.uint32((1 << width) - 1), width)
            out[starts[own][:, None] + np.arange(packed.shape[1])] = packed
    if len(rows):  # behind the packed ids: places, one byte each, then distances, four each
        rank = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        behind = starts[rows] + BLOCK // 8 * widths[rows].astype(np.int64)
        out[behind + rank] = places
        full = away[rows, places].astype("<u4").view(np.uint8).reshape(-1, 4)
        out[(behind + counts[rows] + 4 * rank)[:, None] + np.arange(4)] = full
    index = low.astype("<u4").tobytes() + widths.tobytes() + counts.astype(np.uint8).tobytes() + starts[:-1].astype("<u4").tobytes()
    return HEADER.pack(MARK, n, blocks, len(out)) + index + out.tobytes()


def decode_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of an encoded run; only the blocks that hold them are unpacked."""
    mark, n, blocks, _ = HEADER.unpack_from(data)
    if mark != MARK:
        raise ValueError("not a run of token blocks")
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.empty(0, np.uint32)
    at = HEADER.size
    low = np.frombuffer(data, "<u4", blocks, at)
    widths = np.frombuffer(data, np.uint8, blocks, at + 4 * blocks)
    counts = np.frombuffer(data, np.uint8, blocks, at + 5 * blocks).astype(np.int64)
    starts = np.frombuffer(data, "<u4", blocks, at + 6 * blocks).astype(np.int64)
    body = np.frombuffer(data, np.uint8, offset=at + 10 * blocks)
    first, last = start // BLOCK, -(-stop // BLOCK)
    low, widths, counts, starts = (x[first:last] for x in (low, widths, counts, starts))
    out = np.zeros((last - first, BLOCK), np.uint32)
    for width in np.unique(widths).tolist():
        if width:
            own = np.flatnonzero(widths == width)
            out[own] = _unpack(body[starts[own][:, None] + np.arange(BLOCK // 8 * width)], width)
    if counts.any():
        rows = np.repeat(np.arange(len(counts)), counts)
        rank = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        behind = starts[rows] + BLOCK // 8 * widths[rows].astype(np.int64)
        full = np.ascontiguousarray(body[(behind + counts[rows] + 4 * rank)[:, None] + np.arange(4)]).view("<u4")[:, 0]
        out[rows, body[behind + rank]] = full
    out += low[:, None]
    return out.reshape(-1)[start - first * BLOCK:stop - first * BLOCK]


class WordTokenizer(dict):
    """Little-endian 32-bit ids of words, for tokenizers whose tokens never cross white space.

    Each distinct word is encoded once and kept, up to ``most`` words, since
    most words of a corpus repeat. Words of printable ASCII and Latin letters
    go straight to the model, byte by byte, in the pieces that the
    tokenizer's split pattern makes of them; all others take the tokenizer's
    whole path.
    """

    #: Latin letters beyond ASCII; the capital I with a dot has no single small letter.
    LATIN = "À-ÖØ-öø-įı-ſ"
    PLAIN = re.compile(f"[!-~{LATIN}]+")
    PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LATIN}]+|[0-9]|[^a-z0-9{LATIN}]+")
    SPACES = re.compile(r"[ \t-\r\x85\xa0  -     　]+")
    ODD = re.compile(r"[\x1c-\x1f]")

    def __init__(self, file: str, most: int = 400_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.whole, self.most, self.parts = Tokenizer.from_file(file), most, {}
        self.tokens = self.whole.model.tokenize
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        #: How the model spells the bytes of each Latin letter.
        self.bytes = {i: spelled(chr(i))[0][0] for i in range(0xC0, 0x180)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        if not self.PLAIN.fullmatch(word) or "<|" in word:
            ids = array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        elif word.isalpha():
            ids = self._part(word.lower())
        else:
            ids = b"".join(map(self._part, self.PARTS.findall(word.lower())))
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= self.most:
                self.parts.clear()
            spelled = part if part.isascii() else part.translate(self.bytes)
            ids = self.parts[part] = array("I", [t.id for t in self.tokens(spelled)]).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        # str.split() also splits at four control characters that are no white space to the tokenizer.
        words = self.SPACES.split(text) if self.ODD.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


def _segments(tokenizer_file: str, end_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = in_worker(WordTokenizer, tokenizer_file), np.array([end_id], "<u4").tobytes()
        shard, segment, first = TaskContext.get().partitionId(), 0, 0
        ids, parts, sizes, held = [], [], [], 0

        def row() -> pd.DataFrame:
            data = encode_ids(np.frombuffer(b"".join(parts), "<u4"))
            return pd.DataFrame({"shard": [shard], "segment": [segment], "first_id": [first], "doc_ids": [ids], "doc_sizes": [sizes], "data": [data]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                parts.append(words.encode(text) + end)
                ids.append(None if doc_id is pd.NA else int(doc_id))
                sizes.append(len(parts[-1]) // 4)
                held += sizes[-1]
                if held >= SEGMENT_IDS:
                    yield row()
                    first, segment = first + held, segment + 1
                    ids, parts, sizes, held = [], [], [], 0
        if ids:
            yield row()

    return encode


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to ``path`` in ascending id order.

    Each document ends with ``end_id``. A null text is empty; null ids come
    first; rows that share an id follow each other in the order of a hash of
    their texts. A segment holds whole documents, at least one.
    """
    rows = texts(docs, id_col, text_col).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInPandas(_segments(tokenizer_file, end_id), SEGMENT).write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pd.DataFrame], checksums: bool = False) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, ids, sizes, data in zip(batch["first_id"] + batch["before"], batch["doc_ids"], batch["doc_sizes"], batch["data"]):
            ends, tokens = np.cumsum(sizes), decode_ids(data)
            out = {"doc_id": pd.array([None if x is None or x != x else int(x) for x in ids], "Int64"), "start": first + ends - sizes}
            each = np.split(tokens, ends[:-1])
            if checksums:
                out |= {"n_tokens": sizes, "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in each]}
            else:
                out["ids"] = [x.astype(np.int64) for x in each]
            yield pd.DataFrame(out)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The written segments, with the number of ids in all earlier shards in ``before``."""
    rows = spark.read.schema(SEGMENT).parquet(path)
    size = F.aggregate("doc_sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    shards = rows.groupBy("shard").agg(F.sum(size).alias("n"))  # a row for each task that wrote
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard")


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of each document written to ``path``."""
    return read_segments(spark, path).mapInPandas(_documents, "doc_id long, start long, ids array<long>")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and the crc32 of the decoded ids (as little-endian 32-bit integers) of each document."""
    return read_segments(spark, path).mapInPandas(partial(_documents, checksums=True),
                                                  "doc_id long, start long, n_tokens long, ids_crc32 long")
