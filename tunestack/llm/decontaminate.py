"""Benchmark passages inside documents, found by winnowing.

A document and a benchmark item that share ``span`` words also share every
k-gram of that span. Winnowing keeps, of each ``span - k + 1`` neighbouring
k-grams, the one with the least hash. Both sides choose alike, so each shared
span is certain to share a kept one. The kept k-grams ("fingerprints") of
documents and items are joined, and each hit is extended word by word in both
directions; only runs of a whole span count, so the answer is exact.

Before the join a bitmap of the items' fingerprints, of fixed size whatever
the benchmark's, drops document fingerprints that cannot match. What is left
is joined by Spark as sizes allow.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from tunestack.llm.common import in_worker, keyed, real_id, texts
from tunestack.session import materialize

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FILTER_BITS = 24
PASSAGE = "span int, print long, item_id long, before array<string>, gram array<string>, after array<string>"
PRIME = np.uint64(0x9E3779B97F4A7C15)


def words(text: str) -> list[str]:
    """Runs of ASCII letters and digits and of anything beyond ASCII; A-Z count as a-z."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


class WordHashes(dict):
    """64-bit hashes of words; up to ``most`` are kept, since most words repeat."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value

    def of(self, items: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, items), np.uint64, len(items))


def gram_size(span: int) -> int:
    """Words in a fingerprint that a shared span of ``span`` words must hold: about half, so that few are kept."""
    return (span + 2) // 2


def winnow(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the k-grams kept: the least of each window that fills ``span`` words."""
    k = gram_size(span)
    n, window = len(hashes) - k + 1, span - k + 1
    if n < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = np.full(n, span, np.uint64)
    for i in range(k):
        grams = grams * PRIME + hashes[i:i + n]
    grams ^= grams >> np.uint64(31)
    grams *= PRIME
    grams ^= grams >> np.uint64(29)
    least = grams[:n - window + 1]
    for i in range(1, window):
        least = np.minimum(least, grams[i:i + len(least)])
    kept = np.zeros(n, bool)
    for i in range(window):
        kept[i:i + len(least)] |= grams[i:i + len(least)] == least
    places = np.flatnonzero(kept)
    return places, grams[places]


def _item_prints(longest: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes, names = in_worker(WordHashes), ["span", "print", "item_id", "before", "gram", "after"]
    for batch in batches:
        rows = []
        for item, text in zip(batch["doc_id"], batch["text"]):
            found = words(text)
            if span := min(longest, len(found)):
                k = gram_size(span)
                for at, value in zip(*winnow(hashes.of(found), span)):
                    # The words around, as far as a span that holds these k words can reach.
                    rows.append((span, value.astype(np.int64), item, found[max(0, at + k - span):at], found[at:at + k], found[at + k:at + span]))
        yield pd.DataFrame(rows, columns=names)


def _document_prints(spans: list[int], bitmap: bytes, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes, known = in_worker(WordHashes), np.frombuffer(zlib.decompress(bitmap), np.uint8)
    for batch in batches:
        out = []
        for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
            own = hashes.of(words(text))
            for span in spans:
                at, prints = winnow(own, span)
                bits = prints & np.uint64((1 << FILTER_BITS) - 1)
                maybe = known[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 > 0
                if maybe.any():
                    out.append(pd.DataFrame({"doc_id": doc_id, "text_key": key, "span": span, "print": prints[maybe].view(np.int64), "at": at[maybe]}))
        if out:
            yield pd.concat(out)


def _bitmap(prints: DataFrame) -> bytes:
    """One bit for each value of the fingerprints' low bits: 2 MB, whatever their number."""
    byte = F.col("print").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    rows = (prints.select(F.shiftright(byte, 15).alias("page"), byte.bitwiseAND(F.lit((1 << 15) - 1)).alias("bit"))
            .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())  # 512 pages of 4 KB at most
    out = bytearray(1 << FILTER_BITS - 3)
    for row in rows:
        out[row["page"] << 12:row["page"] + 1 << 12] = row["bits"]
    return bytes(out)


def extend(doc: list[str], at: int, before: list[str], gram: list[str], after: list[str]) -> tuple[int, int]:
    """First and last place (exclusive) of the run of equal words around ``doc[at:]``; empty if the k-gram differs."""
    first, last = at, at + len(gram)
    if doc[first:last] != gram:
        return at, at
    for word in reversed(before):
        if first == 0 or doc[first - 1] != word:
            break
        first -= 1
    for word in after:
        if last == len(doc) or doc[last] != word:
            break
        last += 1
    return first, last


@F.pandas_udf(StructType().add("n_words", LongType()).add("hit_words", ArrayType(IntegerType())).add("items", ArrayType(LongType())))
def _marks(found: pd.Series, all_hits: pd.Series) -> pd.DataFrame:
    out: dict[str, list] = {"n_words": [], "hit_words": [], "items": []}
    for text, hits in zip(found, all_hits):
        doc, items = words(text), set()
        hit = np.zeros(len(doc), bool)
        for h in hits if hits is not None else ():
            first, last = extend(doc, h["at"], *(list(h[x]) for x in ("before", "gram", "after")))
            if last - first >= h["span"]:
                hit[first:last] = True
                items.update(h["items"])
        for name, value in zip(out, (len(doc), np.flatnonzero(hit), sorted(items))):
            out[name].append(value)
    return pd.DataFrame(out)


def find_passages(docs: DataFrame, benchmark: DataFrame, span: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``row`` (the input row), doc_id, n_words, hit_words and items of each document.

    ``hit_words`` are the places (from 0) of words inside an occurrence of
    ``span`` consecutive words of an item, or of a whole item that has fewer;
    ``items`` are the ids of the items so found. Items and documents without
    words, null texts among them, match nothing. Repeated rows are all
    returned with their hits.
    """
    items = materialize(texts(benchmark, item_col, item_text_col).mapInPandas(partial(_item_prints, span), PASSAGE))
    spans = sorted(r["span"] for r in items.select("span").distinct().collect())  # lengths from 1 to ``span``
    passages = items.groupBy("span", "print", "before", "gram", "after").agg(F.collect_set("item_id").alias("items"))
    rows = keyed(docs, id_col, text_col)
    found = rows.select("doc_id", "text_key", "text").mapInPandas(
        partial(_document_prints, spans, zlib.compress(_bitmap(items))), "doc_id long, text_key long, span int, print long, at int")
    hits = (found.join(passages, ["span", "print"]).groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("at", "span", "before", "gram", "after", "items")).alias("hits")))
    marked = rows.join(hits, ["doc_id", "text_key"], "left").select("row", real_id(), _marks("text", "hits").alias("m"))
    return marked.select("row", "doc_id", "m.*")
