"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are 64-bit majorities over the hashes of word shingles. Two
fingerprints that differ in at most 3 bits differ in at most 3 of their 8
bytes, so they share at least 5 bytes at the same positions, and at least 4
of the first 7. The inverted index therefore has a posting for each choice of
4 of the first 7 byte positions and the bytes found there. Fingerprints that
meet in a posting are tallied on all 8 positional bytes, and those with the
guaranteed 5 matches are verified on bits. Postings for single bytes would
hold 1/256 of all documents each; postings for four are selective.

Exact copies collapse to one fingerprint before the index. Within a posting
only a spanning forest of the links is returned, which joins the same
documents as all links would, so a group of n near copies gives n rows and
not n * n.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.llm.common import NO_ID, keyed, real_id
from tunestack.operators.components import connected_components
from tunestack.session import materialize

#: Bytes that must match, bytes that the index looks at and bytes in a posting's key.
MUST_MATCH, LOOKED_AT, KEYED = 5, 7, 4


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """Bit b is 1 if it is set in over half of the XXH64 hashes of the text's word shingles.

    A-Z count as a-z; words end at ASCII white space. A text of fewer words
    is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    first, last = np.concatenate([[0], ends[:-shingle]]).tolist(), (ends[shingle - 1:] - 1).tolist()
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(first, last)), "<u8", len(first))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[part:part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` of each text, as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "", shingle) for t in texts], np.uint64).view(np.int64))

    return signed(text)


def _linked(one: np.ndarray, many: np.ndarray, max_bits: int) -> np.ndarray:
    """Tally equal bytes at equal positions, then verify those with enough matches on bits."""
    differ = one ^ many
    matches = (differ[:, None].view(np.uint8) == 0).sum(1)
    return (matches >= MUST_MATCH) & (np.bitwise_count(differ) <= max_bits)


def _forest(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one posting as all their links would."""
    links, rest = [], np.unique(prints)
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            one = todo.pop()
            near = _linked(one, rest, max_bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                links += [(one, x) for x in found]
                todo += list(found)
    return links


def _links(max_bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                key = np.concatenate([key, batch["posting"].to_numpy()])
                prints = np.concatenate([prints, batch["print"].to_numpy().view(np.uint64)])
            starts = np.flatnonzero(np.diff(key, prepend=~key[:1]))
            ends = np.append(starts[1:], len(key))[:len(starts)]
            if batch is not None:  # the last posting may go on in the next batch
                starts, ends = starts[:-1], ends[:-1]
            pairs = starts[ends - starts == 2]
            pairs = pairs[_linked(prints[pairs], prints[pairs + 1], max_bits)]
            found = list(zip(prints[pairs], prints[pairs + 1]))
            for a, b in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
                found += _forest(prints[a:b], max_bits)
            if found:
                both = np.array(found, np.uint64).view(np.int64)
                yield pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})
            done = ends[-1] if len(ends) else 0
            key, prints = key[done:], prints[done:]

    return links


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join distinct 64-bit values (column ``print``) as all pairs within ``max_bits`` would."""
    if max_bits > 8 - MUST_MATCH:
        raise ValueError(f"the index finds fingerprints up to {8 - MUST_MATCH} bits apart")
    choices = list(combinations(range(LOOKED_AT), KEYED))

    def byte(position: int) -> Column:
        return F.shiftrightunsigned("print", 8 * position).bitwiseAND(F.lit(255))

    def posting(n: int) -> Column:
        key = F.lit(n).cast("long")
        for position in choices[n]:
            key = key * 256 + byte(position)
        return key

    index = prints.select("print", F.explode(F.array(*map(posting, range(len(choices))))).alias("posting"))
    index = index.repartition("posting").sortWithinPartitions("posting")
    return index.mapInPandas(_links(max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text_key, fingerprint (signed), component_id and ``stays`` of each input row.

    ``component_id`` is the smallest id reachable over links of ``max_bits``
    or fewer differing bits, the document's own included. ``stays`` marks the
    document with that id. Null ids take part; a group without any other id
    has a null component. Null and empty texts have fingerprint 0 and are
    linked like any other. Repeated rows are returned as often as they occur.
    """
    rows = keyed(docs, id_col, text_col)
    prints = materialize(rows.select("doc_id", "text_key", fingerprints(F.col("text"), shingle).alias("fingerprint")))
    known = F.struct((F.col("doc_id") == NO_ID).alias("unnamed"), "doc_id", "text_key")
    first = materialize(prints.groupBy("fingerprint").agg(F.min(known).alias("first")))
    groups = connected_components(link_fingerprints(first.select(F.col("fingerprint").alias("print")), max_bits))
    rooted = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    # Stored, so that Spark can split the join where one fingerprint has many documents.
    named = materialize(rooted.drop("first").join(firsts, "root").select("fingerprint", "first"))
    stays = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key"))
    return prints.join(named, "fingerprint").select(real_id(), "text_key", "fingerprint",
                                                    F.nullif("first.doc_id", F.lit(NO_ID)).alias("component_id"), stays.alias("stays"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, one of each group of near copies: the one with the smallest id."""
    kept = near_duplicates(docs, shingle, max_bits, id_col, text_col).where("stays").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text_key").distinct()
    rows = keyed(docs, id_col, text_col).drop("text")
    one = rows.join(kept, ["doc_id", "text_key"]).groupBy("doc_id", "text_key").agg(F.first("row").alias("row"))
    return one.select("row.*")
