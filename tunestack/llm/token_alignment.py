"""Which tokens of two tokenizers cover the same text, and how usual each pair is in the corpus.

Both tokenizers cut the same bytes, so their tokens' ends are two rising lists
of byte offsets. Common ends are found by galloping: the shorter list drives;
for each of its ends the search in the longer list starts where the one
before stopped, doubles its steps until it is past the end, and halves back.
Common ends cut both token sequences into groups, and the ranks of the ends
tell which tokens are in a group without a look at the tokens between.

Documents are handled in packs of bounded size. A pack keeps each of its id
pairs once and its documents point to them, so that counting how many
documents hold a pair, and telling the packs, moves one row for a pair and
pack instead of one for a pair and document.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestack.llm.common import in_worker, texts
from tunestack.session import new_run_dir

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENT = "struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>"
PACK = f"pack long, documents array<{DOCUMENT}>, pairs array<long>, holders array<int>, sizes array<int>, places array<int>, times array<long>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
SIDE = 1 << 31  # a pair of ids is one number: first id * SIDE + second id


class ByteLevel:
    """A byte-level BPE vocabulary file, run by tiktoken, which gives the same ids several times faster."""

    def __init__(self, file: str):
        import tiktoken

        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, before = spec["model"]["vocab"], spec["pre_tokenizer"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged) or spec["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"]:
            raise ValueError("only plain byte-level vocabularies whose ids follow the order of merges are supported")
        # Bytes that print stand for themselves, the others for the code points from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}
        self.model = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.decoded = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.decoded[i] = token

    def encode(self, text: str) -> np.ndarray:
        return self.model.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)


class Pieces:
    """A SentencePiece model; it puts a blank before the text itself."""

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor

        model = self.model = SentencePieceProcessor(model_file=file)
        self.decoded = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else
                        b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(model.get_piece_size())]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), np.int64)


class Aligner:
    """Two tokenizers, the lengths of their tokens in bytes, and the texts of ids in a digest."""

    def __init__(self, byte_level: str, pieces: str):
        self.sides = ByteLevel(byte_level), Pieces(pieces)
        self.lengths = [np.array([len(t) for t in side.decoded], np.int64) for side in self.sides]
        self.written = [b"%d%s" % (i, end) for side, ends in zip(self.sides, (b",|", b",;")) for i in range(len(side.decoded))
                        for end in (ends[:1], ends[1:])]

    def encode(self, text: str) -> list[np.ndarray]:
        """Ids of both sides; none where the tokens of one don't spell a blank and the text."""
        if text:
            ids, whole = [side.encode(text) for side in self.sides], b" " + text.encode("utf-8")
            if all(int(n[i].sum()) == len(whole) and b"".join(map(side.decoded.__getitem__, i.tolist())) == whole
                   for side, i, n in zip(self.sides, ids, self.lengths)):
                return ids
        return [np.empty(0, np.int64)] * 2


def gallop(ends: np.ndarray, longer: np.ndarray, lane: int = 64) -> np.ndarray:
    """For each of ``ends``, the place of the first entry of ``longer`` that is not below it.

    Both rise, and ``longer`` ends with the greatest value of both. The ends
    are dealt into lanes of neighbours, which are searched side by side: each
    lane gallops on from the place where its last search ended.
    """
    rows = -(-len(ends) // lane)
    wanted = np.full(rows * lane, longer[-1], np.int64)
    wanted[:len(ends)] = ends
    wanted = np.ascontiguousarray(wanted.reshape(rows, lane).T)
    found = np.empty((lane, rows), np.int64)
    last = len(longer) - 1
    at = np.searchsorted(longer, wanted[0])
    for i, end in enumerate(wanted):
        # ``at`` is the last place known to be too low, or the answer of the search before.
        short = np.flatnonzero(longer[at] < end)
        low, step = at[short], 1
        high = at.copy()
        while len(short):
            ahead = np.minimum(low + step, last)
            past = longer[ahead] >= end[short]
            if past.any():
                done, below, above = short[past], low[past], ahead[past]
                while (wide := above - below > 1).any():
                    middle = (below + above) // 2
                    enough = longer[middle] >= end[done]
                    above, below = np.where(wide & enough, middle, above), np.where(wide & ~enough, middle, below)
                high[done] = above
            short, low, step = short[~past], ahead[~past], step * 2
        found[i] = at = high
    return found.T.ravel()[:len(ends)]


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in both lists of the ends they share; the last ends are equal."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    found = gallop(a, b)
    shared = b[found] == a
    return np.flatnonzero(shared), found[shared]


def _spread(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after another."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def link_counts(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, owners: np.ndarray, most: int = 2_000_000):
    """Owner, pair and number of links of each (owner, pair): all pairs of an A and a B token within a group.

    Groups are taken as far as ``most`` links at a time. A larger group is
    reduced to its different ids first.
    """
    first_a, first_b = (np.concatenate([[0], last[:-1] + 1]) for last in (last_a, last_b))
    n_a, n_b = last_a - first_a + 1, last_b - first_b + 1
    links, out = n_a * n_b, []
    for g in np.flatnonzero(links > most):
        (ids_a, times_a), (ids_b, times_b) = (np.unique(x[f[g]:l[g] + 1], return_counts=True) for x, f, l in ((a, first_a, last_a), (b, first_b, last_b)))
        out.append((np.full(len(ids_a) * len(ids_b), owners[g]), np.add.outer(ids_a * SIDE, ids_b).ravel(), np.outer(times_a, times_b).ravel()))
    usual = np.flatnonzero(links <= most)
    cuts = np.searchsorted(np.cumsum(links[usual]), np.arange(most, int(links[usual].sum()) + most, most))
    for part in np.split(usual, np.unique(cuts)):
        if len(part):
            own, place = np.repeat(part, links[part]), _spread(links[part])
            pairs = a[first_a[own] + place // n_b[own]] * SIDE + b[first_b[own] + place % n_b[own]]
            out.append((owners[own], pairs, np.ones(len(pairs), np.int64)))
    owner, pair, times = (np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, np.int64),) * 3
    order = np.lexsort((pair, owner))
    owner, pair, times = owner[order], pair[order], times[order]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(pair) != 0)])) if len(owner) else np.empty(0, np.int64)
    return owner[starts], pair[starts], np.add.reduceat(times, starts) if len(starts) else times


def align(aligner: Aligner, batch: list[str]) -> tuple[list[tuple[int, int, int, int, str]], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """n_a, n_b, n_groups, n_links and the digest of each text, and the links of all as :func:`link_counts` gives them.

    The texts' offsets are put one behind another, so one search serves all.
    """
    ids = [aligner.encode(text) for text in batch]
    sizes = np.array([[len(a), len(b)] for a, b in ids], np.int64).reshape(-1, 2)
    a, b = (np.concatenate([x[side] for x in ids] or [np.empty(0, np.int64)]) for side in (0, 1))
    rows = [(0, 0, 0, 0, "")] * len(batch)
    if not len(a):
        return rows, (a, a, a)
    ends = [np.cumsum(lengths[x]) for lengths, x in zip(aligner.lengths, (a, b))]
    last_a, last_b = common_ends(*ends)
    stops = np.cumsum(sizes, axis=0)
    owners = np.searchsorted(stops[:, 0], last_a, "right")
    n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    # In the digest, each group's A ids come before its B ids, and its last id of either side ends with a mark of its own.
    written = np.empty(len(a) + len(b), np.int64)
    codes = [2 * a, 2 * (b + len(aligner.lengths[0]))]
    codes[0][last_a] += 1
    codes[1][last_b] += 1
    written[np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a)] = codes[0]
    written[np.arange(len(b)) + np.repeat(last_a + 1, n_b)] = codes[1]
    groups = np.bincount(owners, minlength=len(batch))
    links = np.bincount(owners, n_a * n_b, len(batch)).astype(np.int64)
    start = 0
    for row in np.flatnonzero(sizes[:, 0]).tolist():
        stop = int(stops[row].sum())
        text = b"".join(map(aligner.written.__getitem__, written[start:stop].tolist()))
        rows[row] = (*sizes[row].tolist(), int(groups[row]), int(links[row]), hashlib.sha256(text[:-1]).hexdigest())
        start = stop
    return rows, link_counts(a, b, last_a, last_b, owners)


def _parts(batches: Iterator[pa.RecordBatch], letters: int) -> Iterator[tuple[list[int], list[str]]]:
    """Documents in parts of about so many letters; a longer one is a part of its own."""
    ids, found, size = [], [], 0
    for batch in batches:
        for number, text in zip(batch["doc_id"], batch["text"]):
            text = text.as_py()
            if found and size + len(text) > letters:
                yield ids, found
                ids, found, size = [], [], 0
            ids.append(number.as_py())
            found.append(text)
            size += len(text)
    if found:
        yield ids, found


def _pack(number: int, documents: list, held: list) -> pa.RecordBatch:
    sizes, pairs, times = (np.concatenate(x) for x in zip(*held))
    known, places, holders = np.unique(pairs, return_inverse=True, return_counts=True)
    row = {"pack": number, "documents": documents, "pairs": known, "holders": holders, "sizes": sizes, "places": places, "times": times}
    document = pa.struct([("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string())])
    kinds = {"pack": pa.int64(), "documents": pa.list_(document), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(n, pa.list_(pa.int32()))) for n, v in row.items()], list(row))


def _align_packs(files: tuple[str, str], pack_links: int, letters: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aligner = in_worker(Aligner, *files)
    number, documents, held, size = TaskContext.get().partitionId() << 32, [], [], 0
    names = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    for ids, found in _parts(batches, letters):
        rows, (owners, pairs, times) = align(aligner, found)
        documents += [dict(zip(names, (i, *row))) for i, row in zip(ids, rows)]
        held.append((np.bincount(owners, minlength=len(rows)), pairs, times))
        size += len(pairs)
        if size >= pack_links:
            yield _pack(number, documents, held)
            number, documents, held, size = number + 1, [], [], 0
    if documents:
        yield _pack(number, documents, held)


def _score(packs: pa.Table, counted: pa.Table) -> pa.Table:
    """Sums over each document's links of one pack, of whose pairs ``counted`` tells ``place``, ``count`` and ``best``."""
    pack = packs.to_batches()[0]
    rows = pack["documents"][0].values
    sizes, places, times = (pack[c][0].values.to_numpy() for c in ("sizes", "places", "times"))
    # Row 0 tells whether a pair is the best of its A id, row 1 how many documents hold it.
    known = np.zeros((2, counted.num_rows), np.int64)
    known[:, counted["place"].to_numpy()] = counted["best"].to_numpy(), counted["count"].to_numpy()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Added up as whole numbers, since a sum can pass what a double holds exactly.
    sums = np.zeros((2, len(sizes)), np.int64)
    for total, value in zip(sums, known):
        np.add.at(total, owner, times * value[places])
    fields = {c: rows.field(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
    fields |= {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
    names = [c.split()[0] for c in RESULT.split(", ")]
    return pa.table([fields[c] for c in names], names)


def align_documents(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text",
                    pack_links: int = 1_000_000, letters: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """What each document's alignment adds up to, and the pairs of the corpus.

    ``byte_level`` and ``pieces`` are the files of a byte-level BPE vocabulary
    (A) and a SentencePiece model (B). The first table has, for each row of
    ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of an A
    and a B token within one group), n_best (links whose pair no other pair of
    their A id exceeds), count_sum (over links, the documents that hold the
    pair) and groups_sha256, a digest of ``a1,a2|b1;a3|b2``. The second has
    a_id, b_id, ``count``, the documents that hold the pair linked, and ``best``.

    Null and empty texts, and those that a tokenizer alters, have no tokens:
    zeros and an empty digest. Rows with a repeated or null id are documents
    of their own. ``pack_links`` bounds the pairs that a task keeps at a time.
    """
    spark, stored = docs.sparkSession, new_run_dir(docs.sparkSession, "alignments")
    (texts(docs, id_col, text_col).mapInArrow(partial(_align_packs, (byte_level, pieces), pack_links, letters), PACK)
     .write.parquet(stored))
    packs = spark.read.parquet(stored)
    held = packs.select("pack", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p")).select("pack", "place", "p.*")
    counts = held.groupBy("pairs").agg(F.sum("holders").alias("count"))
    a_id = F.floor(F.col("pairs") / SIDE)
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(a_id)))
    # Packs and their counts are sorted and come to Python one pack at a time, so memory does not depend on how many packs a task has.
    of_pack = held.select("pack", "place", "pairs").join(counts, "pairs").select(F.col("pack").alias("held_by"), "place", "count", "best")
    scored = (packs.select("pack", "documents", "sizes", "places", "times").groupBy("pack").cogroup(of_pack.groupBy("held_by"))
              .applyInArrow(_score, RESULT))
    return scored, counts.select(a_id.alias("a_id"), F.pmod("pairs", F.lit(SIDE)).alias("b_id"), "count", "best")
