"""SentencePiece encoding and decoding, with long documents cut into chunks.

A sequence of pieces is the one that byte-pair merging gives if and only if
each two neighbours are what merging gives for their joint text. So encoding
is a path search: pieces are steps through the text, and a pair of neighbours
weighs 0 if it is such a pair and minus infinity if not. The best path is the
encoding, id for id as the sentencepiece library returns it.

For a document longer than a chunk, the state at a boundary is the piece that
ends at or reaches over it. Each chunk gives a max-plus matrix from the states
at its start to those at its end. A document's matrices are multiplied in
order, which tells the one state at each boundary that lies on the whole
document's path. Every chunk is then traced back on its own, from its two
states. Chunks of one document so run on different machines.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.common import in_worker, keyed, real_id
from tunestack.session import materialize

BLANK = "▁"
UNIT = f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n"
#: A letter and a mark behind it. Where no piece holds such a pair, words end there too.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ɏ", re.escape(".,;:!?%*#$&|")
#: Places that no piece crosses: before the first blank behind another letter, and beside a line feed.
CUT = re.compile(f"(?<=[^{BLANK}])(?={BLANK})|(?<=\n)|(?=\n)")
NEVER = -np.inf
#: The only way on from a letter without a piece.
NO_PIECE = ((1, -1),)


class Pieces:
    """The pieces of a byte-pair model with byte fallback, and which of them can be neighbours."""

    def __init__(self, file: str, most: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        model = self.model = SentencePieceProcessor(model_file=file)
        self.text = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(self.text))]
        self.ids = {piece: i for i, piece in enumerate(self.text) if not special[i]}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.decoded = [bytes([self.bytes.index(i)]) if model.is_byte(i) else b"" if special[i] else piece.replace(BLANK, " ").encode()
                        for i, piece in enumerate(self.text)]
        if any(BLANK in piece.lstrip(BLANK) or "\n" in piece for piece in self.ids):
            raise ValueError("pieces that go on behind a blank or a line feed are not supported")
        crossed = any(re.search(f"[{LETTERS}][{MARKS}]", piece) for piece in self.ids)
        self.unit = re.compile(UNIT if crossed else f"{BLANK}*[{LETTERS}]+(?=[{MARKS}])|{UNIT}")
        self.longest = max(map(len, self.ids))
        #: Lengths of the pieces that end in two given letters, longest first.
        self.sizes: dict[str, list[int]] = {}
        #: Lengths of the pieces of four letters or more, longest first, by their first four letters.
        self.begun: dict[str, list[int]] = {}
        for piece in sorted(self.ids, key=len, reverse=True):
            for by, end, least in ((self.sizes, piece[-2:], 2), (self.begun, piece[:4], 4)):
                if len(piece) >= least and len(piece) not in by.setdefault(end, []):
                    by[end].append(len(piece))
        #: Length and id of each piece that a piece begins with, itself first.
        self.starts = {piece: tuple((n, self.ids[piece[:n]]) for n in range(len(piece), 0, -1) if piece[:n] in self.ids) for piece in self.ids}
        self.pairs: dict[int, bool] = {}
        self.most, self.units = most, Units(self, most)

    def neighbours(self, a: int, b: int) -> bool:
        """Whether merging the joint text of two pieces gives these two. A negative id is a letter without a piece."""
        if a < 0 or b < 0:
            return True
        key = a << 32 | b
        if (found := self.pairs.get(key)) is None:
            if len(self.pairs) >= self.most:
                self.pairs.clear()
            # The line feed has no piece: it keeps the blank that the library puts in front apart.
            joint = "\n" + (self.text[a] + self.text[b]).replace(BLANK, " ")
            found = self.pairs[key] = self.model.encode(joint)[2:] == [a, b]
        return found

    def path(self, text: str, start: int = 0, before: int | None = None) -> list[int | None]:
        """For each place, the last piece of the only path from ``start`` to there, or None; -1 is a letter without a piece.

        ``before`` is the piece that ends at ``start``, None at the beginning
        of a document.
        """
        last: list[int | None] = [None] * (len(text) + 1)
        ids, sizes, pairs, neighbours = self.ids, self.sizes, self.pairs, self.neighbours
        for stop in range(start + 1, len(text) + 1):
            for n in sizes.get(text[stop - 2:stop] if stop > 1 else "", ()):
                at = stop - n
                if at < start or (piece := ids.get(text[at:stop])) is None:
                    continue
                left = before if at == start else last[at]
                if left is None:
                    if at > start:
                        continue
                elif left >= 0 and not (pairs.get(left << 32 | piece) or neighbours(left, piece)):
                    continue
                last[stop] = piece
                break
            else:
                at = stop - 1
                piece = ids.get(text[at], -1)
                left = before if at == start else last[at]
                if (at == start or left is not None) and (left is None or neighbours(left, piece)):
                    last[stop] = piece
        return last

    def trace(self, text: str, last: list[int | None], start: int, stop: int) -> list[int]:
        """Ids of the path from ``start`` to ``stop``."""
        out: list[int] = []
        while stop > start:
            piece = last[stop]
            if piece < 0:
                out += [self.bytes[b] for b in reversed(text[stop - 1].encode("utf-8", "replace"))]
                stop -= 1
            else:
                out.append(piece)
                stop -= len(self.text[piece])
        return out[::-1]

    def only_path(self, text: str) -> list[int]:
        """Ids of a stretch that no piece reaches into or out of: longest pieces first, with steps back from dead ends."""
        begun, starts, pairs, neighbours, n = self.begun, self.starts, self.pairs, self.neighbours, len(text)
        at, last, steps, dead, ways = 0, -1, [], None, None
        while at < n:
            if ways is None:
                found = None
                for size in begun.get(text[at:at + 4], ()):
                    if found := starts.get(text[at:at + size]):
                        break
                ways = iter(found or starts.get(text[at:at + 3]) or starts.get(text[at:at + 2]) or starts.get(text[at]) or NO_PIECE)
            for size, piece in ways:
                if (last < 0 or piece < 0 or (fits := pairs.get(last << 32 | piece)) or fits is None and neighbours(last, piece)) and (
                        dead is None or (at + size, piece) not in dead):
                    steps.append((at, last, ways))
                    at, last, ways = at + size, piece, None
                    break
            else:
                dead = dead or set()
                dead.add((at, last))
                at, last, ways = steps.pop()
        out = [piece for _, piece, _ in steps[1:]] + [last]
        if -1 not in out:
            return out
        spelt = ([piece] if piece >= 0 else [self.bytes[b] for b in text[at].encode("utf-8", "replace")] for piece, (at, _, _) in zip(out, steps))
        return [i for ids in spelt for i in ids]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        return np.frombuffer(b"".join(map(self.units.__getitem__, self.unit.findall(prepared(text)))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


class Units(dict):
    """Ids (32 bits each) of stretches of text that no piece reaches into or out of; kept, since most words repeat.

    When half of ``most`` are kept, they become the older half, of which only
    those that are met again stay: rare words don't drive out frequent ones.
    """

    def __init__(self, pieces: Pieces, most: int):
        super().__init__()
        self.pieces, self.most, self.older = pieces, most, {}

    def __missing__(self, text: str) -> bytes:
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        if (ids := self.older.get(text)) is None:
            ids = array("i", self.pieces.only_path(text)).tobytes()
        self[text] = ids
        return ids


def load(file: str) -> Pieces:
    return in_worker(Pieces, file)


def prepared(text: str) -> str:
    """The text as pieces spell it: a blank in front, and blanks visible."""
    return BLANK + text.replace(" ", BLANK) if text else ""


@dataclass(frozen=True)
class Chunk:
    """``body`` of a long text, with as much text to its left and right as a piece can reach over."""

    left: str
    body: str
    right: str

    def states(self, pieces: Pieces, end: bool) -> list[tuple[int | None, int]]:
        """Pieces that end at the chunk's start (or end) or reach over it, with how far they reach."""
        before, after = (self.body[-pieces.longest:], self.right) if end else (self.left, self.body[:pieces.longest])
        if not before:
            return [(None, 0)]
        around, middle = before + after, len(before)
        out: list[tuple[int | None, int]] = [] if before[-1] in pieces.ids else [(-1, 0)]
        for start in range(max(0, middle - pieces.longest), middle):
            for stop in range(middle, min(len(around), start + pieces.longest) + 1):
                if (piece := pieces.ids.get(around[start:stop])) is not None:
                    out.append((piece, stop - middle))
        return out

    def cuts(self) -> tuple[int, int] | None:
        """First and last place of the body that no piece crosses."""
        text, shift = self.left[-1:] + self.body + self.right[:1], len(self.left[-1:])
        end, first = shift + len(self.body), CUT.search(text, shift)
        if first is None or first.start() > end:
            return None
        start = end
        while True:  # from the end, twice as far each time
            start = max(shift, 2 * start - end - 64)
            if found := [m.start() for m in CUT.finditer(text, start) if m.start() <= end]:
                return first.start() - shift, found[-1] - shift

    def matrix(self, pieces: Pieces) -> np.ndarray:
        """Weight of the best path from each state at the start to each at the end: 0, or minus infinity if there is none."""
        text, n = self.body + self.right, len(self.body)
        first, last = self.states(pieces, False), self.states(pieces, True)

        def reached(path: list[int | None], shift: int) -> np.ndarray:
            return np.array([0 if path[n + over - shift] == piece else NEVER for piece, over in last])

        if cuts := self.cuts():
            a, b = cuts
            head = [0 if over == a or over < a and pieces.path(text[:a], over, piece)[a] is not None else NEVER for piece, over in first]
            tail = reached(pieces.path(text[b:]), b) if b < n else np.array([0 if over == 0 else NEVER for _, over in last])
            return np.array(head)[:, None] + tail
        return np.stack([reached(pieces.path(text, over, piece), 0) for piece, over in first])

    def trace(self, pieces: Pieces, first: tuple[int | None, int], last: tuple[int | None, int]) -> np.ndarray:
        """Ids of the pieces that begin in the body, given the states at its ends."""
        text, (before, start), stop = self.body + self.right, first, len(self.body) + last[1]
        a, b = self.cuts() or (stop, stop)
        ids = pieces.trace(text[:a], pieces.path(text[:a], start, before), start, a)
        middle = b"".join(map(pieces.units.__getitem__, pieces.unit.findall(text[a:b])))
        end = pieces.trace(text[b:stop], pieces.path(text[b:stop]), 0, stop - b)
        return np.concatenate([np.array(ids, np.int32), np.frombuffer(middle, np.int32), np.array(end, np.int32)])


def cut(text: str, size: int, reach: int) -> list[Chunk]:
    text = prepared(text)
    starts = list(range(0, max(1, len(text) - reach), max(size, reach)))  # no chunk is shorter than a piece
    return [Chunk(text[max(0, a - reach):a], text[a:b], text[b:b + reach]) for a, b in zip(starts, starts[1:] + [len(text)])]


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus matrix product."""
    return (a[:, :, None] + b[None]).max(1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each boundary, both ends included, that lies on the best path through all chunks."""
    ahead = [np.zeros((1, len(matrices[0])))]
    for matrix in matrices:
        ahead.append(times(ahead[-1], matrix))
    behind = [np.zeros((matrices[-1].shape[1], 1))]
    for matrix in reversed(matrices):
        behind.append(times(matrix, behind[-1]))
    return [int((a[0] + b[:, 0]).argmax()) for a, b in zip(ahead, reversed(behind))]


CHUNKS = "doc_id long, text_key long, chunk int, before string, body string, after string"


def _encode(file: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pieces = load(file)
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch[at:at + 1000]
            ids = [pieces.encode(t) for t in part["text"]]
            yield part[["doc_id", "text_key"]].assign(piece_ids=ids, exact=[pieces.decode(i) == t for i, t in zip(ids, part["text"])])


def _cut(file: str, size: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    reach = load(file).longest
    for batch in batches:
        for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
            chunks = cut(text, size, reach)
            yield pd.DataFrame({"doc_id": doc_id, "text_key": key, "chunk": range(len(chunks)), "before": [c.left for c in chunks],
                                "body": [c.body for c in chunks], "after": [c.right for c in chunks]})


def _matrices(file: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [Chunk(*c).matrix(load(file)) for c in zip(batch["before"], batch["body"], batch["after"])]
        yield batch[["doc_id", "text_key", "chunk"]].assign(rows=[len(m) for m in found], weights=[m.ravel() for m in found])


def _combine(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("chunk")
    states = boundary_states([np.reshape(w, (n, -1)) for n, w in zip(group["rows"], group["weights"])])
    return group[["doc_id", "text_key", "chunk"]].assign(first=states[:-1], last=states[1:])


def _trace(file: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pieces = load(file)
    for batch in batches:
        ids = []
        for before, body, after, first, last in zip(*(batch[c] for c in ("before", "body", "after", "first", "last"))):
            chunk = Chunk(before, body, after)
            ids.append(chunk.trace(pieces, chunk.states(pieces, False)[first], chunk.states(pieces, True)[last]))
        yield batch[["doc_id", "text_key", "chunk"]].assign(ids=ids)


def encode_pieces(docs: DataFrame, model_file: str, chunk_chars: int = 1 << 15, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, piece_ids (as the sentencepiece library encodes the text) and ``exact`` of each document.

    ``exact`` tells whether the ids decode to the text; only a text that holds
    the sign for a blank itself does not. A null or empty text has no pieces.
    Repeated rows stay.
    """
    rows, name = keyed(docs, id_col, text_col).select("doc_id", "text_key", "text"), ["doc_id", "text_key"]
    short = rows.where(F.length("text") <= chunk_chars).mapInPandas(partial(_encode, model_file), "doc_id long, text_key long, piece_ids array<int>, exact boolean")
    long = rows.where(F.length("text") > chunk_chars)
    chunks = materialize(long.dropDuplicates(name).mapInPandas(partial(_cut, model_file, chunk_chars), CHUNKS).repartition(*name, "chunk"))
    matrices = chunks.mapInPandas(partial(_matrices, model_file), "doc_id long, text_key long, chunk int, rows int, weights array<double>")
    states = matrices.groupBy(*name).applyInPandas(_combine, "doc_id long, text_key long, chunk int, first int, last int")
    traced = chunks.join(states, [*name, "chunk"]).mapInPandas(partial(_trace, model_file), "doc_id long, text_key long, chunk int, ids array<int>")
    whole = traced.groupBy(*name).agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    whole = decode_pieces(whole.select(*name, F.flatten(F.col("parts.ids")).alias("piece_ids")), model_file)
    whole = whole.select(*name, "piece_ids", (F.xxhash64("decoded") == F.col("text_key")).alias("exact"))
    return short.union(long.drop("text").join(whole, name)).select(real_id(), "piece_ids", "exact")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (with the column piece_ids) with the text that the pieces spell in ``decoded``."""
    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(load(model_file).decode)

    return encoded.withColumn("decoded", decoded("piece_ids"))
