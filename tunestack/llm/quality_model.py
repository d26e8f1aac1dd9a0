"""Text quality scores from a factorisation machine.

Features are hashed words, bins of structure statistics (symbols, capitals,
repetition and the like) and bins of numeric metadata. Besides a weight,
every feature has a short vector; the product of two features' vectors weighs
the pair. All pairs are summed in linear time, as half the difference between
the square of the sum and the sum of the squares.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.common import bounded_share, keyed, real_id

WORD_BUCKETS = 1 << 15
BINS = 12
#: Upper ends of the bins of shares; counts are binned by powers of two.
SHARE_BINS = np.array([0.001, 0.005, 0.01, 0.03, 0.06, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
SHARES = ("symbols", "capitals", "digits", "spaces", "symbol_ends", "distinct_words", "distinct_lines", "commonest_word", "repeats", "short_lines")
COUNTS = ("words", "lines", "letters_a_word")
#: Of each byte: 1 symbol, 2 capital, 3 digit, 4 white space, 0 anything else.
KIND = np.array([4 if chr(b) in " \t\n\r" else 3 if 48 <= b < 58 else 2 if 65 <= b < 91 else 0 if b >= 127 or b < 33 or chr(b).islower() or chr(b) in "!',.?" else 1
                 for b in range(256)], np.uint8)


def structure(text: str, words: Counter[str], repeats: int) -> list[int]:
    """A bin for each of :data:`SHARES` and :data:`COUNTS`. ``repeats``: words that equal the one before."""
    n, lines = max(1, len(text)), text.split("\n")
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    kinds = KIND[raw]
    symbols, capitals, digits, spaces = np.bincount(kinds, minlength=5)[1:5] / n
    ends = ((kinds[:-1] == 1) & (kinds[1:] == 4)).sum()  # symbols before white space
    m = max(1, words.total())
    shares = (symbols, capitals, digits, spaces, ends / m, len(words) / m, len(set(lines)) / len(lines), max(words.values(), default=0) / m,
              repeats / m, sum(len(x) < 20 for x in lines) / len(lines))
    counts = (m, len(lines), n / m)
    return np.searchsorted(SHARE_BINS, shares).tolist() + [min(BINS - 1, int(c).bit_length()) for c in counts]


def features(text: str, metadata: tuple[float | None, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers and their values: the words together weigh as much as one bin."""
    order = text.split()
    words = Counter(order)
    hashed = np.unique(np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.int64) % WORD_BUCKETS)
    bins = structure(text, words, sum(map(eq, order, order[1:]))) + [0 if x is None or x != x else min(BINS - 1, 1 + int(abs(x)).bit_length() // 2) for x in metadata]
    numbers = np.concatenate([hashed, WORD_BUCKETS + BINS * np.arange(len(bins)) + np.array(bins)])
    return numbers, np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(1, len(hashed)))), np.ones(len(bins))]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine: ``bias``, a weight and a vector for each feature, and the metadata columns it reads."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...] = ()

    def margins(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log-odds of rows that lie one behind the other, in time linear in their features."""
        scaled = self.vectors[numbers] * values[:, None]
        sums, squares = np.add.reduceat(scaled, starts), np.add.reduceat(scaled * scaled, starts)
        return self.bias + np.add.reduceat(self.weights[numbers] * values, starts) + 0.5 * (sums * sums - squares).sum(1)


def _featured(metadata: tuple[str, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        columns = [batch[f"meta{i}"] for i in range(len(metadata))]
        rows = [features(text, meta) for text, *meta in zip(batch["text"], *columns)]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "numbers": [n for n, _ in rows], "amounts": [v for _, v in rows]})


def fit(labels: np.ndarray, rows: list[tuple[np.ndarray, np.ndarray]], metadata: tuple[str, ...] = (), rank: int = 4,
        steps: int = 1500, rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> QualityModel:
    """Logistic loss, Adagrad steps over batches of rows in a seeded order."""
    random, size = np.random.default_rng(seed), WORD_BUCKETS + BINS * (len(SHARES) + len(COUNTS) + len(metadata))
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = QualityModel(float(np.log(share / (1 - share))), np.zeros(size, np.float32), random.normal(0, 0.02, (size, rank)).astype(np.float32), metadata)
    seen_w, seen_v = np.full(size, 1e-3, np.float32), np.full((size, rank), 1e-3, np.float32)
    parts = max(1, len(rows) // 64)
    for _ in range(-(-steps // parts) if 0 < labels.sum() < len(labels) else 0):
        for part in np.array_split(random.permutation(len(rows)), parts):
            sizes = np.array([len(rows[i][0]) for i in part])
            numbers, values = (np.concatenate([rows[i][k] for i in part]) for k in (0, 1))
            starts = np.cumsum(sizes) - sizes
            error = 1 / (1 + np.exp(-model.margins(numbers, values, starts))) - labels[part]
            each = np.repeat(error / len(part), sizes).astype(np.float32) * values
            own = model.vectors[numbers]
            total = np.repeat(np.add.reduceat(own * values[:, None], starts), sizes, axis=0)
            used, place = np.unique(numbers, return_inverse=True)
            step_w = np.bincount(place, each, len(used)) + decay * model.weights[used]
            pairs = each[:, None] * (total - own * values[:, None])
            step_v = np.stack([np.bincount(place, pairs[:, k], len(used)) for k in range(rank)], 1) + decay * model.vectors[used]
            seen_w[used] += step_w ** 2
            seen_v[used] += step_v ** 2
            model.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            model.vectors[used] -= rate * step_v / np.sqrt(seen_v[used])
    return model


def learn_quality(docs: DataFrame, metadata: tuple[str, ...] = (), sample_rows: int = 8_000, text_col: str = "text",
                  label_col: str = "label", id_col: str = "doc_id") -> QualityModel:
    """Fit a model on about ``sample_rows`` labelled documents (label 0 or 1; null labels teach nothing).

    Executors make the features; the driver holds those of the sample alone.
    With labels of one kind only, the score is their share.
    """
    known = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), docs[label_col].cast("int").alias("label"),
                        *[docs[c].cast("double").alias(f"meta{i}") for i, c in enumerate(metadata)])
    known = bounded_share(known.where("label in (0, 1)"), sample_rows)
    rows = known.mapInPandas(partial(_featured, metadata), "doc_id long, label int, numbers array<int>, amounts array<float>").toPandas()
    rows = rows.sort_values("doc_id")  # the same model from any partitioning
    made = [(np.asarray(n, np.int64), np.asarray(v, np.float32)) for n, v in zip(rows["numbers"], rows["amounts"])]
    return fit(rows["label"].to_numpy(np.float32), made, metadata)


def _score(model: QualityModel, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[f"meta{i}"] for i in range(len(model.metadata))]
        scores = np.empty(len(batch))
        inputs = list(zip(batch["text"], *columns))
        for at in range(0, len(inputs), 512):
            rows = [features(text, meta) for text, *meta in inputs[at:at + 512]]
            sizes = np.array([len(n) for n, _ in rows])
            numbers, values = (np.concatenate(x) for x in zip(*rows))
            scores[at:at + 512] = 1 / (1 + np.exp(-np.clip(model.margins(numbers, values, np.cumsum(sizes) - sizes), -30, 30)))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "score": scores})


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text_key and score (0 to 1, higher is better) of each document. Null and empty texts are scored on their structure."""
    rows = keyed(docs, id_col, text_col)
    rows = rows.select("doc_id", "text_key", "text", *[F.col("row")[c].cast("double").alias(f"meta{i}") for i, c in enumerate(model.metadata)])
    return rows.mapInPandas(partial(_score, model), "doc_id long, text_key long, score double").select(real_id(), "text_key", "score")
