"""Language of texts and of spans inside mixed-language texts.

Every word gets a score for each language from the letter trigrams of
labelled documents. The word's script narrows the candidates to languages
that were seen in that script. A Viterbi pass over the words, with a penalty
for changing language, labels spans; a text's language is that of most of its
letters.

Scores are looked up for all letters of a batch at once, and the Viterbi pass
steps through all documents of a batch together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.common import bounded_share, in_worker, keyed, real_id

#: First code points of the ranges that tell scripts apart, in order; a range ends where the next one begins.
SCRIPTS = ((0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
           (0x0900, "Devanagari"), (0x0980, "Indic"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Burmese"),
           (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"), (0x1F00, "Greek"),
           (0x2000, "Latin"), (0x3040, "Kana"), (0x3100, "Han"), (0x3130, "Hangul"), (0x3190, "Han"), (0xA000, "Other"),
           (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"),
           (0xFF00, "Latin"), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0x10000, "Other"), (0x20000, "Han"))
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
BUCKETS = 1 << 16
PART = 1 << 24  # scores of letters by language held at a time
FEW = 400  # below this many scores a step, plain numbers are faster than arrays
UNKNOWN = "und"
SPANS = "array<struct<start:int,stop:int,lang:string>>"


def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower-case letter, or 0 if it is no letter; its script."""
    lower = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if (letter := chr(c)).isalpha():
            lower[c] = ord(letter.lower()[0])
    starts = np.array([start for start, _ in SCRIPTS])
    names = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.uint8)
    return lower, names[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def trigrams(lower: np.ndarray) -> np.ndarray:
    """A bucket for each place: the letter with its neighbours, where anything but a letter is a word's end."""
    around = np.concatenate([[0], lower, [0]]).astype(np.uint32)
    mixed = around[:-2] * np.uint32(0x9E3779B1) + around[1:-1] * np.uint32(0x85EBCA6B) + around[2:] * np.uint32(0xC2B2AE35)
    return (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """``languages``; log-probabilities of trigram buckets by language; whether a language uses a script."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray
    switch: float = 12.0

    def words(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, stops and scores by language of the words of a text given as code points."""
        table, script_of = in_worker(_letters)
        lower = table[text]
        edge = np.diff(np.concatenate([[0], lower != 0, [0]]).astype(np.int8))
        starts, stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if not len(starts):
            return starts, stops, np.empty((0, len(self.languages)), np.float32)
        each = self.scores[trigrams(lower)]
        each[lower == 0] = 0
        sums = np.add.reduceat(each, starts, axis=0)
        allowed = self.scripts[script_of[text[starts]]]
        # A script that no learned language uses leaves all of them in the race.
        return starts, stops, np.where(allowed | ~allowed.any(1, keepdims=True), sums, sums.min(1, keepdims=True) - 100)


def viterbi(scores: np.ndarray, sizes: np.ndarray, switch: float) -> np.ndarray:
    """Best language of each word. ``scores``: the words of all texts in turn; ``sizes``: words by text."""
    order = np.argsort(-sizes, kind="stable")
    first, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    stays = np.ones(scores.shape, bool)
    before = np.zeros(len(scores), np.min_scalar_type(scores.shape[1]))
    labels = np.zeros_like(before)
    if not len(scores):
        return labels
    longest = int(sizes[0])
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(longest), side="right")
    state = scores[first[:active[0]]].astype(float)
    last = np.empty(len(sizes), np.int64)
    for t in range(1, longest + 1):
        n = active[t] if t < longest else 0
        last[n:len(state)] = state[n:].argmax(1)
        state = state[:n]
        if n * (scores.shape[1] + 4) < FEW:
            break
        at, top = first[:n] + t, state.argmax(1)
        other = state[np.arange(n), top][:, None] - switch
        stays[at], before[at] = state >= other, top
        state = np.maximum(state, other)
        state += scores[at]
        state -= state.max(1, keepdims=True)
    for i in range(n):
        rest = slice(first[i] + t, first[i] + sizes[i])
        last[i] = _finish(scores[rest], state[i].tolist(), switch, stays[rest], before[rest], labels[rest])
    for s in range(t - 1, -1, -1):
        n = active[s]
        at = first[:n] + s
        labels[at] = last[:n]
        last[:n] = np.where(stays[at, last[:n]], last[:n], before[at])
    return labels


def _finish(scores: np.ndarray, state: list[float], switch: float, stays: np.ndarray, before: np.ndarray, labels: np.ndarray) -> int:
    """Fill in the labels of the remaining words of one text, and return the label of the word before them.

    Long texts end up alone, and then plain numbers are many times faster than tiny arrays.
    """
    for start in range(0, len(scores), 4096):
        past = []
        for word in scores[start:start + 4096].tolist():
            past.append(state)
            other = max(state) - switch
            state = [(own if own > other else other) + x for own, x in zip(state, word)]
        seen, part = np.array(past), slice(start, start + len(past))
        stays[part], before[part] = seen >= seen.max(1, keepdims=True) - switch, seen.argmax(1)
        top = max(state)
        state = [own - top for own in state]
    label, stop, moves = state.index(max(state)), len(scores), {}
    while stop:
        if label not in moves:
            moves[label] = np.flatnonzero(~stays[:, label])
        i = np.searchsorted(moves[label], stop) - 1
        if i < 0:
            labels[:stop] = label
            break
        start = int(moves[label][i])
        labels[start:stop] = label
        label, stop = int(before[start]), start
    return label


def label_texts(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    """lang, score and spans of each text."""
    done, part, held = [], [], 0
    for i, text in enumerate(texts):
        part.append(code_points(text))
        held += len(text) + 1
        if held * max(8, len(model.languages)) >= PART or i == len(texts) - 1:
            done.append(_label_part(part, model))
            part, held = [], 0
    return pd.concat(done) if done else pd.DataFrame({"lang": [], "score": [], "spans": []})


def _label_part(texts: list[np.ndarray], model: LanguageModel) -> pd.DataFrame:
    names, spans, shares, at = [], [], [], 0
    starts, stops, scores, sizes = _split_words(model, texts)
    labels = viterbi(scores, sizes, model.switch)
    for n in sizes.tolist():
        own, a, b = labels[at:at + n], starts[at:at + n], stops[at:at + n]
        at += n
        if not n:
            names.append(UNKNOWN)
            spans.append([])
            shares.append(0.0)
            continue
        letters = np.bincount(own, b - a, len(model.languages))
        cut = np.flatnonzero(np.diff(own, prepend=own[0] ^ 1))
        ends = np.append(cut[1:], n) - 1
        names.append(model.languages[letters.argmax()])
        shares.append(float(letters.max() / letters.sum()))
        spans.append([{"start": int(x), "stop": int(y), "lang": model.languages[z]} for x, y, z in zip(a[cut], b[ends], own[cut])])
    return pd.DataFrame({"lang": names, "score": shares, "spans": spans})


def _split_words(model: LanguageModel, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of several texts at once, with starts and stops counted in each text and the number of words by text."""
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    joined = np.zeros(firsts[-1], np.uint32)
    for first, text in zip(firsts, texts):
        joined[first:first + len(text)] = text
    starts, stops, scores = model.words(joined)
    owner = np.searchsorted(firsts, starts, side="right") - 1
    return starts - firsts[owner], stops - firsts[owner], scores, np.bincount(owner, minlength=len(texts))


def _count(languages: list[str], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    table, script_of = in_worker(_letters)
    counts = np.zeros((len(languages), BUCKETS), np.int64)
    scripts = np.zeros((len(languages), len(SCRIPT_NAMES)), np.int64)
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            points, own = code_points(text), languages.index(lang)
            lower = table[points]
            counts[own] += np.bincount(trigrams(lower)[lower != 0], minlength=BUCKETS)
            scripts[own] += np.bincount(script_of[points[lower != 0]], minlength=len(SCRIPT_NAMES))
    for own, lang in enumerate(languages):
        both = np.concatenate([counts[own], scripts[own]])
        seen = np.flatnonzero(both)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": both[seen]})


def learn_languages(docs: DataFrame, sample_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Count letter trigrams and scripts by language over about ``sample_rows`` labelled documents.

    Rows with a null label teach nothing. Counting runs on the executors; the
    driver gets at most 65,536 counts for each language. A script belongs to a
    language that has at least 1% of its letters in it.
    """
    known = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), docs[lang_col].alias("lang"))
    known = bounded_share(known.where("lang is not null"), sample_rows)
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES)))
    rows = known.mapInPandas(partial(_count, languages), "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    for lang, part in rows.toPandas().groupby("lang"):
        counts[languages.index(lang), part["bucket"]] = part["n"]
    grams, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32).copy(),
                         (scripts >= 0.01 * np.maximum(1, scripts.sum(1, keepdims=True))).T.copy())


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (the input row), doc_id, lang_pred, score and spans of each document.

    ``score`` is the share of letters in spans of ``lang_pred``; spans count
    code points. A text that is null or has no letter is ``und`` with score 0,
    and so is every text if no language was learned. Repeated rows stay.
    """
    @F.pandas_udf(f"lang string, score double, spans {SPANS}")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        return label_texts(texts, model)

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().cast(SPANS).alias("spans"))
    rows = keyed(docs, id_col, text_col)
    rows = rows.select("row", real_id(), (labelled("text") if model.languages else nothing).alias("found"))
    return rows.select("row", "doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
