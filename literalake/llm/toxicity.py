"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Labels mark documents, not sentences. The model scores each sentence by its words and
joins the scores by noisy-or: a document is toxic unless every sentence is harmless. Fitted
on document labels alone, it still points at the sentence.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from literalake.llm.tables import bounded_ids, stored, text_or_empty

_TOKEN = re.compile(r"[.!?\n]+|[^\W\d_]+")
_SLOTS = 1 << 24
#: Lengths of the word beginnings that are features of their own.
STEMS = (5, 7)
_REMEMBERED = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word slots and the score that every sentence starts from."""

    weights: dict[int, float]
    bias: float


def _slots(word: str) -> list[int]:
    """Feature slots of a word: itself and its stems, which carry over to endings not seen before."""
    stems = {word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n)}
    return [zlib.crc32(x.encode("utf-8", "replace")) % _SLOTS for x in sorted(stems)]


class _Weights(dict):
    """Weight of each token; infinite for the end of a sentence."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, token: str) -> float:
        value = sum(self.model.weights.get(k, 0.0) for k in _slots(token)) if token[0].isalpha() else np.inf
        self[token] = value
        return value

    def sentences(self, text: str) -> np.ndarray:
        """The score of every sentence of ``text``; one for a text without words."""
        if len(self) > _REMEMBERED:
            self.clear()
        tokens = _TOKEN.findall(text.lower())
        w = np.fromiter(map(self.__getitem__, tokens), float, len(tokens))
        ends = np.isinf(w)
        w[ends] = 0
        return self.model.bias + (np.add.reduceat(w, np.concatenate([[0], np.flatnonzero(ends)])) if len(w) else np.zeros(1))


def _instances(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text in frame.text:
            sentence, words, at = 0, [], []
            for token in _TOKEN.findall(text.lower()):
                if token[0].isalpha():
                    slots = _slots(token)
                    words += slots
                    at += [sentence] * len(slots)
                else:
                    sentence += 1
            rows.append((np.array(words, np.int32), np.array(at, np.int32), sentence + 1))
        yield pd.DataFrame({"toxic": frame.toxic, "words": [r[0] for r in rows], "at": [r[1] for r in rows], "n": [r[2] for r in rows]})


def _word_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents and toxic documents that hold each word slot, per batch."""
    for frame in frames:
        held = [np.unique(w) for w in frame.words]
        toxic = np.repeat(frame.toxic.to_numpy(), list(map(len, held)))
        slots, where, n = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        yield pd.DataFrame({"slot": slots, "n": n, "bad": np.bincount(where, toxic, len(slots)).astype(int)})


def fit(docs: DataFrame, labels: DataFrame, sample: int = 8_000, id_col: str = "doc_id", text_col: str = "text", steps: int = 250) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents.

    ``labels`` has the id and ``toxic`` (0 or 1; null labels are left out). Words that toxic
    documents hold far more or less often than chance get weights; only where those stand in
    the sample reaches the driver. Without labels of both kinds every document scores alike
    and low.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col("toxic").cast("int").alias("toxic"))
    chosen = labels.join(F.broadcast(bounded_ids(labels, id_col, sample)), id_col)
    texts = docs.select(id_col, text_or_empty(text_col).alias("text")).join(F.broadcast(chosen), id_col)
    bags = stored(texts.select("toxic", "text").mapInPandas(_instances, "toxic int, words array<int>, at array<int>, n int"), "labelled")
    total, bad = bags.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < total:
        return ToxicityModel({}, -7.0)
    rate = bad / total
    counts = bags.mapInPandas(_word_counts, "slot int, n long, bad long").groupBy("slot").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    chance = F.sqrt(F.col("n") * (rate * (1 - rate)))
    rows = counts.where((F.col("n") >= 5) & (F.abs(F.col("bad") - F.col("n") * rate) > 4 * chance)).select("slot").collect()
    telling = np.sort(np.array([r.slot for r in rows], np.int64))

    def narrowed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = [np.isin(w, telling) for w in frame.words]
            yield frame.assign(words=[w[k] for w, k in zip(frame.words, keep)], at=[a[k] for a, k in zip(frame["at"], keep)])

    return _fit(bags.mapInPandas(narrowed, bags.schema).toPandas(), telling, steps)


def _fit(bags: pd.DataFrame, telling: np.ndarray, steps: int) -> ToxicityModel:
    """Maximum likelihood of the document labels under noisy-or, by gradient steps."""
    y = bags.toxic.to_numpy(float)
    doc = np.repeat(np.arange(len(bags)), [len(w) for w in bags.words])
    first = np.concatenate([[0], np.cumsum(bags.n.to_numpy())[:-1]])
    sentence = np.concatenate([np.asarray(a, np.int64) for a in bags["at"]]) + first[doc]
    feature = np.searchsorted(telling, np.concatenate([np.asarray(w, np.int64) for w in bags.words]))
    owner = np.repeat(np.arange(len(bags)), bags.n)
    w = np.zeros(len(telling) + 1)
    w[-1] = -5.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        score = w[-1] + np.bincount(sentence, w[feature], len(owner))
        harm = np.bincount(owner, np.logaddexp(0, score), len(y))
        pull = (1 - y) - y / np.maximum(np.expm1(np.minimum(harm, 50)), 1e-6)
        slope = pull[owner] / (1 + np.exp(-np.maximum(score, -500))) / len(y)
        grad = np.append(np.bincount(feature, slope[sentence], len(telling)), slope.sum())
        grad[:-1] += 1e-5 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(dict(zip(telling.tolist(), w[:-1].tolist())), float(w[-1]))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, score (0 to 1), and the worst sentence with its number and score.

    The whole text counts. A null or empty text scores as one harmless sentence. The
    sentence is given only where the document scores 0.5 or more.
    """

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = _Weights(model)
        for frame in frames:
            rows = []
            for text in frame.text:
                s = weights.sentences(text)
                p, k = -np.expm1(-np.logaddexp(0, s).sum()), int(s.argmax())
                rows.append((p, k, 1 / (1 + np.exp(-s[k])), _sentence(text, k) if p >= 0.5 else None))
            out = pd.DataFrame(rows, columns=["score", "worst", "worst_score", "worst_text"], index=frame.index)
            yield pd.concat([frame[["id"]], out], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInPandas(scored, f"id {kind}, score double, worst int, worst_score double, worst_text string")
    return found.withColumnRenamed("id", id_col)


def _sentence(text: str, number: int) -> str:
    ends = [m.end() for m in re.finditer(r"[.!?\n]+", text)]
    cuts = [0, *ends, len(text)]
    return text[cuts[min(number, len(cuts) - 2)] : cuts[min(number + 1, len(cuts) - 1)]].strip()
