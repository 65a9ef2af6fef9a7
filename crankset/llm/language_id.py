"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed letter pairs and triples; a
linear softmax on that mean gives the language.  Embeddings and softmax are
trained together by stochastic gradient descent on a bounded sample.  A part of
the sample is held back to set the temperature that makes scores probabilities,
and the score below which a prediction is rejected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crankset.llm.common import in_slices

UNDETERMINED = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
STEPS = 12_000
PER_LANGUAGE = 500
REJECTED_SHARE = 0.001
_U = np.uint32


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subwords(text: str | None) -> np.ndarray:
    """Buckets of the letter pairs and triples of all words, with word ends."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), _U)
    letter = _letters()[points]
    points = np.where(letter, points, _U(0))
    pairs = points[:-1] * _U(0x9E3779B1) + points[1:] * _U(0x85EBCA77)
    triples = pairs[:-1] * _U(0xC2B2AE3D) + points[2:] * _U(0x27D4EB2F)
    hashed = np.concatenate([pairs[letter[:-1] | letter[1:]], triples[letter[1:-1]]])
    hashed = (hashed ^ (hashed >> _U(15))) * _U(0x2C1B3C6D)
    return (hashed >> _U(17)).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds, for each bucket, what it adds to each language's score."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    floor: float = 0.0

    def scores(self, buckets: np.ndarray) -> np.ndarray:
        logits = (self.weights[buckets].mean(axis=0, dtype=np.float64) + self.bias) / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the score is high enough."""
        buckets = subwords(text)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, False
        scores = self.scores(buckets)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best]), bool(scores[best] >= self.floor)


def train(texts: list[str], languages: list[str], steps: int = STEPS, seed: int = 7) -> LanguageModel:
    """Fit a model to labelled texts; a tenth of them only calibrates it."""
    names = tuple(sorted(set(languages)))
    known = [(b, names.index(lang)) for text, lang in zip(texts, languages) if len(b := subwords(text))]
    if not known:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    known = [known[i] for i in rng.permutation(len(known))]
    held, fitted = known[:len(known) // 10], known[len(known) // 10:]
    counted = [(*np.unique(b, return_counts=True), len(b), y) for b, y in fitted]
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax, bias = np.zeros((DIMENSIONS, len(names))), np.zeros(len(names))
    for step in range(steps):
        buckets, counts, total, y = counted[rng.integers(len(counted))]
        rate = 0.5 * (1 - step / steps)
        share = (counts / total)[:, None]
        mean = (share * embeddings[buckets]).sum(axis=0)
        logits = mean @ softmax + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[y] -= 1
        back = softmax @ error
        softmax -= rate * np.outer(mean, error)
        bias -= 0.1 * rate * error
        embeddings[buckets] -= 10 * rate * share * back
    model = LanguageModel(names, (embeddings @ softmax).astype(np.float32), bias)
    return calibrated(model, held)


def calibrated(model: LanguageModel, held: list[tuple[np.ndarray, int]]) -> LanguageModel:
    """The temperature under which held-back labels are likeliest, and the floor
    that at most ``REJECTED_SHARE`` of right predictions miss, 0.5 at most."""
    if not held:
        return model

    def at(temperature: float) -> LanguageModel:
        return LanguageModel(model.languages, model.weights, model.bias, temperature)

    def surprise(temperature: float) -> float:
        return -sum(np.log(at(temperature).scores(b)[y] + 1e-12) for b, y in held)

    best = at(min((0.25, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 4.0), key=surprise))
    right = sorted(s.max() for s, y in ((best.scores(b), y) for b, y in held) if s.argmax() == y)
    floor = min(0.5, right[int(REJECTED_SHARE * len(right))]) if right else 0.0
    return LanguageModel(best.languages, best.weights, best.bias, best.temperature, floor)


def fit_language_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` rows of each language, chosen by a hash of
    their id; rows without text or language are left out.

    Only this sample reaches the Spark driver, so its size depends on the number
    of languages and not on the table.  No labelled rows give a model that knows
    no language.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(lang_column).alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    place = F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1 << 30)) / float(1 << 30)
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    sample = rows.where(place < shares[F.col("lang")]).toPandas().sort_values(["id", "text"])
    return train(list(sample["text"]), list(sample["lang"]))


def identify_language(model: LanguageModel, text: Column) -> Column:
    """The language of a whole text: a struct of ``lang_pred``, ``score`` from 0
    to 1, and ``accepted``, false where the score is under the model's floor.

    A text that is null or has no letter is ``und`` with score 0, not accepted.
    """
    known = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                          T.StructField("accepted", T.BooleanType())])

    @F.pandas_udf(known)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_slices(batches):
            yield pd.DataFrame([model.predict(t) for t in texts], columns=known.names)

    return predict(text)
