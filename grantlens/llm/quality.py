"""Quality scores from a generalised additive model with pairwise interactions.

Shallow trees are boosted on one feature at a time, in turn, and then on pairs of features.
Trees on the same features add up to one lookup table, so a score is a sum of table entries,
one for each feature and pair.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.labelled import fold, labelled_sample
from grantlens.llm.line_rules import text_rules
from grantlens.llm.text import LOWER, NOT_SPACE, Texts, combine, find_words, hash_words, owners, sums_by_text

#: Labelled documents of each label that a model is fitted on, at most.
SAMPLE_ROWS = 8000
KEEP_SCORE = 0.7
_BYTES = np.arange(256)
_UPPER, _DIGIT = (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57)
_MARKS = np.isin(_BYTES, list(b"!\"'(),-./:;?"))


def features(texts: Texts) -> np.ndarray:
    """One row of numbers for each text, from its form only."""
    counts, _ = text_rules(texts)
    words = find_words(texts, NOT_SPACE)
    hashes, owner = hash_words(LOWER[texts.data], words), owners(words.first)
    distinct = np.unique(combine([hashes, owner.astype(np.uint64)]), return_index=True)[1]
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    n, size = np.maximum(counts["n_words"], 1), np.maximum(np.diff(texts.offsets), 1)
    share = lambda marks: sums_by_text(marks[texts.data], texts.offsets) / size
    return np.stack([
        np.log1p(counts["n_words"]), counts["word_chars"] / n, counts["n_symbols"] / size,
        counts["n_dup_lines"] / n, counts["n_repeat_words"] / n,
        np.bincount(owner[distinct], minlength=len(texts)) / n, sums_by_text(again, words.first) / n,
        share(_UPPER), share(_DIGIT), share(_MARKS)], axis=1)


class Tree(NamedTuple):
    gain: float
    values: np.ndarray


def grow(gradient: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 1.0) -> Tree:
    """The best tree over ordered bins: its gain, and its value in every bin."""
    g, h = gradient.sum(), weight.sum()
    leaf = Tree(0.0, np.full(len(gradient), g / (h + ridge)))
    if not depth or len(gradient) < 2:
        return leaf
    left_g, left_h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gains = left_g ** 2 / (left_h + ridge) + (g - left_g) ** 2 / (h - left_h + ridge) - g * g / (h + ridge)
    cut = int(np.argmax(gains)) + 1
    if gains[cut - 1] <= 1e-9:
        return leaf
    parts = [grow(gradient[a:b], weight[a:b], depth - 1, ridge) for a, b in ((0, cut), (cut, None))]
    return Tree(float(gains[cut - 1]) + sum(p.gain for p in parts), np.concatenate([p.values for p in parts]))


def grow_pair(gradient: np.ndarray, weight: np.ndarray) -> Tree:
    """The best tree over a grid that cuts rows once and then each side's columns."""
    best = Tree(-1.0, np.zeros(gradient.shape))
    total = grow(gradient.sum(0), weight.sum(0), 0)
    for cut in range(1, len(gradient)):
        sides = [grow(gradient[a:b].sum(0), weight[a:b].sum(0), 1) for a, b in ((0, cut), (cut, None))]
        # What each side's mean explains, besides its cut.
        gain = sum(s.gain for s in sides) + sum(
            gradient[a:b].sum() ** 2 / (weight[a:b].sum() + 1) for a, b in ((0, cut), (cut, None)))
        if gain > best.gain:
            best = Tree(gain, np.vstack([np.tile(sides[0].values, (cut, 1)),
                                         np.tile(sides[1].values, (len(gradient) - cut, 1))]))
    return best if len(gradient) > 1 else Tree(0.0, np.tile(total.values, (len(gradient), 1)))


class AdditiveModel(NamedTuple):
    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, i], "right")]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.coarse[i], x[:, i], "right"),
                           np.searchsorted(self.coarse[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def cuts(x: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1]))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.2, n_pairs: int = 4) -> AdditiveModel:
    """Boost the features in turn, then the pairs that explain most of what is left."""
    if len(np.unique(y)) < 2:
        p = min(max(float(np.mean(y)) if len(y) else 0.5, 0.01), 0.99)
        return AdditiveModel(float(np.log(p / (1 - p))), [], [], [], [])
    edges, coarse = [[cuts(column, n) for column in x.T] for n in (32, 6)]
    bins, wide = [[np.searchsorted(e, column, "right") for e, column in zip(which, x.T)] for which in (edges, coarse)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    intercept = float(np.log(y.mean() / (1 - y.mean())))
    total = np.full(len(y), intercept)

    def residuals():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, of in enumerate(bins):
            g, h = residuals()
            n = len(tables[i])
            step = rate * grow(np.bincount(of, g, n), np.bincount(of, h, n), 2).values
            tables[i] += step
            total += step[of]

    def grid(i, j):
        g, h = residuals()
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        cell = wide[i] * shape[1] + wide[j]
        return [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)]

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda ij: -grow_pair(*grid(*ij)).gain)[:n_pairs]
    pairs = [(i, j, np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1))) for i, j in ranked]
    for _ in range(rounds // 2):
        for i, j, table in pairs:
            step = rate * grow_pair(*grid(i, j)).values
            table += step
            total += step[wide[i], wide[j]]
    return AdditiveModel(intercept, edges, tables, coarse, pairs)


def feature_column():
    """A function of a text column: its features as an array."""
    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        rows = np.concatenate([features(t) for t in Texts.of(column).blocks()] or [np.zeros((0, 1))])
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    return measure


def train(documents: DataFrame, labels: DataFrame, training: Column, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """A model of ``labels.quality``, fitted on up to ``rows`` documents of each label."""
    sample = labelled_sample(documents, labels, "quality", training, rows)
    found = sample.select(feature_column()("text").alias("x"), "label").collect()
    x = np.array([row.x for row in found]) if found else np.zeros((0, 1))
    return fit(x, np.array([row.label for row in found], float))


def quality_score(model: AdditiveModel):
    """A function of a text column: quality from 0 to 1. A null text scores as an empty one."""
    model = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.value.scores(features(t)) for t in Texts.of(column).blocks()]
                                       or [np.zeros(0)]))

    return score


def score_documents(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Quality of every document; one row each. Fold 2 of 4 is held out from training."""
    held_out = fold("doc_id", 4) == 2
    model = train(documents, labels, ~held_out, rows)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
