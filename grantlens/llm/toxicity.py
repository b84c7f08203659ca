"""Toxic words by a linear-chain conditional random field.

Every word is toxic or not. Its own features (the word and its beginnings, hashed) and the state
of its neighbours decide; forward and backward messages give each word's probability. These
add up to the document's score, and the probable words are reported by their place.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.labelled import fold, labelled_sample
from grantlens.llm.text import (ALNUM, LOWER, Texts, Words, combine, find_words, hash_ranges, owners, prefix_sums,
                                struct_array, sums_by_text)

#: Labelled documents of each label that a model is fitted on, and the bytes one may have.
SAMPLE_ROWS = 1500
SAMPLE_TEXT_BYTES = 20_000
FEATURE_BITS = 22
PREFIXES = (4, 5, 6)
#: Words scored in a row, and neighbours on each side whose messages have faded by then.
ROW_WORDS, HALO_WORDS = 256, 32


def word_features(texts: Texts) -> tuple[Words, np.ndarray]:
    """Lower-cased words of the texts and the feature numbers of each."""
    data = LOWER[texts.data]
    words, sums = find_words(Texts(data, texts.offsets), ALNUM), prefix_sums(data)
    ends = [words.ends] + [np.minimum(words.starts + p, words.ends) for p in PREFIXES]
    kinds = [combine([hash_ranges(sums, words.starts, e), np.full(len(e), i, np.uint64)]) for i, e in enumerate(ends)]
    return words, (np.stack(kinds, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


class Messages(NamedTuple):
    """Log odds of the toxic state given the words before, and after."""

    forward: np.ndarray
    backward: np.ndarray

    @property
    def marginals(self) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.forward + self.backward, -60, 60)))


def pass_messages(odds: np.ndarray, sizes: np.ndarray, turns: np.ndarray) -> Messages:
    """Forward and backward messages along rows of word log odds; row i has ``sizes[i]`` words.

    ``turns[a, b]`` is the score of state b after state a.
    """
    rows, length = odds.shape
    forward, backward = np.empty_like(odds), np.zeros_like(odds)
    forward[:, 0] = odds[:, 0]
    for j in range(1, length):
        m = forward[:, j - 1]
        forward[:, j] = odds[:, j] + np.logaddexp(m + turns[1, 1], turns[0, 1]) - np.logaddexp(m + turns[1, 0], turns[0, 0])
    for j in range(length - 2, -1, -1):
        m = backward[:, j + 1] + odds[:, j + 1]
        back = np.logaddexp(m + turns[1, 1], turns[1, 0]) - np.logaddexp(m + turns[0, 1], turns[0, 0])
        backward[:, j] = np.where(j + 1 < sizes, back, 0)
    return Messages(forward, backward)


def evidence(probabilities: np.ndarray, words: Words) -> np.ndarray:
    """Log of about the number of toxic words in each text; squares keep many faint words from adding up."""
    return np.log(sums_by_text(probabilities ** 2, words.first) + 1e-2)


class ChainModel(NamedTuple):
    weights: np.ndarray
    bias: float
    turns: np.ndarray
    slope: float
    offset: float

    def word_probabilities(self, words: Words, features: np.ndarray) -> np.ndarray:
        """Probability of each word to be toxic."""
        odds = self.weights[features].sum(1) + self.bias
        rows = -(-words.counts // ROW_WORDS)
        text = np.repeat(np.arange(len(rows)), rows)
        at = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
        core = words.first[text] + at * ROW_WORDS
        start = np.maximum(core - HALO_WORDS, words.first[text])
        stop = np.minimum(core + ROW_WORDS + HALO_WORDS, words.first[text + 1])
        out = np.zeros(len(odds))
        if len(core):
            index = start[:, None] + np.arange((stop - start).max())
            inside = index < stop[:, None]
            p = pass_messages(odds[np.where(inside, index, 0)], stop - start, self.turns).marginals
            own = inside & (index >= core[:, None]) & (index < core[:, None] + ROW_WORDS)
            out[index[own]] = p[own]
        return out

    def document_scores(self, probabilities: np.ndarray, words: Words) -> np.ndarray:
        """Score of each text from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence(probabilities, words) + self.offset, -60, 60)))


def label_words(words: Words, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Toxic words of toxic documents: those with a feature that marks such documents.

    The feature must be in several of them, and at least 20 times as common there as elsewhere.
    """
    owner, n = owners(words.first), 1 << FEATURE_BITS
    once = np.unique(owner[:, None].astype(np.int64) * n + features)
    of, feature = once // n, once % n
    inside = np.bincount(feature[toxic[of]], minlength=n)
    outside = np.bincount(feature[~toxic[of]], minlength=n)
    ratio = (inside / max(toxic.sum(), 1)) / ((outside + 1) / max((~toxic).sum(), 1))
    marks = (inside >= max(3, 0.02 * toxic.sum())) & (ratio >= 20)
    return marks[features].any(1) & toxic[owner]


def fit(texts: Texts, toxic: np.ndarray) -> ChainModel:
    """Fit words on all texts; document scores by words fitted on four texts of five, on the fifth."""
    words, features = word_features(texts)
    whole = fit_words(words, features, toxic)
    owner, new = owners(words.first), np.arange(len(toxic)) % 5 == 4
    parts = []
    for part in (~new, new):
        counts = words.counts[part]
        parts.append((words._replace(first=np.concatenate([[0], np.cumsum(counts)])), features[part[owner]], toxic[part]))
    model = fit_words(*parts[0])
    words, features, toxic = parts[1]
    return whole._replace(**calibrate(evidence(model.word_probabilities(words, features), words), toxic))


def fit_words(words: Words, features: np.ndarray, toxic: np.ndarray, steps: int = 40, row: int = 32, seed: int = 7) -> ChainModel:
    """Fit by gradient steps on rows of labelled words: all with a toxic one, and some others."""
    truth = label_words(words, features, toxic)
    starts = np.concatenate([np.arange(a, b, row) for a, b in zip(words.first, words.first[1:])] or [np.zeros(0, int)])
    stops = np.minimum(starts + row, words.first[np.searchsorted(words.first, starts, "right")])
    count = np.concatenate([[0], np.cumsum(truth)])
    positive = count[stops] > count[starts]
    rng = np.random.default_rng(seed)
    others = np.flatnonzero(~positive)
    keep = np.concatenate([np.flatnonzero(positive), rng.permutation(others)[:max(2000, positive.sum())]])
    model = ChainModel(np.zeros(1 << FEATURE_BITS, np.float32), -4.0, np.zeros((2, 2)), 1.0, 0.0)
    if not positive.any():
        return model
    starts, sizes = starts[keep], (stops - starts)[keep]
    index = np.minimum(starts[:, None] + np.arange(row), len(truth) - 1)
    inside = np.arange(row) < sizes[:, None]
    y = truth[index] & inside
    names, used = np.unique(features[index], return_inverse=True)
    used = used.reshape(*index.shape, -1)
    weights, bias, turns = np.zeros(len(names)), -4.0, np.zeros((2, 2))
    squares, other = np.full(len(names), 1e-3), np.full(5, 1.0)
    follows = inside[:, 1:]
    pairs = np.stack([[(follows & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(steps):
        odds = weights[used].sum(2) + bias
        messages = pass_messages(odds, sizes, turns)
        error = np.where(inside, y - messages.marginals, 0)
        gradient = np.bincount(used.ravel(), np.repeat(error.ravel(), used.shape[2]), len(names)) - 0.05 * weights
        left, right = messages.forward[:, :-1], messages.backward[:, 1:] + odds[:, 1:]
        joint = np.stack([turns[a, b] + a * left + b * right for a in (0, 1) for b in (0, 1)])
        joint = np.exp(joint - joint.max(0))
        expected = np.where(follows, joint / joint.sum(0), 0).sum((1, 2)).reshape(2, 2)
        rest = np.append((pairs - expected).ravel() - 0.1 * turns.ravel(), error.sum())
        squares += gradient ** 2
        other += rest ** 2
        weights += 0.5 * gradient / np.sqrt(squares)
        step = 0.2 * rest / np.sqrt(other)
        turns, bias = turns + step[:4].reshape(2, 2), bias + step[4]
    full = model.weights
    full[names] = weights
    return ChainModel(full, bias, turns, 1.0, 0.0)


def calibrate(x: np.ndarray, y: np.ndarray) -> dict[str, float]:
    """Slope and offset of a one-feature logistic regression, by Newton's method with a small ridge."""
    design, beta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta = beta + np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * beta)
    return {"slope": float(beta[0]), "offset": float(beta[1])}


def train(documents: DataFrame, labels: DataFrame, training: Column, rows: int = SAMPLE_ROWS) -> ChainModel:
    """A model of ``labels.toxic``, fitted on up to ``rows`` documents of each label.

    Documents of over SAMPLE_TEXT_BYTES are not trained on, which bounds what is fetched.
    """
    short = documents.filter(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    found = labelled_sample(short, labels, "toxic", training, rows).distinct().collect()
    found.sort(key=lambda row: zlib.crc32(row.text.encode()))
    return fit(Texts.of(pa.array([row.text for row in found], pa.string())), np.array([row.label for row in found], bool))


def toxic_words(model: ChainModel):
    """A function of a text column: ``score`` (0 to 1) and ``spans``, the toxic words.

    A span has the word's place in characters and its probability, which is at least 0.5. Null
    and empty texts have no words and score lowest.
    """
    model = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("score double, spans array<struct<start long, end long, probability double>>")
    def scan(column: pa.Array) -> pa.Array:
        scores, spans, sizes = [np.zeros(0)], [np.zeros((3, 0))], [np.zeros(0, np.int64)]
        for texts in Texts.of(column).blocks():
            words, features = word_features(texts)
            p = model.value.word_probabilities(words, features)
            scores.append(model.value.document_scores(p, words))
            hits = np.flatnonzero(p >= 0.5)
            characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            text = np.searchsorted(words.first, hits, "right") - 1
            begin = characters[texts.offsets[text]]
            spans.append(np.stack([characters[words.starts[hits]] - begin, characters[words.ends[hits]] - begin, p[hits]]))
            sizes.append(np.bincount(text, minlength=len(texts)))
        start, end, probability = np.concatenate(spans, axis=1)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        return struct_array(score=np.concatenate(scores), spans=pa.ListArray.from_arrays(offsets, struct_array(
            start=start.astype(np.int64), end=end.astype(np.int64), probability=probability)))

    return scan


def score_documents(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Toxicity of every document; one row each. Fold 0 of 5 is held out from training."""
    held_out = fold("doc_id", 5) == 0
    model = train(documents, labels, ~held_out, rows)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxic_words(model)("text").alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.spans")
