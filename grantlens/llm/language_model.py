"""Log probabilities of texts under a hashed maximum-entropy language model.

The probability of a token has three factors: its class given the tokens before it, its group
within that class given the same, and its share of the group's training tokens. The first two are
softmax functions of hashed n-gram and skip features; groups hold tokens with like endings.
Corpus-wide token counts give the third, and the plain unigram score beside the model's.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.labelled import fold
from grantlens.llm.text import LOWER, NOT_SPACE, Texts, combine, find_words, hash_words, mix, sums_by_text
from grantlens.session import stored

CLASSES = GROUPS_PER_CLASS = 16
GROUPS = CLASSES * GROUPS_PER_CLASS
#: The group that only the end of a text is in, and its hash.
END_GROUP, END_HASH = GROUPS - 1, np.uint64(0x656E64)
HASHED_ROWS = 2048
#: Groups of the three tokens before (one more for none), the last token, and the last two.
FEATURE_STARTS = (0, GROUPS + 1, 2 * (GROUPS + 1), 3 * (GROUPS + 1), 3 * (GROUPS + 1) + HASHED_ROWS)
FEATURE_ROWS = FEATURE_STARTS[-1] + HASHED_ROWS
BATCH_TOKENS = 4096
#: Bytes of text that are stored together as numbers.
CHUNK_BYTES = 1 << 20
#: Chunks whose distinct tokens make up about one part of the vocabulary.
CHUNKS_PER_PART = 32
#: Feature rows that are averaged together.
BLOCK_ROWS = 256


class Tokens(NamedTuple):
    """A chunk of texts as numbers into its own sorted vocabulary."""

    first: np.ndarray
    tokens: np.ndarray
    hashes: np.ndarray
    groups: np.ndarray

    def features(self) -> np.ndarray:
        """Feature rows of every token, from the tokens before it in its text."""
        n = len(self.tokens)
        place = np.arange(n) - np.repeat(self.first[:-1], np.diff(self.first))
        groups, hashes = self.groups[self.tokens].astype(np.int64), self.hashes[self.tokens]
        out = np.empty((n, len(FEATURE_STARTS)), np.int64)
        past = []
        for back in (1, 2, 3):
            some = np.flatnonzero(place >= back)
            column = np.full(n, GROUPS)
            column[some] = groups[some - back]
            out[:, back - 1] = column
            known = np.zeros(n, np.uint64)
            known[some] = hashes[some - back]
            past.append(known)
        out[:, 3] = past[0] % np.uint64(HASHED_ROWS)
        out[:, 4] = combine(past[:2]) % np.uint64(HASHED_ROWS)
        return out + np.array(FEATURE_STARTS)


def tokenize(texts: Texts) -> Tokens:
    """Words of the texts, each text followed by an end."""
    data = LOWER[texts.data]
    words = find_words(Texts(data, texts.offsets), NOT_SPACE)
    n = len(texts)
    first = words.first + np.arange(n + 1)
    hashes = np.full(first[-1], END_HASH)
    groups = np.full(first[-1], END_GROUP, np.uint8)
    at = np.ones(first[-1], bool)
    at[first[1:] - 1] = False
    hashes[at] = hash_words(data, words)
    ending = data[words.ends - 1].astype(np.uint64) | data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64) << np.uint64(8)
    groups[at] = mix(ending) % np.uint64(END_GROUP)
    vocabulary, one, tokens = np.unique(hashes, return_index=True, return_inverse=True)
    return Tokens(first, tokens, vocabulary, groups[one])


CHUNK = ("chunk long, doc_ids array<long>, held_out array<boolean>, first binary, tokens binary, hashes binary, "
         "groups binary, counts binary")


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (doc_id, held_out, text) to chunks with the training counts of their tokens."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        at = 0
        for texts in Texts.of(batch.column("text")).blocks(CHUNK_BYTES):
            found = tokenize(texts)
            ids, held = (batch.column(name).slice(at, len(texts)) for name in ("doc_id", "held_out"))
            trained = np.repeat(~held.to_numpy(zero_copy_only=False).astype(bool), np.diff(found.first))
            counts = np.bincount(found.tokens[trained], minlength=len(found.hashes))
            small = np.uint16 if len(found.hashes) <= 1 << 16 else np.uint32
            yield pa.RecordBatch.from_pydict({
                "chunk": [chunk], "doc_ids": [ids.to_pylist()], "held_out": [held.to_pylist()],
                "first": [found.first.astype(np.int64).tobytes()], "tokens": [found.tokens.astype(small).tobytes()],
                "hashes": [found.hashes.tobytes()], "groups": [found.groups.tobytes()],
                "counts": [counts.astype(np.uint32).tobytes()]})
            at += len(texts)
            chunk += 1


def read_chunk(row: dict) -> Tokens:
    first = np.frombuffer(row["first"], np.int64)
    size = len(row["tokens"]) // max(int(first[-1]), 1)
    return Tokens(first, np.frombuffer(row["tokens"], np.uint16 if size == 2 else np.uint32).astype(np.int64),
                  np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["groups"], np.uint8))


def share_out(parts: int):
    """Cut each chunk's sorted vocabulary into ``parts`` ranges of hashes."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.frombuffer(row["hashes"], np.uint64)
                cuts = [0, *np.searchsorted(hashes, edges), len(hashes)]
                spans = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_pydict({
                    "part": [i for i, _, _ in spans], "chunk": [row["chunk"]] * len(spans),
                    "hashes": [row["hashes"][8 * a:8 * b] for _, a, b in spans],
                    "groups": [row["groups"][a:b] for _, a, b in spans],
                    "counts": [row["counts"][4 * a:4 * b] for _, a, b in spans]})
    return split


TOTALS = "chunk long, part long, totals binary, group_tokens array<long>, group_types array<long>"


def add_up(entries: pa.Table) -> pa.Table:
    """Corpus-wide counts of one part of the vocabulary, for each chunk; the part's sums stand at chunk -1."""
    rows = entries.to_pydict()
    hashes = np.frombuffer(b"".join(rows["hashes"]), np.uint64)
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint32)
    groups = np.frombuffer(b"".join(rows["groups"]), np.uint8)
    _, one, of = np.unique(hashes, return_index=True, return_inverse=True)
    totals = np.bincount(of, counts, len(one)).astype(np.int64)
    own, ends = totals[of], np.cumsum([len(x) // 4 for x in rows["counts"]])
    sums = [np.bincount(groups[one], weight, GROUPS).astype(np.int64) for weight in (totals, totals > 0)]
    n = len(ends)
    return pa.table({"chunk": [-1, *rows["chunk"]], "part": [rows["part"][0], *rows["part"]],
                     "totals": [None, *(x.tobytes() for x in np.split(own, ends[:-1]))],
                     "group_tokens": [sums[0].tolist(), *[None] * n], "group_types": [sums[1].tolist(), *[None] * n]},
                    pa.schema([("chunk", pa.int64()), ("part", pa.int64()), ("totals", pa.binary()),
                               ("group_tokens", pa.list_(pa.int64())), ("group_types", pa.list_(pa.int64()))]))


class Weights(NamedTuple):
    """Scores that a feature row adds to every class, and to every group of every class."""

    classes: np.ndarray
    groups: np.ndarray

    @classmethod
    def zero(cls) -> Weights:
        return cls(np.zeros((FEATURE_ROWS, CLASSES), np.float32),
                   np.zeros((FEATURE_ROWS * CLASSES, GROUPS_PER_CLASS), np.float32))


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


class Model(NamedTuple):
    """``priors`` are log counts of the classes, and of the groups in each class."""

    weights: Weights
    priors: tuple[np.ndarray, np.ndarray]

    def log_probabilities(self, features: np.ndarray, groups: np.ndarray):
        """Log probabilities of all classes, and of all groups in the right class; its feature rows."""
        classes = groups // GROUPS_PER_CLASS
        inner = features * CLASSES + classes[:, None]
        top, low = self.priors[0] + np.zeros((len(groups), 1), np.float32), self.priors[1][classes]
        for j in range(features.shape[1]):
            top = top + self.weights.classes[features[:, j]]
            low = low + self.weights.groups[inner[:, j]]
        return log_softmax(top), log_softmax(low), inner

    def score(self, features: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Log probability of each token's group."""
        out = np.empty(len(groups))
        for i in range(0, len(groups), BATCH_TOKENS):
            part = slice(i, i + BATCH_TOKENS)
            g = groups[part]
            top, low, _ = self.log_probabilities(features[part], g)
            every = np.arange(len(g))
            out[part] = top[every, g // GROUPS_PER_CLASS] + low[every, g % GROUPS_PER_CLASS]
        return out

    def learn(self, features: np.ndarray, groups: np.ndarray, seen: np.ndarray, rate: float) -> None:
        """Gradient steps over the tokens in turn; ``seen`` counts the tokens of each feature row."""
        for i in range(0, len(groups), BATCH_TOKENS):
            f, g = features[i:i + BATCH_TOKENS], groups[i:i + BATCH_TOKENS]
            top, low, inner = self.log_probabilities(f, g)
            every = np.arange(len(g))
            for table, rows, logs, truth in ((self.weights.classes, f, top, g // GROUPS_PER_CLASS),
                                             (self.weights.groups, inner, low, g % GROUPS_PER_CLASS)):
                error = -np.exp(logs)
                error[every, truth] += 1
                for column in rows.T:
                    order = np.argsort(column, kind="stable")
                    names, start, size = np.unique(column[order], return_index=True, return_counts=True)
                    step = np.add.reduceat(error[order], start, axis=0)
                    table[names] += rate * step / (size + 8.0)[:, None].astype(np.float32)
            seen += np.bincount(f.ravel(), minlength=len(seen))


BLOCKS = "block int, worker int, seen binary, classes binary, groups binary"


def train_chunks(priors, rate: float):
    """Each task learns from its own chunks and returns its weights times the tokens behind them."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = Model(Weights.zero(), priors.value), np.zeros(FEATURE_ROWS, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                found = read_chunk(row)
                trained = np.repeat(~np.array(row["held_out"], bool), np.diff(found.first))
                model.learn(found.features()[trained], found.groups[found.tokens][trained].astype(np.int64), seen, rate)
        worker = TaskContext.get().partitionId()
        for a in range(0, FEATURE_ROWS if seen.any() else 0, BLOCK_ROWS):
            n = seen[a:a + BLOCK_ROWS]
            weigh = lambda table: (table.reshape(FEATURE_ROWS, -1)[a:a + BLOCK_ROWS] * n[:, None]).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([a // BLOCK_ROWS], pa.int32()), "worker": pa.array([worker // 64], pa.int32()),
                "seen": [n.tobytes()], "classes": [weigh(model.weights.classes)], "groups": [weigh(model.weights.groups)]})
    return train


def add_blocks(rows: pa.Table) -> pa.Table:
    """Sum of the weights and token counts of one block of feature rows."""
    total = [sum(np.frombuffer(x.as_py(), kind) for x in rows.column(name))
             for name, kind in (("seen", np.int64), ("classes", np.float32), ("groups", np.float32))]
    return pa.table({"block": rows.column("block").slice(0, 1), "worker": pa.array([0], pa.int32()),
                     **{name: [x.tobytes()] for name, x in zip(("seen", "classes", "groups"), total)}})


def train(chunks: DataFrame, group_tokens: np.ndarray, rate: float = 0.5) -> Model:
    """Average the weights that all tasks learn in one pass over all training tokens.

    The weights have a fixed size. They are summed by blocks of rows, first within 64 tasks each.
    """
    counts = (group_tokens + 1.0).reshape(CLASSES, GROUPS_PER_CLASS)
    priors = np.log(counts.sum(1)).astype(np.float32), np.log(counts).astype(np.float32)
    shared = chunks.sparkSession.sparkContext.broadcast(priors)
    learned = chunks.select("held_out", "first", "tokens", "hashes", "groups").mapInArrow(train_chunks(shared, rate), BLOCKS)
    summed = learned.groupBy("block", "worker").applyInArrow(add_blocks, BLOCKS).groupBy("block").applyInArrow(add_blocks, BLOCKS)
    weights = Weights.zero()
    for row in summed.toLocalIterator():
        rows = slice(row.block * BLOCK_ROWS, (row.block + 1) * BLOCK_ROWS)
        seen = np.maximum(np.frombuffer(row.seen, np.int64), 1)[:, None]
        for table, data in ((weights.classes, row.classes), (weights.groups, row.groups)):
            whole = table.reshape(FEATURE_ROWS, -1)
            whole[rows] = np.frombuffer(data, np.float32).reshape(len(seen), -1) / seen
    return Model(weights, priors)


def score_chunks(model, group_tokens: np.ndarray, group_types: np.ndarray):
    n, v = int(group_tokens.sum()), int(group_types.sum())

    def score(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        out = []
        for row in chunk.to_pylist():
            found = read_chunk(row)
            own = sorted(totals.to_pylist(), key=lambda part: part["part"])
            counts = np.frombuffer(b"".join(part["totals"] for part in own), np.int64)[found.tokens]
            groups = found.groups[found.tokens].astype(np.int64)
            share = np.log((counts + 1) / (group_tokens + group_types + 1)[groups])
            model_score = (model.value.score(found.features(), groups) + share) / np.log(10)
            base = np.log10((counts + 1) / (n + v + 1))
            by_text = lambda values: sums_by_text(values, found.first)
            out.append(pa.table({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
                "n_tokens": np.diff(found.first), "n_known": by_text(counts > 0),
                "train_tokens": np.full(len(found.first) - 1, n), "base_score": by_text(base), "score": by_text(model_score)}))
        return pa.concat_tables(out) if out else pa.table([[]] * 7, SCORED_TYPES)
    return score


SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
SCORED_TYPES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), *((n, pa.int64()) for n in (
    "n_tokens", "n_known", "train_tokens")), ("base_score", pa.float64()), ("score", pa.float64())])


def score_documents(documents: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Log10 probability of every document, by the model and by plain counts; one row each.

    Documents where ``held_out`` is true (fold 2 of 7 unless given) are not learned from. A null
    text is empty and has only its end. The corpus is stored once as numbers; token counts
    are summed over it by ranges of hashes and return to the chunks that asked.
    """
    held_out = F.coalesce(fold("doc_id", 7) == 2 if held_out is None else held_out, F.lit(False))
    chunks = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
                    .mapInArrow(encode, CHUNK), "encoded")
    parts = chunks.count() // CHUNKS_PER_PART + 1
    entries = chunks.select("chunk", "hashes", "groups", "counts").mapInArrow(
        share_out(parts), "part long, chunk long, hashes binary, groups binary, counts binary")
    totals = stored(entries.groupBy("part").applyInArrow(add_up, TOTALS), "token-counts")
    group_tokens, group_types = np.zeros(GROUPS, np.int64), np.zeros(GROUPS, np.int64)
    for row in totals.filter("chunk = -1").select("group_tokens", "group_types").toLocalIterator():
        group_tokens += np.array(row.group_tokens)
        group_types += np.array(row.group_types)
    model = documents.sparkSession.sparkContext.broadcast(train(chunks, group_tokens))
    return (chunks.drop("counts").groupBy("chunk")
            .cogroup(totals.filter("chunk >= 0").select("chunk", "part", "totals").groupBy("chunk"))
            .applyInArrow(score_chunks(model, group_tokens, group_types), SCORED))
