"""Benchmark passages in training documents, found by winnowed fingerprints.

Of every window of consecutive k-word hashes, winnowing keeps the smallest. Two texts that
share a span at least as long as such a window have the same smallest hash there, so joining
the kept hashes misses no span. Each shared hash is then extended to whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.text import (ALNUM, LOWER, Texts, combine, find_words, grams, hash_words, struct_array,
                                window_minima)
from grantlens.session import stored

WINDOW_WORDS = 13
FINGERPRINT_WORDS = 5
#: Bytes of benchmark text that are fingerprinted and sent to the executors at a time.
BENCHMARK_BLOCK_BYTES = 16 << 20
_SEEN_BITS = 22


class Windows(NamedTuple):
    """Benchmark windows of one length: kept fingerprints, window hashes, and the items of each window."""

    length: int
    fingerprints: np.ndarray
    windows: np.ndarray
    first: np.ndarray
    items: np.ndarray
    seen: np.ndarray

    @property
    def k(self) -> int:
        return min(FINGERPRINT_WORDS, self.length)


def fingerprint(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs that winnowing keeps for spans of ``length`` words."""
    k = min(FINGERPRINT_WORDS, length)
    values = grams(hashes, k)
    kept = np.flatnonzero(window_minima(values, length - k + 1))
    return kept, values[kept]


def benchmark_windows(texts: Texts, window: int = WINDOW_WORDS) -> list[Windows]:
    """Windows of all items, by length: items shorter than ``window`` are one window each."""
    data = LOWER[texts.data]
    words = find_words(Texts(data, texts.offsets), ALNUM)
    hashes, counts, out = hash_words(data, words), words.counts, []
    for length in np.unique(np.minimum(counts[counts > 0], window)):
        length = int(length)
        items = np.flatnonzero(counts >= window if length == window else counts == length)
        starts = np.concatenate([np.arange(words.first[i], words.first[i + 1] - length + 1) for i in items])
        owners = np.repeat(items, counts[items] - length + 1)
        found = np.unique(np.stack([grams(hashes, length)[starts], owners.astype(np.uint64)]), axis=1)
        windows, first = np.unique(found[0], return_index=True)
        prints = np.unique(fingerprint(hashes, length)[1])
        seen = np.zeros(1 << _SEEN_BITS, bool)
        seen[prints >> np.uint64(64 - _SEEN_BITS)] = True
        out.append(Windows(length, prints, windows, np.append(first, found.shape[1]), found[1].astype(np.int64), seen))
    return out


def among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted array ``known``, and where."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


def shared_windows(hashes: np.ndarray, first: np.ndarray, bench: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the documents' words at which a benchmark window stands, and the window of each."""
    at, values = fingerprint(hashes, bench.length)
    maybe = bench.seen[values >> np.uint64(64 - _SEEN_BITS)]
    at, values = at[maybe], values[maybe]
    at = at[among(values, bench.fingerprints)[0]] if len(at) else at
    starts = np.unique((at[:, None] - np.arange(bench.length - bench.k + 1)).ravel())
    text = np.searchsorted(first, starts, "right") - 1
    starts = starts[(starts >= 0) & (starts + bench.length <= first[np.minimum(text + 1, len(first) - 1)])]
    if not len(starts):
        return starts, starts
    found, which = among(combine(hashes[starts + j] for j in range(bench.length)), bench.windows)
    return starts[found], which[found]


def runs_of(marked: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the marked runs, cut where a new text begins."""
    padded = np.concatenate([[False], marked, [False]])
    before, after = padded[:-2].copy(), padded[2:].copy()
    edges = first[(first > 0) & (first < len(marked))]
    before[edges], after[edges - 1] = False, False
    return np.flatnonzero(marked & ~before), np.flatnonzero(marked & ~after) + 1


SPANS = "array<struct<start long, end long>>"


def find_passages(block: tuple[list[str], list[Windows]]):
    """A function of a text column: its number of words, the runs of words that stand in
    benchmark windows, and the items that these windows come from."""
    @F.arrow_udf(f"n_words long, spans {SPANS}, items array<string>")
    def scan(column: pa.Array) -> pa.Array:
        ids, benches = block.value
        counts, spans, items = [], [], []
        for texts in Texts.of(column).blocks():
            data = LOWER[texts.data]
            words = find_words(Texts(data, texts.offsets), ALNUM)
            hashes = hash_words(data, words)
            counts.append(words.counts)
            change = np.zeros(len(hashes) + 1, np.int64)
            own_items: list[set] = [set() for _ in range(len(texts))]
            for bench in benches:
                starts, which = shared_windows(hashes, words.first, bench)
                change[starts] += 1
                np.subtract.at(change, starts + bench.length, 1)
                for text, w in set(zip((np.searchsorted(words.first, starts, "right") - 1).tolist(), which.tolist())):
                    own_items[text].update(bench.items[bench.first[w]:bench.first[w + 1]].tolist())
            starts, ends = runs_of(np.cumsum(change[:-1]) > 0, words.first)
            text = np.searchsorted(words.first, starts, "right") - 1
            own_spans: list[list] = [[] for _ in range(len(texts))]
            for t, a, b in zip(text.tolist(), (starts - words.first[text]).tolist(), (ends - words.first[text]).tolist()):
                own_spans[t].append({"start": a, "end": b})
            spans += own_spans
            items += [[ids[i] for i in sorted(own)] for own in own_items]
        return struct_array(n_words=np.concatenate(counts) if counts else np.zeros(0, np.int64),
                            spans=pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                            items=pa.array(items, pa.list_(pa.string())))

    return scan


def benchmark_blocks(benchmark: DataFrame, size: int = BENCHMARK_BLOCK_BYTES) -> Iterator[tuple]:
    """The benchmark's item ids and windows in blocks of whole items; at least one block."""
    ids, texts, n = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        n += len(row[1])
        if n >= size:
            yield ids, benchmark_windows(Texts.of(pa.array(texts)))
            ids, texts, n = [], [], 0
    if texts or not ids:
        yield ids, benchmark_windows(Texts.of(pa.array(texts, pa.string())))


def covered(spans: Column) -> Column:
    """Number of positions in at least one span."""
    def add(state, span):
        start = F.greatest(state["upto"], span["start"])
        return F.struct((state["n"] + F.greatest(span["end"] - start, F.lit(0))).alias("n"),
                        F.greatest(state["upto"], span["end"]).alias("upto"))
    zero = F.lit(0).cast("long")
    return F.aggregate(F.array_sort(spans), F.struct(zero.alias("n"), zero.alias("upto")), add, lambda s: s["n"])


def mark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``passages`` (n_words, spans, items) to every document.

    The benchmark is a fixed set of questions put to all documents: it is taken in blocks of
    bounded size, each of which goes to every task, and the documents never move. ``documents``
    must have no column ``passages``. A null text has no words; benchmark items without words
    match nothing, and an item without an id marks words but is not listed.
    """
    sc = documents.sparkSession.sparkContext
    for i, block in enumerate(benchmark_blocks(benchmark)):
        found = find_passages(sc.broadcast(block))(text)
        if i == 0:
            documents = documents.withColumn("passages", found)
            continue
        documents = stored(documents, "passages").withColumn("_more", found)
        documents = documents.withColumn("passages", F.struct(
            F.col("passages.n_words").alias("n_words"),
            F.concat("passages.spans", "_more.spans").alias("spans"),
            F.concat("passages.items", "_more.items").alias("items"))).drop("_more")
    return documents


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document stands in benchmark windows; one row each.

    A document is contaminated if that is at least a twentieth of its words.
    """
    marked = mark_passages(documents.select("doc_id", "text"), benchmark)
    items = F.array_sort(F.array_distinct(F.array_compact("passages.items")))
    counted = marked.select("doc_id", F.col("passages.n_words").alias("n_words"),
                            covered(F.col("passages.spans")).alias("n_hit"), items.alias("items"))
    return counted.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                          is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (20 * n_hit >= n_words)
