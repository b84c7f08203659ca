"""Quality rules for documents, and removal of lines that many documents of a host share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.text import (LOWER, NOT_SPACE, Texts, combine, find_words, grams, hash_ranges, hash_words, owners,
                                prefix_sums, repeated, struct_array, sums_by_text)
from grantlens.session import stored

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WORDS = 8
#: A line is shared if more of a host's documents have it than this, however many the host has.
SHARED_DOCUMENTS = 10


def line_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and the range of lines that each text has."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]), kind="stable")
    first = np.searchsorted(breaks, texts.offsets) + np.arange(len(texts.offsets))
    return starts, ends, first


def text_rules(texts: Texts) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Counts of each text, and its distinct normalised lines (text, hash, words)."""
    words = find_words(texts, NOT_SPACE)
    in_word = NOT_SPACE[texts.data]
    starts, ends, first = line_bounds(texts)
    text = owners(first)
    # Lines with a word, compared as they stand.
    word_range = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    full = np.flatnonzero(word_range[1] > word_range[0])
    same = combine([hash_ranges(prefix_sums(texts.data), starts[full], ends[full]), text[full].astype(np.uint64)])
    once = np.unique(same, return_index=True)[1]
    n = len(texts)
    dup_lines = np.bincount(text[full], minlength=n) - np.bincount(text[full][once], minlength=n)
    # Words in runs that the text has more than once.
    runs = grams(hash_words(texts.data, words), REPEAT_WORDS)
    owner = owners(words.first)
    inside = np.flatnonzero(owner[:len(runs)] == owner[REPEAT_WORDS - 1:]) if len(runs) else np.zeros(0, np.int64)
    again = inside[repeated(combine([runs[inside], owner[inside].astype(np.uint64)]))]
    change = np.zeros(len(owner) + 1, np.int64)
    change[again] += 1
    np.subtract.at(change, again + REPEAT_WORDS, 1)
    counts = {
        "n_words": words.counts,
        "word_chars": sums_by_text(in_word & ((texts.data & 0xC0) != 0x80), texts.offsets),
        "n_symbols": sums_by_text(SYMBOLS[texts.data], texts.offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": sums_by_text(np.cumsum(change[:-1]) > 0, words.first),
    }
    # The same lines by their lower-cased words only, whatever stands between these.
    hashes = hash_words(LOWER[texts.data], words)
    line = hash_ranges(prefix_sums(hashes), word_range[0][full], word_range[1][full])
    size = (word_range[1] - word_range[0])[full]
    _, one, of = np.unique(combine([line, text[full].astype(np.uint64)]), return_index=True, return_inverse=True)
    lines = {"text": text[full][one], "hash": line[one].view(np.int64),
             "words": np.bincount(of, size, len(one)).astype(np.int64)}
    order = np.argsort(lines["text"], kind="stable")
    return counts, {name: values[order] for name, values in lines.items()}


LINES = "array<struct<hash long, words long>>"


def measured_text():
    """A function of a text column: the counts of a text and its distinct normalised lines.

    A null text has no words and no lines.
    """
    @F.arrow_udf(f"n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, lines {LINES}")
    def measure(column: pa.Array) -> pa.Array:
        counts, lines, sizes = [], [], []
        column = Texts.of(column)
        for texts in column.blocks() if len(column) else [column]:
            own, found = text_rules(texts)
            counts.append(own)
            lines.append(found)
            sizes.append(np.bincount(found["text"], minlength=len(texts)))
        join = lambda parts, name: np.concatenate([part[name] for part in parts])
        values = struct_array(hash=join(lines, "hash"), words=join(lines, "words"))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        return struct_array(**{name: join(counts, name) for name in counts[0]},
                            lines=pa.ListArray.from_arrays(offsets, values))

    return measure


def fails_basics(n_words: Column, n_repeat_words: Column) -> Column:
    """Under 20 words, or over 30 % of them in repeated runs."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def judge_documents(documents: DataFrame, host: str = "source", shared_documents: int = SHARED_DOCUMENTS) -> DataFrame:
    """Counts and verdict of every document; one row each.

    A normalised line is removed from a host's documents if more than ``shared_documents``
    of them have it. A document is kept if it passes the basic rules and at least half its
    words stay. Documents without a host form one host.
    Rows that repeat a document's id, host and text count as one document and get equal results.
    """
    measured = stored(documents.select(
        "doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.xxhash64("doc_id", "text").alias("row"), measured_text()("text").alias("m")).select("doc_id", "host", "row", "m.*"),
        "measured")
    rows = measured.select("host", "row", F.explode("lines").alias("line")).select("host", "row", "line.*")
    shared = (rows.select("host", "hash", "row").distinct().groupBy("host", "hash").agg(F.count("*").alias("having"))
              .filter(F.col("having") > shared_documents).select("host", "hash"))
    removed = (rows.distinct().join(shared, ["host", "hash"])
               .groupBy("host", "row").agg(F.sum("words").alias("removed")))
    n_removed = F.coalesce("removed", F.lit(0))
    failed = fails_basics(F.col("n_words"), F.col("n_repeat_words"))
    return (measured.drop("lines").join(removed, ["host", "row"], "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"),
                    (~failed & (2 * n_removed <= F.col("n_words"))).alias("kept"),
                    n_removed.alias("n_removed_words")))
