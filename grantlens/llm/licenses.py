"""Fuzzy search for short license notices.

A notice that may differ from its wording in k characters is cut into k + 1 pieces. At least
one piece of any such occurrence is unharmed (the pigeonhole principle), so an exact search
for the pieces finds every candidate. Bounded-error matching of the whole notice then runs
only on the surroundings of these pieces.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.text import ALNUM, LOWER, struct_array


class Notice(NamedTuple):
    """A notice in lower-case words with single spaces, and the character edits it may have."""

    label: str
    words: str
    edits: int


#: Phrases whose exact occurrences are counted on their own.
PHRASES = (Notice("mit", "mit license", 1), Notice("apache", "apache license", 2),
           Notice("gpl", "general public license", 3))
NOTICES = PHRASES + (
    Notice("apache", "licensed under the apache license version 2", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("bsd", "bsd license", 1),
    Notice("mit", "permission is hereby granted free of charge to any person", 5),
    Notice("mpl", "mozilla public license", 3),
    Notice("cc", "creative commons attribution", 3),
    Notice("cc", "licensed under cc by", 1),
    Notice("proprietary", "all rights reserved", 2),
)


class Hit(NamedTuple):
    notice: int
    start: int
    end: int
    edits: int


class NoticeSearch:
    """Finds notices in normalised text: lower-case words with single spaces."""

    def __init__(self, notices=NOTICES):
        self.notices = tuple(notices)

    @cached_property
    def _seeds(self) -> dict[str, list[tuple[int, int]]]:
        """Pieces of the notices, each with the notices and offsets it stands at."""
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, notice in enumerate(self.notices):
            parts, n = notice.edits + 1, len(notice.words)
            cuts = [round(j * n / parts) for j in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice.words[a:b], []).append((i, a))
        return seeds

    @cached_property
    def _patterns(self) -> list[regex.Pattern]:
        return [regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(n.words)}){{e<={n.edits}}}(?![^ ])")
                for n in self.notices]

    def search(self, text: str) -> list[Hit]:
        """Occurrences of every notice by start: all exact ones, and others that overlap none."""
        exact: dict[int, set[int]] = {}
        near: dict[int, set[tuple[int, int]]] = {}
        for seed, places in self._seeds.items():
            at = text.find(seed)
            while at >= 0:
                for i, offset in places:
                    words, edits = self.notices[i].words, self.notices[i].edits
                    start, end = at - offset, at - offset + len(words)
                    if (start >= 0 and text.startswith(words, start) and (start == 0 or text[start - 1] == " ")
                            and (end == len(text) or text[end] == " ")):
                        exact.setdefault(i, set()).add(start)
                    else:
                        near.setdefault(i, set()).add((max(0, start - edits - 1), end + edits + 1))
                at = text.find(seed, at + 1)
        hits = [Hit(i, start, start + len(self.notices[i].words), 0) for i, found in exact.items() for start in found]
        for i, windows in near.items():
            known, size, last = sorted(exact.get(i, ())), len(self.notices[i].words), 0
            for a, b in sorted(windows):
                b = text.find(" ", b)
                found = self._patterns[i].search(text, a, b if b >= 0 else len(text))
                if not found or found.start() < last:
                    continue
                before = bisect_left(known, found.end()) - 1
                if before < 0 or known[before] + size <= found.start():
                    last = found.end()
                    hits.append(Hit(i, *found.span(), sum(found.fuzzy_counts)))
        return sorted(hits, key=lambda h: (h.start, h.notice))


#: Lower-cases A-Z and blanks every byte that no word has.
_WORD_BYTES = np.where(ALNUM[LOWER], LOWER, 0x20).astype(np.uint8).tobytes()

HIT_TYPE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("edits", pa.int64()), ("text", pa.string())])


def describe(text: bytes, notices: NoticeSearch, n_phrases: int) -> tuple:
    """Word count, exact places of the first ``n_phrases`` notices, labels, score and hits of a text."""
    words = text.translate(_WORD_BYTES).split()
    plain = b" ".join(words).decode()
    hits, base, base_labels, labels, score, at, word = [], [], set(), set(), 0.0, 0, 0
    for hit in notices.search(plain):
        word += plain.count(" ", at, hit.start)
        at, notice = hit.start, notices.notices[hit.notice]
        labels.add(notice.label)
        score = max(score, 1 - hit.edits / len(notice.words))
        if hit.notice < n_phrases and not hit.edits:
            base.append(word)
            base_labels.add(notice.label)
        hits.append({"label": notice.label, "first_word": word, "edits": hit.edits,
                     "text": plain[hit.start:hit.end]})
    return (len(words), len(base), base[0] if base else None, base[-1] if base else None,
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), score, hits)


def license_notices(phrases=PHRASES, others=NOTICES[len(PHRASES):]):
    """A function of a text column that gives its license notices as a struct.

    ``phrases`` are also counted alone, by their exact places (``n_base``, ``first_word``,
    ``last_word``, ``base_labels``). ``labels`` has those of all notices, near ones included,
    ``score`` how close the best comes to its wording, and ``hits`` each occurrence. Null and
    empty texts have no words and score 0.
    """
    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                 "score double, hits array<struct<label string, first_word long, edits long, text string>>")
    def scan(column: pa.Array) -> pa.Array:
        search = NoticeSearch((*phrases, *others))
        rows = [describe(text or b"", search, len(phrases)) for text in column.cast(pa.binary()).to_pylist()]
        names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "hits")
        types = (pa.int64(),) * 4 + (pa.string(),) * 2 + (pa.float64(), pa.list_(HIT_TYPE))
        columns = zip(*rows) if rows else [()] * len(names)
        return struct_array(**{n: pa.array(c, t) for n, c, t in zip(names, columns, types)})

    return scan


def scan_documents(documents: DataFrame) -> DataFrame:
    """License notices of every document; one row for each, with its ``doc_id``."""
    return documents.select("doc_id", license_notices()("text").alias("found")).select("doc_id", "found.*")
