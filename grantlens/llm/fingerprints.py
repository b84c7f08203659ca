"""Fingerprints of texts: all shingle hashes below a fixed threshold, with built-in functions only.

A shingle is a run of five words. Hashes are spread evenly, so those below the threshold are a fair
sample of a text's shingles whose size grows with the text. Two fingerprints therefore say how much of
a short text a very long one contains, and fingerprints of parts merge into that of the whole. The
``LEAST`` smallest hashes are kept even beyond the threshold: texts with fewer shingles than that are
compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One hash in so many lies below the threshold.
ONE_IN = 16
#: Hashes that a fingerprint has at least, if the text has as many shingles.
LEAST = 32

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
THRESHOLD = LOWEST + (1 << 64) // ONE_IN


def add_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the ascending hashes of the fingerprint of the whole text column ``text``.

    Words are split by white space and lower-cased. A text of one to four words is a single
    shingle; a null, empty or blank text has an empty fingerprint. Equal texts have equal ones.
    The columns ``_codes``, ``_shingles`` and ``_low`` are used on the way.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    n = F.size("_codes")
    runs = F.transform(F.sequence(F.lit(0), n - SHINGLE_WORDS),
                       lambda i: F.xxhash64(*(F.get("_codes", i + j) for j in range(SHINGLE_WORDS))))
    return (rows.withColumn("_codes", F.transform(words, lambda word: F.xxhash64(word)))
            .withColumn("_shingles", F.when(n >= SHINGLE_WORDS, runs).when(n > 0, F.array(F.xxhash64("_codes")))
                        .otherwise(F.array().cast("array<bigint>")))
            .withColumn("_low", F.filter("_shingles", lambda h: h < THRESHOLD))
            .withColumn(name, F.when(F.size(F.array_distinct("_low")) >= LEAST, F.sort_array(F.array_distinct("_low")))
                        .otherwise(F.slice(F.sort_array(F.array_distinct("_shingles")), 1, LEAST)))
            .drop("_codes", "_shingles", "_low"))


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of two texts' shingles together, from those of the texts."""
    both = F.sort_array(F.array_union(a, b))
    return F.slice(both, 1, F.greatest(F.lit(LEAST), F.size(F.filter(both, lambda h: h < THRESHOLD))))


def _known_up_to(hashes: Column) -> Column:
    """Largest hash up to which a fingerprint has all of its text's hashes."""
    return F.when(F.size(hashes) < LEAST, F.lit(HIGHEST)).otherwise(
        F.greatest(F.lit(THRESHOLD - 1), F.element_at(hashes, -1)))


def overlap(a: Column, b: Column) -> Column:
    """struct(likeness, contained): shared shingles as a share of all of both texts, and of those of the first.

    Only hashes that both fingerprints must have are counted. Two empty texts are alike, and an
    empty text is contained in any other.
    """
    limit = F.least(_known_up_to(a), _known_up_to(b))
    count = lambda hashes: F.size(F.filter(hashes, lambda h: h <= limit))
    counts = F.struct(count(F.array_intersect(a, b)).alias("both"), count(a).alias("a"), count(b).alias("b"))
    # One pass over a single-element array names the counts without working them out again.
    return F.transform(F.array(counts), lambda n: F.struct(
        F.when(n["a"] + n["b"] == 0, 1.0).otherwise(n["both"] / (n["a"] + n["b"] - n["both"])).alias("likeness"),
        F.when(n["a"] == 0, 1.0).otherwise(n["both"] / n["a"]).alias("contained")))[0]


def as_text(hashes: Column) -> Column:
    """A fingerprint as comma-separated hexadecimal hashes."""
    return F.array_join(F.transform(hashes, lambda h: F.hex(h)), ",")
