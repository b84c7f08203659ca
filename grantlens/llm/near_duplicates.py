"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct shingles, of four words each unless asked otherwise. Every hash function orders all shingles;
both the first and the last of a document's shingles in that order are kept, so half the
functions give a whole signature. Documents that agree in a band of the signature are compared
on their full sets, and linked documents are joined to groups. A band is first compared with two
of its documents only; links that this leaves out are found by the rarest shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.text import (LOWER, NOT_SPACE, Texts, combine, find_words, grams, hash_ranges, hash_words, mix,
                                owners, prefix_sums, struct_array)
from grantlens.session import stored

SHINGLE_WORDS = 4
#: Two functions give the four values of a band. Documents with a similarity of 0.8 miss all
#: bands with a probability of (1 - 0.8 ** 4) ** 32 = 5e-8.
BANDS = 32
FUNCTIONS = 2 * BANDS
#: Documents are linked if they share at least this many of 100 shingles.
SHARED_PERCENT = 80


def shingle_sets(texts: Texts, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the shingles of ``size`` words, text by text, and the range that each text has.

    A text of fewer words than a shingle has its whole sequence as the only one.
    """
    data = LOWER[texts.data]
    words = find_words(Texts(data, texts.offsets), NOT_SPACE)
    hashes, owner = hash_words(data, words), owners(words.first)
    runs = grams(hashes, size)
    inside = np.flatnonzero(owner[:len(runs)] == owner[size - 1:]) if len(runs) else np.zeros(0, np.int64)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = hash_ranges(prefix_sums(hashes), words.first[short], words.first[short + 1])
    text, values = np.concatenate([owner[inside], short]), np.concatenate([runs[inside], whole])
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Band hashes of non-empty sets, one column for each set."""
    factors = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)
    ends = []
    for factor in factors:
        ordered = values * factor
        ends += [np.minimum.reduceat(ordered, first), np.maximum.reduceat(ordered, first)]
    per_band = len(ends) // BANDS
    return np.stack([combine([np.full(len(first), b, np.uint64), *ends[b * per_band:(b + 1) * per_band]])
                     for b in range(BANDS)])


def signed_text(shingle_words: int):
    """A function of a text column: the size of its set, a key that equal sets share, and its bands.

    Texts without words have neither key nor bands.
    """
    @F.arrow_udf("n_shingles long, set_key binary, bands array<long>")
    def sign(column: pa.Array) -> pa.Array:
        sizes, keys, bands = [np.zeros(0, np.int64)], [], [np.zeros((0, BANDS), np.int64)]
        for texts in Texts.of(column).blocks():
            values, first = shingle_sets(texts, shingle_words)
            count = np.diff(first)
            sizes.append(count)
            full = np.flatnonzero(count)
            own: list[bytes | None] = [None] * len(count)
            if len(full):
                key = np.stack([np.add.reduceat(mix(values ^ np.uint64(seed)), first[full]) for seed in (1, 2)], axis=1)
                for i, k in zip(full.tolist(), np.ascontiguousarray(key)):
                    own[i] = k.tobytes()
                bands.append(signatures(values, first[full]).T.view(np.int64))
            keys += own
        sizes = np.concatenate(sizes)
        offsets = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
        return struct_array(n_shingles=sizes, set_key=pa.array(keys, pa.binary()),
                            bands=pa.ListArray.from_arrays(offsets, np.concatenate(bands).ravel()))

    return sign


def shingles(shingle_words: int):
    """A function of a text column: the distinct shingle hashes of each text."""
    @F.arrow_udf("array<long>")
    def find(column: pa.Array) -> pa.Array:
        found, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for texts in Texts.of(column).blocks():
            values, first = shingle_sets(texts, shingle_words)
            found.append(values.view(np.int64))
            sizes.append(np.diff(first))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(found))

    return find


def similar_texts(shingle_words: int):
    """A function of two text columns: whether their full shingle sets are similar enough."""
    @F.arrow_udf("boolean")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(left), 200):
            sets = [shingle_sets(Texts.of(side.slice(i, 200)), shingle_words) for side in (left, right)]
            keys = [combine([values, owners(first).astype(np.uint64)]) for values, first in sets]
            shared = np.bincount(owners(sets[0][1])[np.isin(keys[0], keys[1])], minlength=len(sets[0][1]) - 1)
            union = np.diff(sets[0][1]) + np.diff(sets[1][1]) - shared
            out.append((100 * shared >= SHARED_PERCENT * union) & (union > 0))
        return pa.array(np.concatenate(out or [np.zeros(0, bool)]))

    return compare


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b) between nodes: the smallest node that each can reach.

    Every round hangs each node's larger and then its smaller neighbours on the smallest one it
    knows, until nothing changes. No node's neighbours are ever gathered in one place.
    """
    edges = links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).filter("low < high").distinct()
    before = None
    while True:
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(edges.select("high", "low"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        hung = (both.filter("other > node").join(least, "node")
                .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct())
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        pairs = F.explode(F.array(F.struct(F.col("least").alias("low"), F.col("high").alias("high")),
                                  F.struct(F.col("least").alias("low"), F.col("low").alias("high"))))
        edges = stored(hung.join(least, "high").select(pairs.alias("edge")).select("edge.*").filter("low < high").distinct(),
                       "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now


def similar_pairs(pairs: DataFrame, documents: DataFrame, shingle_words: int) -> DataFrame:
    """The pairs of documents (a, b) whose full sets are similar enough."""
    texts = documents.select("doc_id", "text")
    return (pairs.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
            .join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
            .filter(similar_texts(shingle_words)("text_a", "text_b")).drop("text_a", "text_b"))


def rarest_shingles(documents: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """The rarest shingles of every node (node, component): as many as a similar set can't all lack.

    All sets are ordered alike, by how many nodes have a shingle. ``size`` is the size of a
    node's set, ``most`` the size of the largest set that can be similar if this shingle is the
    first that both have. Shingles of one node only are left out.
    """
    rows = (documents.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id")
            .select(F.col("doc_id").alias("node"), "component", F.explode(shingles(shingle_words)("text")).alias("shingle")))
    common = rows.groupBy("shingle").agg(F.count("*").alias("having")).filter("having > 1")
    ordered = (rows.join(common, "shingle", "left").groupBy("node", "component")
               .agg(F.array_sort(F.collect_set(F.struct(F.coalesce("having", F.lit(1)).alias("having"), "shingle"))).alias("all"))
               .withColumn("size", F.size("all")))
    first = F.slice("all", F.lit(1), F.expr(f"int({100 - SHARED_PERCENT} * size div 100) + 1"))
    most = F.expr(f"int({100 + SHARED_PERCENT} * (size - place) div {SHARED_PERCENT}) - size").alias("most")
    return (ordered.select("node", "component", "size", F.posexplode(first).alias("place", "one"))
            .filter("one.having > 1").select("node", "component", "size", most, "one.shingle"))


def links_between(documents: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """Components (a, b) that a pair of similar nodes (node, component) links.

    The first shingle that two similar sets have in common leaves enough others behind it in both.
    Nodes meet other components before they meet the nodes in these, so pairs within a
    component are never formed, however many of its nodes share a shingle.
    """
    rare = stored(rarest_shingles(documents, nodes, shingle_words), "rare-shingles")
    side = lambda rows, name: rows.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("component", "node", "size", "most")))
    small, large = side(rare.filter("most >= size"), "a"), side(rare, "b")
    others = large.groupBy("shingle", "component_b").agg(
        F.min("size_b").alias("smallest"), F.max("size_b").alias("largest"), F.max("most_b").alias("reach"))
    met = small.join(others, "shingle").filter(
        "component_a != component_b and size_a <= least(largest, reach) and smallest <= most_a")
    pairs = (met.join(large, ["shingle", "component_b"])
             .filter("struct(size_a, node_a) < struct(size_b, node_b) and size_b <= most_a and size_a <= most_b")
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "component_a", "component_b").distinct())
    return similar_pairs(pairs, documents, shingle_words).select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))


def linked_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id and kept; one row each.

    Equal sets are first made one. In every band, all that agree are compared with the smallest
    and the largest id among them. Where the others still are in several groups, similar ones
    are then found among these. Texts without words stay alone. Rows that repeat a doc_id count
    as one document.
    """
    documents = documents.select("doc_id", "text")
    signed = stored(documents.select("doc_id", signed_text(shingle_words)("text").alias("s")).select("doc_id", "s.*"), "signatures")
    sets = signed.filter("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"))
    banded = sets.select("node", F.explode("bands").alias("band"))
    ends = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    pairs = (banded.join(ends, "band").select("node", F.explode(F.array("low", "high")).alias("end"))
             .filter("node != end").select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct())
    groups = connected(stored(similar_pairs(pairs, documents, shingle_words), "links"))
    between = (banded.join(ends, "band").filter("low < node and node < high").join(groups, "node", "left")
               .select("band", "node", F.coalesce("component", "node").alias("component")))
    several = between.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    apart = stored(between.join(several, "band", "left_semi").select("node", "component").distinct(), "apart")
    merged = connected(stored(links_between(documents, apart, shingle_words), "links")).select(
        F.col("node").alias("component"), F.col("component").alias("whole"))
    nodes = (sets.select("set_key", "node").join(groups, "node", "left")
             .select("set_key", F.coalesce("component", "node").alias("component")).join(merged, "component", "left")
             .select("set_key", F.coalesce("whole", "component").alias("component")))
    return signed.join(nodes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
