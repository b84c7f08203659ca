"""Byte-level BPE encoding by dynamic programming over prefixes.

Every prefix of a byte string has exactly one valid encoding, and it ends in one token. With
that token stored for each prefix, an encoding is read off from the end, appended bytes only
add prefixes, and an edit recomputes prefixes just until they agree with the old ones again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.text import Texts, mix, struct_array

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes beyond which a match is encoded alone, not together with others.
LONG_MATCH = 48
#: Bytes of text of which the distinct matches are encoded together.
BLOCK_BYTES = 1 << 20
#: Pairs of tokens that a worker keeps as fitting or not.
KNOWN_PAIRS = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a local rank file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class Vocabulary:
    """BPE tokens by rank; a lower rank merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.known: dict[tuple[int, int], bool] = {}
        self.made_of: dict[int, tuple[int, int] | None] = {}

    def merge(self, data: bytes, fewest: int = 1) -> list[bytes]:
        """The definition of the encoding: merge the lowest-ranked neighbours, the first on ties.

        Merging ends early once only ``fewest`` parts are left.
        """
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > fewest:
            rank, i = min((self.ranks.get(parts[j] + parts[j + 1], len(self.ranks)), j) for j in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for a single byte."""
        if token not in self.made_of:
            parts = self.merge(self.tokens[token], 2)
            self.made_of[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.made_of[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding (-1: nothing comes before)."""
        if len(self.known) > KNOWN_PAIRS:
            self.known.clear()
        fits = self.known[left, right] = left < 0 or self.stay_apart(left, right)
        return fits

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the bytes on both sides of the border between two tokens.

        The merges that made the tokens are undone, the latest first. At every step the two parts
        at the border would have merged if their joint token ranks before the merge last undone.
        """
        undone = len(self.ranks)
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < undone:
                return False
            of_left, of_right = self.halves(left), self.halves(right)
            if of_left and (left > right or not of_right):
                undone, left = left, of_left[1]
            elif of_right:
                # On a tie of ranks the merge further left comes first.
                undone, right = right + 1, of_right[0]
            else:
                return True


def last_token(vocabulary: Vocabulary, data: bytes, last: list[int | None], end: int) -> int:
    """Last token of the encoding of ``data[:end]``, stored in ``last`` with those it depends on."""
    rank, known = vocabulary.ranks.get, vocabulary.known.get
    for start in range(end - vocabulary.longest if end > vocabulary.longest else 0, end):
        token = rank(data[start:end])
        if token is not None:
            before = last[start]
            if before is None:
                before = last_token(vocabulary, data, last, start)
            fits = known((before, token))
            if fits or fits is None and vocabulary.fits(before, token):
                last[end] = token
                return token
    raise ValueError(f"no token for byte {data[end - 1]}")


def read_back(vocabulary: Vocabulary, data: bytes, last: list[int | None]) -> list[int]:
    """The encoding of ``data``, from the last token of each prefix that it passes."""
    out, end = [], len(data)
    while end:
        token = last[end]
        if token is None:
            token = last_token(vocabulary, data, last, end)
        out.append(token)
        end -= vocabulary.sizes[token]
    return out[::-1]


class PrefixEncoding:
    """The encoding of a byte string that can grow and change."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last = [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        first = len(self.last)
        self.data += data
        self.last += [None] * len(data)
        for end in range(first, len(self.last)):
            last_token(self.vocabulary, self.data, self.last, end)

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of bytes start to stop; returns the number of prefixes recomputed."""
        old, shift = self.last, len(data) - (stop - start)
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = old[:start + 1]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(None)
            last_token(self.vocabulary, self.data, self.last, end)
            same = same + 1 if end >= start + len(data) and self.last[end] == old[end - shift] else 0
            if same >= self.vocabulary.longest:
                self.last += old[end - shift + 1:]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        return read_back(self.vocabulary, self.data, self.last)


class HashIndex:
    """Numbers found by 64-bit hashes, many at a time."""

    BITS = 20

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order].astype(np.int32)
        slots = (self.hashes >> np.uint64(64 - self.BITS)).astype(np.int64)
        self.counts = np.bincount(slots, minlength=1 << self.BITS).astype(np.uint8)
        self.firsts = (np.cumsum(self.counts, dtype=np.int64) - self.counts).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The value of each hash; -1 for unknown ones."""
        out = np.full(len(hashes), -1, np.int32)
        slots = (hashes >> np.uint64(64 - self.BITS)).astype(np.int32)
        counts = self.counts[slots]
        left, step = np.flatnonzero(counts), 0
        while len(left):
            at = self.firsts[slots[left]] + step
            same = self.hashes[at] == hashes[left]
            out[left[same]] = self.values[at[same]]
            step += 1
            left = left[~same & (counts[left] > step)]
        return out


_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))


def _byte_table(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte i of every string in row i; zero past its end."""
    places = np.arange(int(sizes.max(initial=0)))[:, None]
    return np.where(places < sizes, data[np.minimum(starts + places, max(len(data) - 1, 0))] if len(data) else 0, 0)


class PrefixTables:
    """Last tokens of all prefixes of many short strings at once.

    Strings step forward together, one byte at a time. At each step every token that ends there is
    looked up, and the longest that can follow the prefix before it is the new prefix's last token.
    """

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        self.top = max(ranks.values()) + 1
        tokens = list(ranks)
        ids, sizes = np.fromiter(ranks.values(), np.int64), np.fromiter(map(len, tokens), np.int64)
        self.sizes = np.zeros(self.top, np.int32)
        self.sizes[ids] = sizes
        self.halves = np.full((2, self.top), -1, np.int32)
        joined = []
        for token, rank in ranks.items():
            self.halves[:, rank] = vocabulary.halves(rank) or (-1, -1)
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    joined.append((left, right, rank))
        left, right, whole = np.array(joined, np.int64).reshape(-1, 3).T
        self.joined = HashIndex(_pair_hash(left, right), whole)
        data = np.frombuffer(b"".join(tokens), np.uint8)
        hashes = np.zeros(len(tokens), np.uint64)
        for i, row in enumerate(_byte_table(data, np.cumsum(sizes) - sizes, sizes)):
            hashes = np.where(i < sizes, hashes * _FACTOR + _CODES[row], hashes)
        self.tokens = HashIndex(hashes, ids)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """As ``Vocabulary.stay_apart``, for many pairs; anything may follow -1, the start."""
        apart = np.ones(len(left), bool)
        rows = np.flatnonzero(left >= 0)
        left, right, undone = left[rows], right[rows], np.full(len(rows), self.top, np.int32)
        while len(rows):
            joined = self.joined.find(_pair_hash(left, right))
            merged = (joined >= 0) & (joined < undone)
            apart[rows[merged]] = False
            of_left, of_right = self.halves[1, left], self.halves[0, right]
            undo_left = (of_left >= 0) & ((left > right) | (of_right < 0))
            undone = np.where(undo_left, left, right + 1)
            more = ~merged & (undo_left | (of_right >= 0))
            left, right = np.where(undo_left, of_left, left)[more], np.where(undo_left, right, of_right)[more]
            rows, undone = rows[more], undone[more]
        return apart

    def encode(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of strings that lie in ``data``, one after another, and the number that each has."""
        order = np.argsort(-sizes, kind="stable")
        table = _byte_table(data, starts[order], sizes[order])
        reach = len(order) - np.searchsorted(sizes[order][::-1], np.arange(1, len(table) + 1))
        last = np.full((len(table) + 1, len(order)), -1, np.int32)
        hashes = np.zeros((len(table), len(order)), np.uint64)
        for end, (row, n) in enumerate(zip(table, reach), 1):
            part = hashes[:end, :n]  # of the bytes from each start to this end
            part *= _FACTOR
            part += _CODES[row[:n]]
            found = self.tokens.find(part.ravel())
            at = np.flatnonzero(found >= 0)
            start, string = np.divmod(at, n)
            fits = self.stay_apart(last[start, string], found[at])
            # The longest token starts first and is written last.
            last[end, string[fits][::-1]] = found[at[fits]][::-1]
        counts, ends, left, steps = np.zeros(len(order), np.int64), sizes[order].copy(), np.flatnonzero(sizes[order]), []
        while len(left):
            token = last[ends[left], left]
            if (token < 0).any():
                raise ValueError("a byte has no token")
            steps.append((left, token))
            counts[left] += 1
            ends[left] -= self.sizes[token]
            left = left[ends[left] > 0]
        out = np.zeros(int(counts.sum()), np.int32)
        in_order = np.zeros(len(order), np.int64)
        in_order[order] = counts
        behind = np.cumsum(in_order)[order] - 1
        for i, (rows, token) in enumerate(steps):
            out[behind[rows] - i] = token
        return out, in_order


def spread(values: np.ndarray, counts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The runs of ``values`` named by ``entries``, one after another; run i has ``counts[i]`` values."""
    sizes = counts[entries]
    ends = np.cumsum(sizes)
    shift = (np.cumsum(counts) - counts)[entries] - (ends - sizes)
    place = np.repeat(shift, sizes)
    place += np.arange(len(place))
    return values[place]


#: White space before a space that no word follows: only there can a match of PATTERN hold a
#: space together with what stands before it.
_JOINED_SPACE = re.compile(r"\s (?!\S)")


class Encoder:
    """Token ids of whole columns of texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self.tables = PrefixTables(self.vocabulary)
        self.vocabulary.made_of.clear()  # every worker holds a copy, and few tokens are asked for again
        self.pattern = pattern
        self.bytes = pa.array([self.vocabulary.tokens.get(i, b"") for i in range(self.tables.top)], pa.large_binary())

    def encode_matches(self, matches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of strings that the pattern doesn't split, and the number that each has."""
        texts = Texts.of(matches)
        starts, sizes = texts.offsets[:-1], np.diff(texts.offsets)
        long = np.flatnonzero(sizes > LONG_MATCH)
        ids, counts = self.tables.encode(texts.data, starts, np.where(sizes > LONG_MATCH, 0, sizes))
        if len(long):
            alone = [PrefixEncoding(self.vocabulary, matches[i].as_py().encode()).tokens() for i in long.tolist()]
            ids = np.insert(ids, np.repeat(np.cumsum(counts)[long], list(map(len, alone))), list(chain.from_iterable(alone)))
            counts[long] = list(map(len, alone))
        return ids, counts

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts without nulls, one after another, and the number that each text has.

        Texts are cut at spaces, where the pattern begins a match anyway, so that it splits every
        distinct piece of the column once. Texts with joined spaces are split whole.
        """
        cuts_at_spaces, split = self.pattern == PATTERN, regex.compile(self.pattern).findall
        whole = [not cuts_at_spaces or _JOINED_SPACE.search(text) is not None for text in column.to_pylist()]
        cut = pc.split_pattern(pc.if_else(pa.array(whole, pa.bool_()), "", column), " ")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])
        pieces = cut.flatten().dictionary_encode()
        matches = [split(" " + piece) for piece in pieces.dictionary.to_pylist()]
        # The first piece of a text has no space before it, so each text has its own entry for it.
        entry = pieces.indices.to_numpy().astype(np.int64)
        firsts = pieces.dictionary.take(pieces.indices.take(pa.array(bounds[:-1]))).to_pylist()
        entry[bounds[:-1]] = len(matches) + np.arange(len(column))
        matches += [split(column[i].as_py() if whole[i] else first) for i, first in enumerate(firsts)]
        of_piece = np.fromiter(map(len, matches), np.int64, len(matches))
        distinct = pa.array(chain.from_iterable(matches), pa.large_string()).dictionary_encode()
        ids, counts = self.encode_matches(distinct.dictionary)
        match = spread(distinct.indices.to_numpy(), of_piece, entry)
        tokens = np.concatenate([[0], np.cumsum(counts[match])])
        return spread(ids, counts, match), np.diff(tokens[np.concatenate([[0], np.cumsum(of_piece[entry])])[bounds]])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Bytes of texts whose token ids lie one after another, up to ``ends`` each."""
        joined = Texts.of(self.bytes.take(pa.array(ids)))
        offsets = joined.offsets[np.concatenate([[0], ends])]
        return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                              pa.py_buffer(joined.data)])


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of a column of texts that hold about ``size`` bytes each (a longer text stands alone)."""
    ends = np.cumsum(pc.binary_length(column).to_numpy())
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield column.slice(first, last - first)
        first = last


def encoded_block(encoder: Encoder, block: pa.Array) -> pa.Array:
    """Token ids of a block of texts and the bytes that they stand for."""
    ids, counts = encoder.encode_column(block)
    ends = np.cumsum(counts)
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    return struct_array(ids=pa.ListArray.from_arrays(offsets, ids), decoded=encoder.decode(ids, ends))


def tokenised(ranks: dict[bytes, int], pattern: str = PATTERN):
    """A function of a text column: struct(ids, decoded), its token ids and the bytes that these stand for.

    Null counts as empty and has no ids. One call gives both, so no text is encoded twice.
    """
    shared = SparkSession.active().sparkContext.broadcast(Encoder(ranks, pattern))

    @F.arrow_udf("ids array<int>, decoded binary")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value
        for column in columns:
            # Each block is handed on by itself, so a worker never holds the results of a whole column.
            for block in blocks(column.cast(pa.large_string()).fill_null("")):
                yield encoded_block(encoder, block)
                pa.default_memory_pool().release_unused()

    return encode


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of every document's text and the bytes they decode to; one row each."""
    return (documents.select("doc_id", tokenised(read_ranks(rank_file))("text").alias("tokens"))
            .select("doc_id", "tokens.*"))
