"""Removal of byte strings that an earlier document already has, by prefix-free parsing.

Every text is parsed where a rolling hash triggers: of each 50-byte string, the 16-byte string
with the smallest hash in it. Neighbouring 50-byte strings with the same trigger form a phrase.
Equal text is cut into equal phrases wherever it stands, so the corpus shrinks to a dictionary
of distinct phrases, ordered by trigger. A phrase that an earlier document has is removed whole.
Where the same trigger stands in different phrases and more than the trigger is shared, which is
at the ends of shared passages, the single 50-byte strings are ordered and compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.text import Texts, forget_powers, hash_ranges, mix, prefix_sums, sliding_min

SPAN_BYTES = 50
TRIGGER_BYTES = 16
#: Two different phrases with a common string and trigger share so many bytes before or after it.
FLANK_BYTES = (SPAN_BYTES - TRIGGER_BYTES) // 2
#: Bytes of text that are parsed together, and that one part of the dictionary stems from.
CHUNK_BYTES = 2 << 20
PART_BYTES = 20 << 20
#: Phrases with the same trigger that a chunk adds to the dictionary; beyond, they are known to differ.
SAME_TRIGGER = 4
_PLACE_BITS = np.uint64(28)
_LAST_ID = np.iinfo(np.int64).max


class Parse(NamedTuple):
    """Phrases of a chunk: phrase i has the 50-byte strings that start in starts[i]:ends[i]."""

    texts: Texts
    ids: np.ndarray
    sums: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    triggers: np.ndarray
    hashes: np.ndarray
    docs: np.ndarray


def parse(chunk: pa.Table) -> Parse:
    """Parse a chunk's texts, in the order of their ids."""
    texts = Texts.of(chunk.column("text").combine_chunks())
    ids = chunk.column("doc_id").fill_null(_LAST_ID).to_numpy()
    sums, n = prefix_sums(texts.data), len(texts.data)
    count = max(0, n - SPAN_BYTES + 1)
    places = np.arange(max(0, n - TRIGGER_BYTES + 1))
    rolling = hash_ranges(sums, places, places + TRIGGER_BYTES)
    ranked = (rolling >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    least = sliding_min(ranked, SPAN_BYTES - TRIGGER_BYTES + 1)[:count] if count else ranked[:0]
    trigger = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    # A string that would reach into the next text starts no phrase and is in none.
    inside = np.ones(count, bool)
    for end in texts.offsets[1:-1]:
        inside[max(0, end - SPAN_BYTES + 1):end] = False
    new = np.ones(count, bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new & inside)
    last = np.ones(count, bool)
    last[:-1] = new[1:] | ~inside[1:]
    ends = np.flatnonzero(last & inside) + 1
    return Parse(texts, ids, sums, starts, ends, trigger[starts], rolling[trigger[starts]],
                 hash_ranges(sums, starts, ends + SPAN_BYTES - 1),
                 ids[np.searchsorted(texts.offsets, starts, "right") - 1])


def once(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the first of equal values, that place for every value, and whether an earlier document has it."""
    _, first, of = np.unique(hashes, return_index=True, return_inverse=True)
    first_of = first[of]
    return np.sort(first), first_of, docs > docs[first_of]


def pack(values: np.ndarray, size: int) -> bytes:
    """The ``size`` highest bytes of each 64-bit value."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - size:]).tobytes()


def unpack(data: list[bytes], size: int) -> np.ndarray:
    short = np.frombuffer(b"".join(data), np.uint8)
    short = short.reshape(len(short) // size, size)
    out = np.zeros((len(short), 8), np.uint8)
    out[:, 8 - size:] = short
    return out.view("<u8").ravel()


class Entries(NamedTuple):
    """What a chunk adds to the dictionary: groups, members and documents, dealt by group.

    ``places`` has the place of each entry in the chunk.
    """

    places: np.ndarray
    groups: np.ndarray
    members: np.ndarray
    docs: np.ndarray

    def parts(self, n: int):
        """(part, entries) for the parts that these entries fall into."""
        part = self.groups % np.uint64(n)
        order = np.argsort(part, kind="stable")
        names, first = np.unique(part[order], return_index=True)
        for name, of in zip(names.tolist(), np.split(order, first[1:])):
            yield name, Entries(*(column[of] for column in self))

    def rows(self, chunk: int, n: int, member_bytes: int) -> pa.Table:
        rows = [(name, chunk, pack(e.groups, 5), pack(e.members, member_bytes) if member_bytes else None,
                 e.docs.tobytes()) for name, e in self.parts(n)]
        return pa.table(dict(zip(ENTRY_COLUMNS, zip(*rows) if rows else [[]] * 5)), ENTRY_TYPES)


ENTRY_COLUMNS = ("part", "chunk", "groups", "members", "docs")
ENTRY_TYPES = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("groups", pa.binary()), ("members", pa.binary()),
                         ("docs", pa.binary())])
ENTRY = "part int, chunk int, groups binary, members binary, docs binary"
FOUND_TYPES = pa.schema([("chunk", pa.int32()), ("part", pa.int32()), ("earlier", pa.binary()), ("differing", pa.binary())])
FOUND = "chunk int, part int, earlier binary, differing binary"


def look_up(entries: pa.Table) -> pa.Table:
    """Order one part of the dictionary and answer each chunk.

    ``earlier`` numbers the entries that a smaller document has too, ``differing`` those that
    are the first of their kind in a group of several kinds and documents. Without members,
    each document is a kind of its own.
    """
    rows = entries.to_pydict()
    docs = np.frombuffer(b"".join(rows["docs"]), np.int64)
    groups = unpack(rows["groups"], 5)
    size = sum(map(len, filter(None, rows["members"]))) // max(len(docs), 1)
    members = unpack(rows["members"], size) if size else docs
    order = np.lexsort((docs, members, groups))
    g, m, d = groups[order], members[order], docs[order]
    new_group, new_member = np.ones(len(g), bool), np.ones(len(g), bool)
    new_group[1:] = g[1:] != g[:-1]
    new_member[1:] = new_group[1:] | (m[1:] != m[:-1])
    member_first = np.flatnonzero(new_member)
    earlier = d > d[member_first[np.cumsum(new_member) - 1]]
    group_first = np.flatnonzero(new_group)
    of = np.cumsum(new_group) - 1
    several = (np.add.reduceat(new_member, group_first, dtype=np.int64) > 1) & (
        np.maximum.reduceat(d, group_first) > np.minimum.reduceat(d, group_first))
    state = np.zeros(len(g), np.uint8)
    state[order] = np.where(earlier, 2, several[of])
    out, at = [], 0
    for chunk, part, own in zip(rows["chunk"], rows["part"], rows["docs"]):
        mine = state[at:at + len(own) // 8]
        at += len(mine)
        if mine.any():
            out.append((chunk, part, *(np.flatnonzero(mine == s).astype(np.uint32).tobytes() for s in (2, 1))))
    return pa.table(dict(zip(FOUND_TYPES.names, zip(*out) if out else [[]] * 4)), FOUND_TYPES)


def answers(entries: Entries, found: pa.Table, n: int) -> np.ndarray:
    """State of each entry: 2 if an earlier document has it, 1 if its group has several kinds."""
    by_part = {row["part"]: row for row in found.to_pylist()}
    state = np.zeros(len(entries.places), np.uint8)
    place = Entries(np.arange(len(state)), *entries[1:])
    for part, own in place.parts(n):
        if part in by_part:
            for value, name in ((2, "earlier"), (1, "differing")):
                state[own.places[np.frombuffer(by_part[part][name], np.uint32)]] = value
    return state


def phrase_entries(parsed: Parse) -> tuple[Entries, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct phrases to look up, those known to differ, and the first equal phrase of each."""
    first, first_of, repeated = once(parsed.hashes, parsed.docs)
    order = first[np.argsort(parsed.triggers[first], kind="stable")]
    t = parsed.triggers[order]
    new = np.ones(len(t), bool)
    new[1:] = t[1:] != t[:-1]
    rank = np.arange(len(t)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(t) else np.zeros(0, int)
    sent = np.sort(order[rank < SAME_TRIGGER])
    entries = Entries(sent, parsed.triggers[sent], parsed.hashes[sent], parsed.docs[sent])
    # Those not sent may differ from the ones sent, so all phrases of such a trigger do.
    many = np.isin(t, t[rank >= SAME_TRIGGER])
    return entries, order[many], first_of, repeated


def phrase_states(parsed: Parse, found: pa.Table, n: int) -> np.ndarray:
    """State of every phrase: 2 to remove whole, 1 to look at string by string, else 0."""
    entries, differing, first_of, repeated = phrase_entries(parsed)
    state = np.zeros(len(parsed.starts), np.uint8)
    state[entries.places] = answers(entries, found, n)
    state[differing] = np.maximum(state[differing], 1)
    return np.where(repeated, 2, state[first_of])


def flank_entries(parsed: Parse, state: np.ndarray) -> tuple[Entries, np.ndarray, np.ndarray, np.ndarray]:
    """Triggers of phrases in state 1 with the bytes before and after them: those to look up, the
    phrase of each, the first equal one, and whether two documents of the chunk have it."""
    chosen = np.flatnonzero(state == 1)
    at = parsed.places[chosen]
    text = np.searchsorted(parsed.texts.offsets, at, "right") - 1
    before = at - FLANK_BYTES >= parsed.texts.offsets[text]
    after = at + TRIGGER_BYTES + FLANK_BYTES <= parsed.texts.offsets[text + 1]
    phrase = np.concatenate([chosen[before], chosen[after]])
    start = np.concatenate([at[before] - FLANK_BYTES, at[after]])
    order = np.argsort(phrase, kind="stable")
    phrase, start = phrase[order], start[order]
    hashes, docs = hash_ranges(parsed.sums, start, start + TRIGGER_BYTES + FLANK_BYTES), parsed.docs[phrase]
    first, first_of, repeated = once(hashes, docs)
    shared = np.zeros(len(phrase), bool)
    shared[first_of[repeated]] = True
    return Entries(first, hashes[first], hashes[first], docs[first]), phrase, first_of, shared[first_of]


def ends_of_passages(parsed: Parse, state: np.ndarray, found: pa.Table, n: int) -> np.ndarray:
    """The phrase states, with state 1 only where another document shares more than the trigger."""
    entries, phrase, first_of, shared = flank_entries(parsed, state)
    own = np.zeros(len(phrase), np.uint8)
    own[entries.places] = answers(entries, found, n)
    keep = np.zeros(len(state), bool)
    keep[phrase[shared | (own[first_of] > 0)]] = True
    return np.where((state == 1) & ~keep, 0, state)


def string_entries(parsed: Parse, state: np.ndarray) -> tuple[Entries, np.ndarray, np.ndarray, np.ndarray]:
    """50-byte strings of the phrases in state 1: those to look up, all their starts, and equal ones."""
    chosen = np.flatnonzero(state == 1)
    size = (parsed.ends - parsed.starts)[chosen]
    starts = np.repeat(parsed.starts[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())
    hashes = hash_ranges(parsed.sums, starts, starts + SPAN_BYTES)
    docs = np.repeat(parsed.docs[chosen], size)
    first, first_of, repeated = once(hashes, docs)
    return Entries(first, hashes[first], mix(hashes[first]), docs[first]), starts, first_of, repeated


def of_kind(found: pa.Table, kind: int) -> pa.Table:
    return found.filter(pa.array(found.column("kind").to_numpy() == kind))


def covered_bytes(parsed: Parse, found: pa.Table, n: int) -> np.ndarray:
    """Marks the bytes of a chunk that stand in a string of an earlier document."""
    state = ends_of_passages(parsed, phrase_states(parsed, of_kind(found, 0), n), of_kind(found, 1), n)
    entries, starts, first_of, repeated = string_entries(parsed, state)
    own = np.zeros(len(starts), np.uint8)
    own[entries.places] = answers(entries, of_kind(found, 2), n)
    starts = starts[repeated | (own[first_of] == 2)] if len(starts) else starts
    change = np.zeros(len(parsed.texts.data) + 1, np.int32)
    whole = state == 2
    np.add.at(change, np.concatenate([parsed.starts[whole], starts]), 1)
    np.add.at(change, np.concatenate([parsed.ends[whole] + SPAN_BYTES - 1, starts + SPAN_BYTES]), -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(documents: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Remove every byte in a 50-byte string that also starts in a document with a smaller id.

    Returns, one row for each document, the struct ``carried`` with the columns named in
    ``carry``, and n_bytes, n_removed, n_spans (maximal removed runs) and ``kept``, the remaining
    bytes. A null text is empty; strings of documents without an id count as the last ones.

    Texts move once, to their chunk, which is parsed again whenever an answer arrives. Only
    hashes go to the dictionary: those of distinct phrases, and of single strings at the
    ends of shared passages.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks, parts = -(-total // CHUNK_BYTES) + 1, -(-total // PART_BYTES) + 1
    texts = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk"),
                             F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                             F.struct(*carry).alias("carried")).repartition("chunk")

    def ordered(chunk: pa.Table) -> pa.Table:
        return chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])

    def entries_of(find, member_bytes: int):
        """What chunks add to the dictionary, given what they have been answered so far."""
        def entries(chunk: pa.Table, found: pa.Table) -> pa.Table:
            if not len(chunk):
                return pa.table([[]] * 5, schema=ENTRY_TYPES)
            return find(parse(ordered(chunk)), found).rows(chunk.column("chunk")[0].as_py(), parts, member_bytes)
        return entries

    def flanks(parsed: Parse, found: pa.Table) -> Entries:
        return flank_entries(parsed, phrase_states(parsed, found, parts))[0]

    def strings(parsed: Parse, found: pa.Table) -> Entries:
        state = phrase_states(parsed, of_kind(found, 0), parts)
        return string_entries(parsed, ends_of_passages(parsed, state, of_kind(found, 1), parts))[0]

    def cut(chunk: pa.Table, found: pa.Table) -> pa.Table:
        chunk = ordered(chunk)
        parsed = parse(chunk)
        removed = covered_bytes(parsed, found, parts)
        # Workers keep what they hold for the stages that follow.
        forget_powers()
        data, offsets = parsed.texts
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        edges = offsets[offsets < len(data)]
        begins[edges] = removed[edges]
        count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
        n_removed = count(removed)
        kept_offsets = (offsets - np.concatenate([[0], np.cumsum(n_removed)])).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(chunk), [None, pa.py_buffer(kept_offsets), pa.py_buffer(data[~removed])])
        return pa.table({"carried": chunk.column("carried"), "n_bytes": np.diff(offsets), "n_removed": n_removed,
                         "n_spans": count(begins), "kept": kept})

    by_chunk = texts.groupBy("chunk")
    phrases = by_chunk.applyInArrow(
        lambda chunk: phrase_entries(parse(ordered(chunk)))[0].rows(chunk.column("chunk")[0].as_py(), parts, 6), ENTRY)
    found = phrases.groupBy("part").applyInArrow(look_up, FOUND).withColumn("kind", F.lit(0))
    for kind, (find, member_bytes) in enumerate(((flanks, 0), (strings, 3)), 1):
        entries = by_chunk.cogroup(found.groupBy("chunk")).applyInArrow(entries_of(find, member_bytes), ENTRY)
        found = found.union(entries.groupBy("part").applyInArrow(look_up, FOUND).withColumn("kind", F.lit(kind)))
    carried = documents.select(F.struct(*carry).alias("carried")).schema["carried"].dataType.simpleString()
    return by_chunk.cogroup(found.groupBy("chunk")).applyInArrow(
        cut, f"carried {carried}, n_bytes long, n_removed long, n_spans long, kept binary")


def whole_characters():
    """A function of a column of bytes: their text, without the parts of characters that were cut."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([(data or b"").decode(errors="ignore") for data in column.to_pylist()], pa.string())

    return decode
