import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from grantlens.llm import repeats
from grantlens.llm.repeats import remove_repeats
from grantlens.llm.text import hash_ranges, prefix_sums
from tests.llm.corpus import all_texts, documents


def brute_force(docs):
    """Remaining bytes of each (doc_id, text), from every 50-byte string and its smallest document."""
    data = [(i, (t or "").encode()) for i, t in docs]
    first = {}
    for doc_id, b in data:
        for i in range(len(b) - 49):
            first[b[i:i + 50]] = min(doc_id, first.get(b[i:i + 50], doc_id))
    for doc_id, b in data:
        removed = bytearray(len(b))
        for i in range(len(b) - 49):
            if first[b[i:i + 50]] < doc_id:
                removed[i:i + 50] = b"\1" * 50
        spans = len([x for x in bytes(removed).split(b"\0") if x])
        kept = bytes(x for x, r in zip(b, removed) if not r)
        yield doc_id, len(b), sum(removed), spans, hashlib.sha256(kept).hexdigest()


def check(docs):
    found = remove_repeats(docs).select("carried.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    want = sorted(brute_force([(r.doc_id, r.text) for r in docs.collect()]))
    assert sorted(map(tuple, found.collect())) == want
    return want


def test_equals_a_search_for_every_string(spark, odd_dir):
    assert sum(row[2] for row in check(all_texts(spark, odd_dir))) > 10_000


def test_shared_passages_in_other_surroundings(spark, monkeypatch):
    rng = random.Random(1)
    word = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passage, short = word(300), word(52)
    texts = [word(rng.randrange(90)) + passage[rng.randrange(60):300 - rng.randrange(60)] + word(rng.randrange(90))
             + rng.choice([short, short[1:], short[:50], short[:49], ""]) for _ in range(120)]
    texts += ["a" * 49, "a" * 50, "a" * 51, "b" + "a" * 300, "ab" * 200, None, ""]
    for chunk_bytes in (1 << 20, 3000):
        monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
        monkeypatch.setattr(repeats, "PART_BYTES", 3 * chunk_bytes)
        docs = documents(spark, texts)
        check(docs)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_are_not_earlier_than_each_other(spark):
    docs = documents(spark, ["0123456789" * 10, "x" * 80])
    assert remove_repeats(docs.union(docs)).agg(F.sum("n_removed")).first()[0] == 0


def test_a_trigger_that_one_document_has_often_hides_no_passage(spark):
    rng = random.Random(7)
    word = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    candidates = np.frombuffer("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3_000_000)).encode(), np.uint8)
    sums, starts = prefix_sums(candidates), np.arange(len(candidates) - repeats.TRIGGER_BYTES + 1)
    at = int(np.argmin(hash_ranges(sums, starts, starts + repeats.TRIGGER_BYTES)))
    trigger = candidates[at:at + repeats.TRIGGER_BYTES].tobytes().decode()
    pieces = [word(70) for _ in range(8)]
    shared = pieces[0][-17:] + trigger + pieces[1][:17]
    # Whichever ids share a chunk with the first document, some of these do.
    for doc_id in range(2, 8):
        docs = documents(spark, [trigger.join(pieces)]).unionByName(
            documents(spark, [word(90) + shared + word(90)], first=doc_id))
        assert sum(row[2] for row in check(docs)) == 50
