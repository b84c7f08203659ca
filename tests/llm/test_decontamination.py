import hashlib

from grantlens.llm import decontamination
from grantlens.llm.decontamination import contamination
from tests.llm.corpus import ALNUM_WORD, all_texts, by_id, documents, lower

ITEMS = "item_id string, text string"


def brute_force(docs, items):
    windows = {}
    for item_id, text in items:
        words = ALNUM_WORD.findall(lower(text))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item_id)
    sizes = {len(w) for w in windows}
    for doc_id, text in docs:
        words, hit, found = ALNUM_WORD.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        found.discard(None)
        yield doc_id, {"n_words": len(words), "n_hit": len(hit), "n_items": len(found),
                       "items_sha256": hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                       "contaminated": bool(hit) and 20 * len(hit) >= len(words)}


def check(spark, docs, items, **options):
    found = by_id(contamination(docs, items))
    expected = dict(brute_force([(r.doc_id, r.text) for r in docs.collect()], [(str(r.item_id) if r.item_id is not None else None, r.text) for r in items.collect()]))
    assert found.keys() == expected.keys()
    for doc_id, want in expected.items():
        assert {name: found[doc_id][name] for name in want} == want, doc_id
    return found


def test_equals_a_search_for_every_window(spark, odd_dir):
    found = check(spark, all_texts(spark, odd_dir), spark.read.parquet(f"{odd_dir}/benchmark.parquet"))
    assert any(row["contaminated"] for row in found.values())


def test_short_long_and_odd_items_in_several_blocks(spark, monkeypatch):
    long = [f"q{i}" for i in range(30)]
    items = spark.createDataFrame([("b", " ".join(long)), ("a", "one"), ("c", "Two, three FOUR"), ("d", None), ("e", "..."),
                                   ("f", "one"), (None, "five six"), ("g", " ".join(long[3:20]))], ITEMS)
    docs = documents(spark, [" ".join(long[2:15]), " ".join(long[2:14]), "x one y", "two three four five six seven", None, "",
                             " ".join(["pad"] * 300 + long + ["pad"] * 300), "two three", " ".join(long[:13] + ["-"] + long[13:])])
    check(spark, docs, items)
    monkeypatch.setattr(decontamination.benchmark_blocks, "__defaults__", (20,))
    check(spark, docs, items)
    check(spark, docs, items.limit(0))
    assert contamination(documents(spark, []), items).count() == 0
