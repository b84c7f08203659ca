import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from grantlens.llm.near_duplicates import connected, linked_groups, shingle_sets
from grantlens.llm.text import Texts, forget_powers
from tests.llm.corpus import SPACED_WORD, all_texts, by_id, documents, lower


def shingles(text):
    words = SPACED_WORD.findall(lower(text))
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def brute_force(docs):
    """Smallest reachable id of each document, from the similarity of all pairs."""
    sets = {i: shingles(t) for i, t in docs}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    owners = {}
    for i, s in sets.items():
        for x in s:
            owners.setdefault(x, []).append(i)
    for i, s in sets.items():
        shared = {}
        for x in s:
            for j in owners[x]:
                shared[j] = shared.get(j, 0) + 1
        for j, n in shared.items():
            if j < i and 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def check(docs):
    found = {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in by_id(linked_groups(docs)).items()}
    assert found == brute_force([(r.doc_id, r.text) for r in docs.collect()])
    return found


def test_groups_equal_those_of_all_pairs(spark, odd_dir):
    found = check(all_texts(spark, odd_dir))
    assert sum(not kept for _, _, kept in found.values()) > 50


def test_chains_of_edits_and_short_texts(spark):
    rng, texts = random.Random(2), ["one", "ONE", "one two", "one two three", "one two three four", None, " ", ""]
    for _ in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        for _ in range(8):
            words[rng.randrange(60)] = f"w{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    check(documents(spark, texts))
    assert linked_groups(documents(spark, [])).count() == 0


def variants(n):
    """Made-up texts that change five of 50 phrases of one text, each in its own way; the middle two change only one."""
    rng = random.Random(1)
    changed = [rng.sample(range(0, 50, 2), 1 if i in (n // 2, n // 2 + 1) else 5) for i in range(n)]
    return [" ".join(f"p{k}w{j}" + f"v{i}" * (k in own) for k in range(50) for j in range(6)) for i, own in enumerate(changed)]


def test_a_similar_pair_amid_many_less_similar_variants(spark):
    found = check(documents(spark, variants(60)))
    assert [i for i, (_, _, kept) in found.items() if not kept] == [32]


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(1, 90)]
    found = dict(connected(spark.createDataFrame(path + star + [(7, 7)], "a long, b long")).collect())
    assert found == {i: 100 for i in range(101, 161)} | {i: 1 for i in [*range(2, 90), 500]}


def test_other_columns_of_documents_do_not_clash(spark):
    docs = documents(spark, ["a b c d e f g"] * 2 + ["other words in this text"])
    for name in ("component", "component_id", "kept", "set_key", "n_shingles", "band", "hashes"):
        docs = docs.withColumn(name, F.lit("x"))
    assert sorted((r.doc_id, r.component_id, r.kept) for r in linked_groups(docs).collect()) == [
        (1, 1, True), (2, 1, False), (3, 3, True)]


def test_memory_does_not_follow_the_size_of_a_column():
    column = pa.array([" ".join(f"w{i * j % 977}" for j in range(400)) for i in range(2500)])
    forget_powers()
    tracemalloc.start()
    try:
        for texts in Texts.of(column).blocks():
            shingle_sets(texts, 5)
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
