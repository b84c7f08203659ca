from collections import Counter

from grantlens.llm.line_rules import judge_documents
from tests.llm.corpus import SPACED_WORD, all_texts, by_id, documents


def counts(text):
    text = text or ""
    words, seen, dup = SPACED_WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if SPACED_WORD.search(line):
            dup += line in seen
            seen.add(line)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, repeated = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            repeated.update(range(i, i + 8))
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
            "n_dup_lines": dup, "n_repeat_words": len(repeated),
            "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words)}


def test_counts_equal_a_plain_count(spark, odd_dir):
    docs = all_texts(spark, odd_dir)
    found = by_id(judge_documents(docs))
    for row in docs.collect():
        want = counts(row.text)
        assert {name: found[row.doc_id][name] for name in want} == want, row.doc_id
        assert not (found[row.doc_id]["kept"] and want["base_failed"])


def prose(i, n=40):
    """Made-up words that no other text has."""
    return " ".join(f"w{i}x{j}" for j in range(n))


def test_documents_made_of_shared_lines_are_rejected_per_host(spark):
    menu = prose("menu", 60)
    site = documents(spark, [f"{menu}\n{prose(i)}" for i in range(15)] + [f" {menu.upper()} \n{prose(i, 90)}" for i in (20, 21)]
                     + [prose(i) for i in range(30, 60)], source="a")
    other = documents(spark, [f"{menu}\n{prose(99)}"] + [prose(i) for i in range(200, 205)], source="b", first=1000)
    found = by_id(judge_documents(site.unionByName(other)))
    assert not any(found[i]["kept"] for i in range(1, 16))
    assert found[16]["kept"] and found[16]["n_removed_words"] == 60 and found[1000]["kept"]
    assert all(found[i]["kept"] for i in range(18, 48))


def test_shared_lines_are_removed_from_large_hosts_too(spark):
    menu = prose("menu", 60)
    texts = [f"{menu}\n{prose(i)}" for i in range(11)] + [prose(i) for i in range(20, 200)]
    found = by_id(judge_documents(documents(spark, texts)))
    assert {i for i, r in found.items() if not r["kept"]} == set(range(1, 12))


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [prose(1), None])
    assert judge_documents(docs.unionByName(docs)).count() == 4
    assert judge_documents(documents(spark, [])).count() == 0
