import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from grantlens.llm.language_model import score_documents
from tests.llm.corpus import SPACED_WORD, all_texts, by_id, documents, lower


def test_counts_and_base_scores_equal_plain_ones(spark, odd_dir):
    docs = all_texts(spark, odd_dir)
    found, rows = by_id(score_documents(docs)), docs.collect()
    tokens = {r.doc_id: [*SPACED_WORD.findall(lower(r.text)), None] for r in rows}
    held = {i: crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(t for i, ts in tokens.items() if not held[i] for t in ts)
    n, v = sum(counts.values()), len(counts)
    for i, ts in tokens.items():
        got = found[i]
        assert (got["held_out"], got["n_tokens"], got["n_known"], got["train_tokens"]) == (
            held[i], len(ts), sum(counts[t] > 0 for t in ts), n)
        assert got["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in ts))
        assert got["score"] < 0
    unseen = [r for r in found.values() if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_order_matters_to_the_model_only(spark):
    rng = np.random.default_rng(4)
    # Made-up texts in which "bb" always follows "aa".
    texts = [" ".join(w for _ in range(60) for w in (["aa", "bb"] if rng.random() < 0.5 else ["cc"])) for _ in range(300)]
    docs = documents(spark, [*texts, "aa bb " * 10, "aa aa bb bb " * 5, None])
    found = by_id(score_documents(docs))
    good, bad, empty = (found[i] for i in (301, 302, 303))
    assert good["base_score"] == pytest.approx(bad["base_score"])
    assert good["score"] > bad["score"] + 3
    assert empty["n_tokens"] == 1
    assert score_documents(documents(spark, [])).count() == 0
