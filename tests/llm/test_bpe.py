import os
import random

import pyarrow as pa
import pytest
import tiktoken

from grantlens.llm import bpe
from tests.llm.corpus import all_texts, by_id, documents


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)


@pytest.fixture(scope="module")
def ranks(rank_file):
    return bpe.read_ranks(rank_file)


def test_ids_equal_the_public_library_and_decode_to_the_text(spark, odd_dir, ranks, rank_file):
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    spaced = ["".join(rng.choice(["a", "b's", " ", "  ", "\n", "\t", "\u00a0", "7", "!"]) for _ in range(40)) for _ in range(300)]
    docs = all_texts(spark, odd_dir).unionByName(documents(spark, spaced, first=20_000_000))
    found = by_id(bpe.encode_documents(docs, rank_file))
    for row in docs.collect():
        assert found[row.doc_id]["ids"] == library.encode_ordinary(row.text or ""), row.doc_id
        assert bytes(found[row.doc_id]["decoded"]).decode() == (row.text or "")
    assert bpe.encode_documents(docs.limit(0), rank_file).count() == 0


def test_pairs_that_fit_are_those_that_merging_keeps(ranks):
    vocabulary, rng = bpe.Vocabulary(ranks), random.Random(4)
    kept = 0
    for _ in range(20_000):
        left, right = (rng.randrange(rng.choice([300, 3000, len(ranks)])) for _ in range(2))
        parts = [vocabulary.tokens[left], vocabulary.tokens[right]]
        assert vocabulary.fits(left, right) == (vocabulary.merge(b"".join(parts)) == parts), parts
        kept += vocabulary.fits(left, right)
    assert 100 < kept < 19_900


def test_blocks_hold_every_text_once():
    texts = ["ab", "", "c" * 50, "d", "", "efg", ""]
    for size in (1, 3, 10, 100):
        assert [x for b in bpe.blocks(pa.array(texts), size) for x in b.to_pylist()] == texts
    assert list(bpe.blocks(pa.array([], pa.string()))) == []


def test_results_are_handed_on_block_by_block(spark, ranks):
    column = pa.array(["some words to encode " * 5_000] * 30)
    parts = bpe.tokenised(ranks).func(iter([column]))
    first = next(parts)
    assert len(first) * len(column[0].as_py()) <= bpe.BLOCK_BYTES
    rest = list(parts)
    assert len(first) + sum(map(len, rest)) == len(column)
    assert {row["decoded"].decode() for part in [first, *rest] for row in part.to_pylist()} == {column[0].as_py()}


def test_appends_and_edits_equal_encoding_anew(ranks):
    vocabulary, rng = bpe.Vocabulary(ranks), random.Random(5)
    letters = "abcdeéñthinger "
    text = "".join(rng.choice(letters) for _ in range(400)).encode()
    encoding = bpe.PrefixEncoding(vocabulary, text[:100])
    encoding.append(text[100:])
    assert [vocabulary.tokens[t] for t in encoding.tokens()] == vocabulary.merge(text)
    for _ in range(30):
        a = rng.randrange(len(encoding.data))
        b = min(len(encoding.data), a + rng.randrange(6))
        new = "".join(rng.choice(letters) for _ in range(rng.randrange(6))).encode()
        encoding.replace(a, b, new)
        assert [vocabulary.tokens[t] for t in encoding.tokens()] == vocabulary.merge(encoding.data)
    assert encoding.replace(10, 11, b"z") < 300
