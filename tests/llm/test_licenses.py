from grantlens.llm.licenses import PHRASES, NoticeSearch, scan_documents
from tests.llm.corpus import ALNUM_WORD, all_texts, by_id, documents, lower


def exact_places(text):
    words = ALNUM_WORD.findall(lower(text))
    places = [(i, n.label) for n in PHRASES for i in range(len(words))
              if words[i:i + len(n.words.split())] == n.words.split()]
    return words, sorted(places)


def test_exact_phrases_equal_a_word_by_word_scan(spark, odd_dir):
    docs = all_texts(spark, odd_dir).unionByName(documents(spark, [
        "MIT-License, mit\nlicense; permit license. The Apache License (gnu) General\tPublic License",
        "mit license mit license mit license", "smit license apache licenses"], first=20_000_000))
    found = by_id(scan_documents(docs))
    for row in docs.collect():
        words, places = exact_places(row.text)
        got = found[row.doc_id]
        assert (got["n_words"], got["n_base"]) == (len(words), len(places))
        assert got["first_word"] == (places[0][0] if places else None)
        assert got["last_word"] == (places[-1][0] if places else None)
        assert got["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, got["base_labels"].split(","))) <= set(got["labels"].split(","))
        assert 0 <= got["score"] <= 1


def test_notices_with_typing_errors_are_found(spark):
    found = by_id(scan_documents(documents(spark, [
        "Relased under the MIT Licence by us", "redistributon and use in source and binary form",
        "a General Pubic Licnse", "plain words about nothing at all"])))
    assert [found[i]["labels"] for i in (1, 2, 3, 4)] == ["mit", "bsd", "gpl", ""]
    assert found[1]["n_base"] == 0 and 0 < found[1]["score"] < 1
    assert found[1]["hits"][0]["text"] == "mit licence" and found[1]["hits"][0]["first_word"] == 3


def test_one_edit_anywhere_leaves_a_piece_to_find():
    phrase = "redistribution and use in source and binary forms"
    search = NoticeSearch()
    for i in range(1, len(phrase) - 1):
        assert any(h.edits == 1 for h in search.search(f"x {phrase[:i]}{phrase[i + 1:]} y")), i


def test_empty_table(spark):
    assert scan_documents(documents(spark, [])).count() == 0
