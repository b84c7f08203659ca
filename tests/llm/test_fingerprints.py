"""Fingerprints against sets of shingles. Texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from grantlens.llm import fingerprints
from tests.llm.corpus import ODD_TEXTS, documents


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def compared(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id long, a string, b string")
    rows = fingerprints.add_fingerprint(fingerprints.add_fingerprint(rows, "a", "fa"), "b", "fb")
    return [(r.o.likeness, r.o.contained) for r in
            rows.withColumn("o", fingerprints.overlap(F.col("fa"), F.col("fb"))).orderBy("id").collect()]


def test_short_texts_are_compared_exactly(spark):
    texts = [None, "", " \n", "one", "one two", "a b c d e f g", "a b c d e f h", "A b c d e f g", "é b c d e " * 3]
    pairs = [(a, b) for a in texts for b in texts]
    for (a, b), (likeness, contained) in zip(pairs, compared(spark, pairs), strict=True):
        a, b = shingles(a), shingles(b)
        assert likeness == (len(a & b) / len(a | b) if a | b else 1), (a, b)
        assert contained == (len(a & b) / len(a) if a else 1), (a, b)


def test_long_texts_and_parts_of_them_are_estimated_closely(spark):
    words = [f"w{random.Random(5).randrange(10**6) + i}" for i in range(30_000)]
    whole, part, other = " ".join(words), " ".join(words[5000:6500]), " ".join(words[20_000:] + ["x"] * 10_000)
    (_, inside), (alike, _), (same, _) = compared(spark, [(part, whole), (whole, other), (whole, whole)])
    assert inside > 0.95 and same == 1
    true = len(shingles(whole) & shingles(other)) / len(shingles(whole) | shingles(other))
    assert abs(alike - true) < 0.05


def test_merged_fingerprints_are_those_of_all_shingles(spark):
    words = [f"v{i}" for i in range(3000)]
    pairs = [(" ".join(words[:n]), " ".join(words[n - 4:])) for n in (6, 20, 900)] + [("", "a b"), (None, "")]
    rows = spark.createDataFrame([(a, b, " ".join(words) if a and a != "a b" else b) for a, b in pairs], "a string, b string, c string")
    for name in "abc":
        rows = fingerprints.add_fingerprint(rows, name, f"f{name}")
    for row in rows.select(fingerprints.merged(F.col("fa"), F.col("fb")).alias("merged"), "fc").collect():
        assert row.merged == row.fc


def test_odd_texts_extra_columns_and_no_python(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("codes", F.lit(1)).withColumn("shingles", F.lit("x"))
    marked = fingerprints.add_fingerprint(docs, "text", "fingerprint")
    assert marked.columns == [*docs.columns, "fingerprint"]
    found = {r.doc_id: r.fingerprint for r in marked.collect()}
    assert found[1] == found[2] == found[3] == [] and found[7] == found[11]
    assert "Python" not in marked._jdf.queryExecution().toString()
    assert fingerprints.add_fingerprint(docs.limit(0), "text", "fingerprint").count() == 0
