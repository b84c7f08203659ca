from pyspark.sql import functions as F

import corpus_pipeline
from grantlens.llm.near_duplicates import linked_groups
from tests.llm.corpus import all_texts, documents


def test_every_stage_acts_on_what_is_left(spark, odd_dir):
    docs = before = all_texts(spark, odd_dir)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, odd_dir).cache()
        sizes.append(docs.count())
        if name != "tokens":
            assert docs.columns == corpus_pipeline.COLUMNS
            assert docs.schema.simpleString() == before.select(*corpus_pipeline.COLUMNS).schema.simpleString()
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > sizes[4] == sizes[5] > 0.5 * sizes[0]
    assert docs.filter(~F.col("round_trip")).count() == 0
    assert docs.select("doc_id").distinct().count() == sizes[5]


def test_near_duplicates_share_runs_of_five_words(spark):
    words = [f"w{i}" for i in range(80)]
    edited = [w + "x" * (i in (25, 55)) for i, w in enumerate(words)]
    docs = documents(spark, [" ".join(words), " ".join(edited), " ".join(words) + " more"])
    assert linked_groups(docs).filter("kept").count() == 1
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {1, 2}
