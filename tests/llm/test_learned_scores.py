"""Accuracy of the learned scores on labels that they were not fitted on."""

import os

import pyarrow as pa
from pyspark.sql import functions as F

from grantlens.llm import quality, toxicity
from grantlens.llm.text import Texts
from tests.llm.corpus import ODD_TEXTS, all_texts, documents


def held_out_accuracy(spark, scored, label, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(F.col(label).isNotNull())
    right = scored.filter("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col(label)).cast("int"))
    return right.agg(F.avg(right.columns[0])).first()[0]


def test_both_scores_on_held_out_and_odd_documents(spark, odd_dir):
    docs, labels = all_texts(spark, odd_dir), spark.read.parquet(f"{odd_dir}/labels.parquet")
    for module, label in ((quality, "quality"), (toxicity, "toxic")):
        scored = module.score_documents(docs, labels).cache()
        assert scored.count() == docs.count()
        assert scored.filter("score is null or isnan(score) or not score between 0 and 1").count() == 0
        assert held_out_accuracy(spark, scored, label, odd_dir) > 0.8
        assert module.score_documents(docs.limit(0), labels).count() == 0


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    for module, label in ((quality, "quality"), (toxicity, "toxic")):
        assert held_out_accuracy(spark, module.score_documents(docs, labels), label, folder) > 0.9


def test_no_labels_give_one_score_each(spark):
    docs, none = documents(spark, ODD_TEXTS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module in (quality, toxicity):
        assert module.score_documents(docs, none).filter("score between 0 and 1").count() == len(ODD_TEXTS)


def test_toxic_words_are_placed_in_characters(spark):
    # Made-up insults: any document with "zorkel" or a word that begins so is labelled toxic.
    texts = [f"été number {i} with plain words {'you zorkel and zorkelish one' if i % 2 else 'and other things'} {i}"
             for i in range(200)]
    docs = documents(spark, [*texts, "Öh, what a ZORKELO"])
    labels = spark.createDataFrame([(i + 1, i % 2, i % 2) for i in range(200)], "doc_id long, quality int, toxic int")
    row = toxicity.score_documents(docs, labels).filter("doc_id = 201").first()
    assert [("Öh, what a ZORKELO")[s.start:s.end] for s in row.spans] == ["ZORKELO"] and row.score > 0.5


def test_messages_equal_sums_over_all_taggings():
    import itertools

    import numpy as np
    rng = np.random.default_rng(0)
    odds, turns = rng.normal(size=(1, 6)), rng.normal(size=(2, 2))
    total, toxic = 0.0, np.zeros(6)
    for tags in itertools.product((0, 1), repeat=6):
        weight = np.exp(sum(o for o, t in zip(odds[0], tags) if t) + sum(turns[a, b] for a, b in zip(tags, tags[1:])))
        total += weight
        toxic += weight * np.array(tags)
    assert np.allclose(toxicity.pass_messages(odds, np.array([6]), turns).marginals[0], toxic / total)


def test_rows_of_a_long_text_agree_with_one_pass():
    import numpy as np
    words, features = toxicity.word_features(Texts.of(pa.array([" ".join(f"w{i % 97}" for i in range(3000)), "", "a b"])))
    weights = np.random.default_rng(1).normal(size=1 << toxicity.FEATURE_BITS).astype(np.float32)
    model = toxicity.ChainModel(weights, -1.0, np.array([[0.5, 0], [0, 1.0]]), 1.0, 0.0)
    odds = (weights[features].sum(1) - 1.0)[None, :3000]
    whole = toxicity.pass_messages(odds, np.array([3000]), model.turns).marginals[0]
    assert np.allclose(model.word_probabilities(words, features)[:3000], whole, atol=1e-6)
