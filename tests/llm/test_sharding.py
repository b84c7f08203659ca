from collections import defaultdict

from pyspark.sql import functions as F

from grantlens.llm.sharding import assign_shards, shard_documents
from tests.llm.corpus import ODD_TEXTS, all_texts, documents


def test_slots_have_no_gaps_and_every_row_one(spark, odd_dir):
    docs = all_texts(spark, odd_dir).unionByName(documents(spark, ODD_TEXTS, first=10_000_000))
    rows = shard_documents(docs).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert len(rows) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = {row.doc_id: row["size"] for row in rows}
    assert sizes[10_000_000] == 16 and sizes[10_000_005] == 16 + len(ODD_TEXTS[5].encode())


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(40_000).withColumnRenamed("id", "doc_id")
    for n in (1, 7, 40):
        rows = assign_shards(keys, "doc_id", n)
        more = assign_shards(keys, "doc_id", n + 1).select("doc_id", F.col("shard").alias("next"))
        both = rows.join(more, "doc_id")
        assert both.filter("next != grown_shard").count() == 0
        assert both.filter(f"grown_shard != shard and grown_shard != {n}").count() == 0
        counts = [r["count"] for r in both.groupBy("grown_shard").count().collect()]
        assert len(counts) == n + 1 and max(counts) < 1.25 * 40_000 / (n + 1)


def test_null_keys_share_a_shard_and_an_empty_table_gives_none(spark):
    nulls = spark.createDataFrame([(None, "a"), (None, "b")], "doc_id long, text string")
    assert {(r.slot) for r in shard_documents(nulls).collect()} == {0, 1}
    assert shard_documents(documents(spark, [])).count() == 0
