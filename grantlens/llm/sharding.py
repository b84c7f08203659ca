"""Assignment of rows to shards by jump consistent hashing, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of a shard are numbered in, each in its own group.
NUMBERING_PARTS = 1024


def jumps(key: Column, shards: int) -> Column:
    """struct(shard, previous): where ``key`` lies among ``shards`` shards, and the last jump's origin.

    A key starts in shard 0. From shard b it jumps to floor((b + 1) / r), r being a uniform
    number in (0, 1] drawn from the key and b alone, until the jump would leave the shards. So
    a key's path is the same for every number of shards, and a new last shard receives exactly
    the keys whose next jump lands on it. A null key counts as one key.
    """
    def jump(state, _):
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["shard"]), 11) + 1) / F.lit(float(1 << 53))
        to = F.floor((state["shard"] + 1) / draw)
        return F.when(state["done"], state).otherwise(
            F.when(to >= shards, F.struct(state["shard"].alias("shard"), state["previous"].alias("previous"),
                                          F.lit(True).alias("done")))
            .otherwise(F.struct(to.alias("shard"), state["shard"].alias("previous"), F.lit(False).alias("done"))))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("previous"),
                     F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``grown_shard``, the key's shard if one more is appended.

    ``rows`` must not have columns of these names. A key moves only into the new shard, and
    one key in ``shards + 1`` does.
    """
    path = jumps(F.col(key), shards + 1)
    path = path.withField("old", F.when(path["shard"] == shards, path["previous"]).otherwise(path["shard"]))
    return (rows.withColumn("_path", path)
            .withColumn("shard", F.col("_path.old").cast("int"))
            .withColumn("grown_shard", F.col("_path.shard").cast("int"))
            .drop("_path"))


def number_within(rows: DataFrame, group: str, order: list[str], name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    Rows are dealt by a hash of ``order`` into parts that are numbered on their own; a part
    starts where the parts before it end. Rows equal in all of ``order`` are interchangeable.
    """
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)).cast("int"))
    sizes = parts.groupBy(group, "_part").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                          F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_part").orderBy(*order)
    return (parts.withColumn("_row", F.row_number().over(within))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")), "left")
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_part", "_row", "_group", "_of", "_start"))


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Shard of every document by its ``doc_id``, with its size and place in the shard.

    A null text has no bytes. Repeated rows go to the same shard and take slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = number_within(assign_shards(rows, "doc_id", shards), "shard", ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
