"""Suggest a sector for fact rows that lack one, learned from titles and descriptions.

A multinomial naive Bayes model is trained with Spark aggregations on rows that
have a sector name: word counts per (sector, word) with add-one smoothing. A
row is scored against every sector exactly without pairing it with every sector:

    score(s) = log P(s) - n * log(N_s + V) + sum over the row's words w seen in s
               of count(w in row) * log(c(w, s) + 1)

where n is the row's word count, N_s the words seen in sector s and V the
vocabulary size. The first two terms depend only on n; the last term
comes from a join on words. The best sector sharing no word with the row is
found by folding the short list of sectors per row; the higher of the two
candidates wins, which is the exact arg-max over all sectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.operators.geo import small
from grantlens.session import stored

# Word statistics above this many rows are joined by shuffle with salting instead
# of being broadcast.
MAX_BROADCAST_MODEL_ROWS = 2_000_000
# Salt buckets spreading very common words over several tasks in the shuffle join.
SALT_BUCKETS = 16


def words() -> Column:
    """Words of title plus description, letters and digits only, repeats included."""
    text = F.lower(F.concat_ws(" ", F.col("grant_recipient_project_title"),
                               F.col("project_description")))
    return F.filter(F.split(text, "[^\\p{L}\\p{N}]+"), lambda w: F.length(w) >= 2)


def each_word(df: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every row once per word of its text, in column ``word``."""
    # An outer explode needs no test for rows without words, which would split each text again.
    return df.select(*columns, F.explode_outer(words()).alias("word")).where(F.col("word").isNotNull())


def has_sector(df: DataFrame) -> Column:
    return F.col("sector_description").isNotNull() & (F.col("sector_description") != "")


def word_counts(labelled: DataFrame) -> DataFrame:
    """How often each sector's rows have each word; only sums per sector and word are shuffled."""
    return (each_word(labelled, "sector_description").groupBy("sector_description", "word")
            .agg(F.count(F.lit(1)).alias("c")))


def train(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the model on rows with a sector: (sector, word, log_weight) and per-sector terms.

    The per-sector table holds ``log_prior``, ``log_norm`` = log(N_s + V).
    """
    counts = stored(word_counts(labelled), "sector-words")
    vocab = counts.select(F.count_distinct("word")).scalar()
    sector_words = counts.groupBy("sector_description").agg(F.sum("c").alias("_nw"))
    priors = labelled.groupBy("sector_description").agg(F.count(F.lit(1)).alias("_rows"))
    total = priors.select(F.sum("_rows")).scalar()
    sectors = priors.join(sector_words, "sector_description", "left").select(
        "sector_description",
        F.log(F.col("_rows") / total).alias("log_prior"),
        F.log(F.coalesce(F.col("_nw"), F.lit(0)) + vocab).alias("log_norm"),
    )
    weights = counts.select("sector_description", "word",
                            F.log(F.col("c") + 1).alias("log_weight"))
    return weights, sectors


def _join_weights(row_words: DataFrame, weights: DataFrame) -> DataFrame:
    n = weights.limit(MAX_BROADCAST_MODEL_ROWS + 1).count()
    if n <= MAX_BROADCAST_MODEL_ROWS:
        return row_words.join(F.broadcast(weights), "word")
    salted_rows = row_words.withColumn(
        "_salt", F.pmod(F.xxhash64("activity_sector_id"), F.lit(SALT_BUCKETS)))
    salted_weights = weights.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALT_BUCKETS - 1).cast("long"))))
    return salted_rows.join(salted_weights, ["word", "_salt"]).drop("_salt")


def predict(rows: DataFrame, weights: DataFrame, sectors: DataFrame) -> DataFrame:
    """(activity_sector_id, suggested_sector, score) for every row of ``rows``.

    Ties between sectors go to the larger sector name, so results are stable.
    """
    ids = rows.select("activity_sector_id", F.size(words()).alias("_len"))

    # Sectors sharing a word with the row: base term plus word weights.
    shared = (_join_weights(each_word(rows, "activity_sector_id"), weights)
              .groupBy("activity_sector_id", "sector_description")
              .agg(F.sum("log_weight").alias("_words"))
              .join(ids, "activity_sector_id")
              .join(small(sectors), "sector_description")
              .select("activity_sector_id", F.struct(
                  (F.col("log_prior") - F.col("_len") * F.col("log_norm") + F.col("_words"))
                  .alias("score"),
                  F.col("sector_description")).alias("_cand")))
    best_shared = shared.groupBy("activity_sector_id").agg(F.max("_cand").alias("_s"))

    # Best sector by the base term alone. The sector list is one array value with
    # one entry per sector name (a short, fixed vocabulary), folded per row
    # without any join.
    sector_list = sectors.select(F.collect_list(F.struct(
        "sector_description", "log_prior", "log_norm"))).scalar()
    none = F.struct(F.lit(None).cast("double").alias("score"),
                    F.lit(None).cast("string").alias("sector_description"))

    def better(acc, s):
        cand = F.struct((s["log_prior"] - F.col("_len") * s["log_norm"]).alias("score"),
                        s["sector_description"].alias("sector_description"))
        return F.when(acc["score"].isNull() | (cand > acc), cand).otherwise(acc)

    best_base = F.aggregate(F.col("_sectors"), none, better)
    joined = (ids.join(best_shared, "activity_sector_id", "left")
              .withColumn("_sectors", sector_list).withColumn("_b", best_base))
    pick = F.greatest(F.col("_s"), F.col("_b"))
    return joined.select("activity_sector_id",
                         pick["sector_description"].alias("suggested_sector"),
                         pick["score"].alias("score"))


def suggest_sectors(fact: DataFrame) -> DataFrame:
    """A suggested sector for every fact row whose sector name is null or ''."""
    labelled = fact.where(has_sector(fact))
    weights, sectors = train(labelled)
    unlabelled = fact.where(~has_sector(fact))
    return (predict(unlabelled, weights, sectors)
            .join(unlabelled.select("activity_sector_id", "project_key"), "activity_sector_id")
            .select("activity_sector_id", "project_key", "suggested_sector", "score"))
