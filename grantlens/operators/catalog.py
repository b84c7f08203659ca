"""Value catalogs over the fact table: facets and dimension counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.schema import FILTER_LIST_COLUMNS

# How many values each facet keeps; years and flow types have short lists.
FACET_CAPS = {name: (20 if name in ("years", "flowTypes") else 500)
              for name in FILTER_LIST_COLUMNS}


def _facet_values(fact: DataFrame) -> DataFrame:
    """(facet, value) for every non-empty filterable cell: one scan, nine facets."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(facet).alias("facet"), F.col(column).alias("value"))
        for facet, column in FILTER_LIST_COLUMNS.items()
    ])).alias("_p")
    return (fact.select(pairs).select("_p.facet", "_p.value")
            .where(F.col("value").isNotNull() & (F.col("value") != "")))


def facet_catalog(fact: DataFrame) -> DataFrame:
    """Most frequent values per facet with row counts and 1-based positions.

    Position is by row count descending, then value in code-point order. The
    ``position <= 500`` test is a literal cap, which lets Spark keep only the top
    500 per facet on each map task before the per-facet window shuffle, so a
    facet with millions of distinct values still ranks in a small task.
    """
    counts = _facet_values(fact).groupBy("facet", "value").agg(
        F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy("facet").orderBy(F.col("row_count").desc(), F.col("value").asc())
    caps = F.create_map(*[x for facet, n in FACET_CAPS.items()
                          for x in (F.lit(facet), F.lit(n))])
    ranked = counts.withColumn("position", F.row_number().over(w).cast("long"))
    return (ranked.where(F.col("position") <= F.lit(max(FACET_CAPS.values())))
            .where(F.col("position") <= F.element_at(caps, F.col("facet")))
            .select("facet", "value", "row_count", "position"))


def approx_facet_counts(fact: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Frequent values per facet with their row counts.

    Keeps every value holding at least ``min_share`` of its facet's non-empty
    rows, which includes every value at 1% or more. Counts come from a
    distributed group-by whose partial aggregation bounds the shuffle by the
    number of distinct values per task, so they are exact at any scale; the
    facet totals come from the same counts.
    """
    counts = _facet_values(fact).groupBy("facet", "value").agg(
        F.count(F.lit(1)).alias("est_count"))
    totals = counts.groupBy("facet").agg(F.sum("est_count").alias("_n"))
    return (counts.join(F.broadcast(totals), "facet")
            .where(F.col("est_count") >= F.col("_n") * F.lit(min_share))
            .select("facet", "value", "est_count"))


def dim_sector(fact: DataFrame) -> DataFrame:
    """Fact rows per (sector code, sector name) for rows with a code, largest first."""
    return (fact.where(F.col("sector").isNotNull())
            .groupBy("sector", "sector_description")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col("row_count").desc()))


def dim_geo(fact: DataFrame) -> DataFrame:
    """Fact rows per (country, region, macro region), nulls kept, largest first."""
    return (fact.groupBy("country", "region", "region_macro")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col("row_count").desc()))
