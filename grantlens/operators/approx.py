"""Approximate reports for very large extracts.

Distinct counts use HyperLogLog++ sketches and percentiles use Greenwald-Khanna
summaries; both merge partial results from every task, so memory per group
stays fixed however many projects match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.filters import Filter
from grantlens.operators.projects import matching_projects, metric_column
from grantlens.schema import RULE_DEDUP, RULE_SUM

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
PERCENTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
# Percentile accuracy: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_summary_kpis(fact: DataFrame, projects: DataFrame, f: Filter) -> DataFrame:
    """``summary_kpis`` with the three distinct counts estimated by sketches."""
    m = matching_projects(fact, projects, f)
    return m.agg(
        F.coalesce(F.sum(metric_column(f)), F.lit(0.0)).alias("total_amount"),
        F.count(F.lit(1)).alias("project_count"),
        F.sum("sector_row_count").cast("long").alias("sector_row_count"),
        F.approx_count_distinct("organization_name", DISTINCT_RSD).alias("donor_count"),
        F.approx_count_distinct("country", DISTINCT_RSD).alias("recipient_count"),
        F.approx_count_distinct("sector_description_primary", DISTINCT_RSD)
        .alias("sector_count"),
        F.sum(F.when(F.col("amount_rule") == RULE_DEDUP, 1).otherwise(0)).cast("long")
        .alias("deduped_project_count"),
        F.sum(F.when(F.col("amount_rule") == RULE_SUM, 1).otherwise(0)).cast("long")
        .alias("summed_project_count"),
    ).withColumn("metric", F.lit(f.metric_name))


def project_amount_percentiles(fact: DataFrame, projects: DataFrame, f: Filter,
                               percentiles=PERCENTILES,
                               accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of the matching projects' amounts; no rows when none match."""
    m = matching_projects(fact, projects, f)
    ps = [float(p) for p in percentiles]
    agg = m.agg(
        F.count(F.lit(1)).alias("projects"),
        F.percentile_approx(F.col(metric_column(f)), ps, accuracy).alias("_values"),
    ).where(F.col("projects") > 0)
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("percentile"),
                         F.col("_values").alias("amount"))
    return (agg.select("projects", F.explode(pairs).alias("_p"))
            .select(F.col("_p.percentile").alias("percentile"), "projects",
                    F.col("_p.amount").alias("amount")))
