"""Every project's money shared out over its sectors and development goals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators.clean import goal_tokens

# Metric -> its amount on fact rows, and its distinct values and estimate on projects.
METRIC_COLUMNS = {
    "disbursements": ("usd_disbursements_defl", "disbursement_value_count", "usd_disbursements_project_est"),
    "commitments": ("usd_commitment_defl", "commitment_value_count", "usd_commitment_project_est"),
}


def funding_by_sector_and_goal(fact: DataFrame, projects: DataFrame) -> DataFrame:
    """Funding per year, sector and goal that adds up to the projects' own total.

    A repeated amount is divided among the rows that repeat it; differing amounts stay on their
    rows. A row's part is then divided equally among its distinct goals, or stays under a null goal.
    """
    rows = fact.select("project_key", "year", "sector_description", "sdg_focus", *[amount for amount, _, _ in METRIC_COLUMNS.values()])
    having = rows.groupBy("project_key").agg(*[
        F.count(amount).alias(f"_{metric}_rows") for metric, (amount, _, _) in METRIC_COLUMNS.items()])
    known = projects.select("project_key", *[c for _, count, estimate in METRIC_COLUMNS.values() for c in (count, estimate)])
    goals = F.array_distinct(goal_tokens(F.col("sdg_focus")))
    parts = (rows.join(having.join(known, "project_key"), "project_key")
             .withColumn("_goals", F.when(F.size(goals) > 0, goals).otherwise(F.array(F.lit(None).cast("string")))))

    def part(metric: str):
        amount, count, estimate = METRIC_COLUMNS[metric]
        whole = F.when(F.col(count) <= 1, F.col(estimate) / F.col(f"_{metric}_rows")).otherwise(F.col(amount))
        return (F.when(F.col(amount).isNotNull(), whole).otherwise(0.0) / F.size("_goals")).alias(metric)

    return (parts.select("project_key", "year", "sector_description", *[part(metric) for metric in METRIC_COLUMNS],
                         F.explode("_goals").alias("sdg_goal"))
            .groupBy("year", "sector_description", "sdg_goal")
            .agg(*[F.sum(metric).alias(metric) for metric in METRIC_COLUMNS], F.count_distinct("project_key").alias("projects")))
