"""Project rollup and the filter-rows, measure-whole-projects rule.

A source row is one sector of a project, and projects often repeat their
amount on every sector row. ``project_amounts`` estimates one amount per
project: the single repeated value when all of a project's amounts agree,
otherwise their sum. ``matching_projects`` keeps whole projects that own at
least one row passing a filter, so the full project amount counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.filters import Filter
from grantlens.schema import PROJECT_ATTRIBUTES, PROJECT_COLUMNS, RULE_DEDUP, RULE_SUM


def _first_value(column: str, order_by: str) -> Column:
    """First non-null value of ``column`` in ``order_by`` order ('' counts as a value)."""
    c = F.col(column)
    return F.min_by(c, F.when(c.isNotNull(), F.col(order_by)))


def _estimate(value_count: Column, max_: Column, sum_: Column) -> Column:
    """The repeated amount once when amounts agree, else the sum; null reads 0."""
    return F.when(value_count <= 1, F.coalesce(max_, F.lit(0.0))).otherwise(
        F.coalesce(sum_, F.lit(0.0)))


def project_amounts(fact: DataFrame, order_by: str = "activity_sector_id") -> DataFrame:
    """One row per ``project_key`` with representative attributes and amount estimates.

    Two aggregations on ``project_key``, joined back on it:

    * attributes, row count, maxima and sums, all combining partially on the map
      side (string first-values need a sort-based aggregate);
    * the three exact distinct counts over just the key and three narrow columns,
      which Spark plans as hash aggregations on (key, value) first, so a project
      with very many rows is spread over many tasks instead of gathered into one.

    Both come out hash-partitioned by ``project_key``, so the join adds no
    shuffle. ``order_by`` decides which row's attributes represent the project;
    line position gives the same order as the row ids, so incremental builds pass
    ``line_no``.
    """
    d, c = F.col("usd_disbursements_defl"), F.col("usd_commitment_defl")
    attributes = fact.groupBy("project_key").agg(
        *[_first_value(src, order_by).alias(out) for src, out in PROJECT_ATTRIBUTES],
        F.count(F.lit(1)).alias("sector_row_count"),
        F.max(d).alias("max_disbursement"),
        F.sum(d).alias("sum_disbursement"),
        F.max(c).alias("max_commitment"),
        F.sum(c).alias("sum_commitment"),
    )
    distinct_counts = fact.groupBy("project_key").agg(
        F.count_distinct(F.col("sector_description")).alias("distinct_sector_count"),
        F.count_distinct(d).alias("disbursement_value_count"),
        F.count_distinct(c).alias("commitment_value_count"),
    )
    agg = attributes.join(distinct_counts, "project_key")
    return agg.withColumns({
        "usd_disbursements_project_est": _estimate(
            F.col("disbursement_value_count"), F.col("max_disbursement"),
            F.col("sum_disbursement")),
        "usd_commitment_project_est": _estimate(
            F.col("commitment_value_count"), F.col("max_commitment"),
            F.col("sum_commitment")),
        "amount_rule": F.when(F.col("disbursement_value_count") <= 1, F.lit(RULE_DEDUP))
        .otherwise(F.lit(RULE_SUM)),
    }).select(*PROJECT_COLUMNS)


def matching_sector_rows(fact: DataFrame, f: Filter) -> DataFrame:
    """Fact rows passing every part of ``f`` on the same row."""
    out = fact
    for p in f.row_predicates():
        out = out.where(p)
    return out


def matching_projects(fact: DataFrame, projects: DataFrame, f: Filter) -> DataFrame:
    """Whole projects owning at least one fact row that passes ``f``.

    Written as a left-semi join to the qualifying keys, so a project appears once
    whatever number of its rows pass; adaptive execution broadcasts the key side
    when it turns out small and otherwise sort-merges on ``project_key``.
    """
    if f.is_unset():
        return projects
    keys = matching_sector_rows(fact, f).select("project_key")
    return projects.join(keys, "project_key", "left_semi")


def metric_column(f: Filter) -> str:
    """The project estimate column the filter's metric reads."""
    if f.metric_name == "commitments":
        return "usd_commitment_project_est"
    return "usd_disbursements_project_est"


def row_metric_column(f: Filter) -> str:
    """The raw sector-row amount column the filter's metric reads."""
    if f.metric_name == "commitments":
        return "usd_commitment_defl"
    return "usd_disbursements_defl"
