"""Filtered reports over the fact and project tables.

Every report takes the fact table, the project table and a ``Filter``. Headline
figures use whole projects (``matching_projects``); ``rank_sector_rows`` uses the
passing sector rows as they are. Rankings sort by the amount rounded to six
places, then by their group keys, so ties always break the same way and
floating-point noise from partial sums cannot reorder them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.filters import Filter
from grantlens.operators.projects import (
    matching_projects,
    matching_sector_rows,
    metric_column,
    row_metric_column,
)
from grantlens.schema import GROUP_BY_COLUMNS, PROJECT_GROUP_COLUMN, RULE_DEDUP, RULE_SUM

GEOGRAPHY_CAP = 250


def check_group_by(group_by: str) -> str:
    if group_by not in GROUP_BY_COLUMNS:
        raise ValueError(f"group_by must be one of {GROUP_BY_COLUMNS}, got {group_by!r}")
    return group_by


def check_limit(limit: int, low: int = 1, high: int = 100) -> int:
    if not isinstance(limit, int) or not low <= limit <= high:
        raise ValueError(f"limit must be an integer from {low} to {high}, got {limit!r}")
    return limit


def _amount(f: Filter) -> Column:
    return F.coalesce(F.sum(F.col(metric_column(f))), F.lit(0.0))


def _ranked(amount: str = "amount") -> Column:
    return F.round(F.col(amount), 6).desc()


def summary_kpis(fact: DataFrame, projects: DataFrame, f: Filter) -> DataFrame:
    """One row of headline figures over the matching projects.

    With no match the total and the four counts are 0 and the row sum and the two
    rule counts are null, as a plain SQL aggregate over no rows gives them.
    """
    return summary_of(matching_projects(fact, projects, f), f)


def summary_of(m: DataFrame, f: Filter) -> DataFrame:
    """``summary_kpis`` over already matched projects."""
    return m.agg(
        _amount(f).alias("total_amount"),
        F.count(F.lit(1)).alias("project_count"),
        F.sum("sector_row_count").cast("long").alias("sector_row_count"),
        F.count_distinct("organization_name").alias("donor_count"),
        F.count_distinct("country").alias("recipient_count"),
        F.count_distinct("sector_description_primary").alias("sector_count"),
        F.sum(F.when(F.col("amount_rule") == RULE_DEDUP, 1).otherwise(0)).cast("long")
        .alias("deduped_project_count"),
        F.sum(F.when(F.col("amount_rule") == RULE_SUM, 1).otherwise(0)).cast("long")
        .alias("summed_project_count"),
    ).withColumn("metric", F.lit(f.metric_name))


def year_series(fact: DataFrame, projects: DataFrame, f: Filter) -> DataFrame:
    """Project-level amount per year, ascending, null year last, no gap filling."""
    return year_series_of(matching_projects(fact, projects, f), f)


def year_series_of(m: DataFrame, f: Filter) -> DataFrame:
    """``year_series`` over already matched projects."""
    return (m.groupBy("year").agg(_amount(f).alias("amount"))
            .orderBy(F.col("year").asc_nulls_last()))


def grouped_amounts(matched: DataFrame, f: Filter, group_by: str) -> DataFrame:
    """(label, amount, project_count) of matching projects per project group value."""
    column = PROJECT_GROUP_COLUMN[check_group_by(group_by)]
    return matched.groupBy(F.col(column).alias("label")).agg(
        _amount(f).alias("amount"), F.count(F.lit(1)).alias("project_count"))


def trends(fact: DataFrame, projects: DataFrame, f: Filter, group_by: str = "year",
           limit: int = 15) -> DataFrame:
    """Amount and project count per label, in label order (nulls last), first ``limit``."""
    check_limit(limit)
    g = grouped_amounts(matching_projects(fact, projects, f), f, group_by)
    return g.orderBy(F.col("label").asc_nulls_last()).limit(limit)


def rank_projects(fact: DataFrame, projects: DataFrame, f: Filter,
                  group_by: str = "organization_name", limit: int = 15) -> DataFrame:
    """Top labels by whole-project amount; null and '' labels are dropped."""
    return rank_projects_of(matching_projects(fact, projects, f), f, group_by, limit)


def rank_projects_of(m: DataFrame, f: Filter, group_by: str = "organization_name",
                     limit: int = 15) -> DataFrame:
    """``rank_projects`` over already matched projects."""
    check_limit(limit)
    column = PROJECT_GROUP_COLUMN[check_group_by(group_by)]
    m = m.where(F.col(column).isNotNull() & (F.col(column) != ""))
    g = grouped_amounts(m, f, group_by)
    return g.orderBy(_ranked(), F.col("label").asc()).limit(limit)


def rank_sector_rows(fact: DataFrame, f: Filter, group_by: str = "sector_description",
                     limit: int = 15) -> DataFrame:
    """Top labels by raw sector-row amount over passing rows, with row and project counts."""
    check_limit(limit)
    column = check_group_by(group_by)
    rows = matching_sector_rows(fact, f).where(
        F.col(column).isNotNull() & (F.col(column) != ""))
    g = rows.groupBy(F.col(column).alias("label")).agg(
        F.coalesce(F.sum(row_metric_column(f)), F.lit(0.0)).alias("amount"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("project_key").alias("project_count"),
    )
    return g.orderBy(_ranked(), F.col("label").asc()).limit(limit)


def uses_sector_rows(group_by: str | None, grain: str | None) -> bool:
    """Rankings read raw sector rows for sector grain or when grouping by a sector column."""
    return grain == "sector" or group_by in ("sector_description", "subsector_description")


def geography(fact: DataFrame, projects: DataFrame, f: Filter,
              cap: int = GEOGRAPHY_CAP) -> DataFrame:
    """Amount per (country, region, region_macro) of matching projects, top ``cap``."""
    return geography_of(matching_projects(fact, projects, f), f, cap)


def geography_of(m: DataFrame, f: Filter, cap: int = GEOGRAPHY_CAP) -> DataFrame:
    """``geography`` over already matched projects."""
    m = m.where(F.col("country").isNotNull() & (F.col("country") != ""))
    g = m.groupBy("country", "region", "region_macro").agg(
        _amount(f).alias("amount"), F.count(F.lit(1)).alias("project_count"))
    return g.orderBy(
        _ranked(), F.col("country").asc_nulls_last(), F.col("region").asc_nulls_last(),
        F.col("region_macro").asc_nulls_last(),
    ).limit(cap)


def selectable_geography(fact: DataFrame, projects: DataFrame, f: Filter) -> DataFrame:
    """``geography`` with the recipient-country list cleared."""
    return geography(fact, projects, f.with_changes(recipient_countries=()))


PROJECT_LIST_COLUMNS = [
    "project_key", "year", "organization_name", "donor_country", "country", "region",
    "region_macro", "grant_recipient_project_title", "project_description",
    "sector_description_primary", "subsector_description_primary",
]


def project_list(fact: DataFrame, projects: DataFrame, f: Filter) -> DataFrame:
    """Matching projects with the list columns and their ``amount``, unordered."""
    return project_list_of(matching_projects(fact, projects, f), f)


def project_list_of(m: DataFrame, f: Filter) -> DataFrame:
    """``project_list`` over already matched projects."""
    return m.select(
        *PROJECT_LIST_COLUMNS,
        F.col(metric_column(f)).alias("amount"),
        "sector_row_count", "amount_rule",
    )


def project_order() -> list[Column]:
    return [_ranked(), F.col("project_key").asc()]


def project_search(fact: DataFrame, projects: DataFrame, f: Filter, limit: int = 25,
                   offset: int = 0) -> DataFrame:
    """One page of matching projects, largest amount first, then by key."""
    return project_search_of(matching_projects(fact, projects, f), f, limit, offset)


def project_search_of(m: DataFrame, f: Filter, limit: int = 25, offset: int = 0) -> DataFrame:
    """``project_search`` over already matched projects."""
    check_limit(limit)
    if not isinstance(offset, int) or offset < 0:
        raise ValueError(f"offset must be a non-negative integer, got {offset!r}")
    ordered = project_list_of(m, f).orderBy(*project_order())
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def project_search_total(fact: DataFrame, projects: DataFrame, f: Filter) -> DataFrame:
    """Number of matching projects before paging."""
    return search_total_of(matching_projects(fact, projects, f))


def search_total_of(m: DataFrame) -> DataFrame:
    """``project_search_total`` over already matched projects."""
    return m.agg(F.count(F.lit(1)).alias("total"))


def donor_recipient_flows(fact: DataFrame, projects: DataFrame, f: Filter) -> DataFrame:
    """Project-level amount per (donor country, recipient country), every pair kept."""
    m = matching_projects(fact, projects, f)
    return m.groupBy("donor_country", "country").agg(
        _amount(f).alias("amount"), F.count(F.lit(1)).alias("project_count"))


def donor_year_over_year(fact: DataFrame, projects: DataFrame, f: Filter) -> DataFrame:
    """Each foundation's amount per four-digit year with the preceding year's amount.

    After grouping, an organization holds one row per year, so the window over
    an organization is small even for the largest foundation.
    """
    m = matching_projects(fact, projects, f).where(
        F.col("organization_name").isNotNull() & (F.col("organization_name") != "")
        & F.col("year").rlike("^[0-9]{4}$"))
    g = m.groupBy("organization_name", "year").agg(_amount(f).alias("amount"))
    w = Window.partitionBy("organization_name").orderBy(F.col("year").cast("int"))
    prev_year = F.lag(F.col("year").cast("int")).over(w)
    prev_amount = F.lag("amount").over(w)
    out = g.withColumn(
        "prev_amount",
        F.when(prev_year == F.col("year").cast("int") - 1, prev_amount))
    return out.withColumn("change", F.col("amount") - F.col("prev_amount")).select(
        "organization_name", "year", "amount", "prev_amount", "change")


def top_projects_per_donor(fact: DataFrame, projects: DataFrame, f: Filter,
                           k: int = 3) -> DataFrame:
    """Each foundation's ``k`` largest matching projects, ranked within the foundation.

    ``rank <= k`` with a literal ``k`` lets Spark keep only the top ``k`` per
    foundation on the map side before the shuffle, so a foundation owning a large
    share of projects never lands whole in one task.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    m = matching_projects(fact, projects, f).where(
        F.col("organization_name").isNotNull() & (F.col("organization_name") != ""))
    w = Window.partitionBy("organization_name").orderBy(
        F.round(F.col("amount"), 6).desc(), F.col("project_key").asc())
    return (m.select("organization_name", "project_key",
                     F.col(metric_column(f)).alias("amount"))
            .withColumn("rank", F.row_number().over(w).cast("long"))
            .where(F.col("rank") <= F.lit(k))
            .select("organization_name", "rank", "project_key", "amount"))


def dimension_totals(fact: DataFrame, projects: DataFrame, f: Filter) -> DataFrame:
    """Amount and project count for every value of all nine grouping columns at once.

    One scan of the matching projects, unpivoted to (dimension, label) pairs and
    aggregated together, instead of nine separate group-bys.
    """
    m = matching_projects(fact, projects, f)
    amount = F.col(metric_column(f))
    stacked = m.select(
        amount.alias("_amount"),
        F.explode(F.array(*[
            F.struct(F.lit(g).alias("dimension"), F.col(PROJECT_GROUP_COLUMN[g]).alias("label"))
            for g in GROUP_BY_COLUMNS
        ])).alias("_d"),
    ).select("_d.dimension", "_d.label", "_amount")
    return (stacked.where(F.col("label").isNotNull() & (F.col("label") != ""))
            .groupBy("dimension", "label")
            .agg(F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("amount"),
                 F.count(F.lit(1)).alias("project_count")))


def ranking_shares(fact: DataFrame, projects: DataFrame, f: Filter,
                   group_by: str = "organization_name", grain: str = "project",
                   limit: int = 15) -> DataFrame:
    """A ranking with 1-based ``rank`` and ``pct_of_leader`` (100 * amount / largest)."""
    if uses_sector_rows(group_by, grain):
        ranking = rank_sector_rows(fact, f, group_by, limit)
    else:
        ranking = rank_projects(fact, projects, f, group_by, limit)
    # The ranking is already cut to at most ``limit`` rows, so these windows are tiny.
    order = Window.orderBy(_ranked(), F.col("label").asc())
    whole = Window.partitionBy()
    top = F.max("amount").over(whole)
    return ranking.select(
        F.row_number().over(order).cast("long").alias("rank"),
        "label", "amount", "project_count",
        F.when(top > 0, F.lit(100.0) * F.col("amount") / top).alias("pct_of_leader"),
    )


def panel_leaders(fact: DataFrame, projects: DataFrame, f: Filter) -> DataFrame:
    """The leading foundation, recipient country and sector under ``f``, one row each."""
    donor = rank_projects(fact, projects, f, "organization_name", 1)
    recipient = rank_projects(fact, projects, f, "country", 1)
    sector = rank_sector_rows(fact, f, "sector_description", 1)
    parts = [
        donor.select(F.lit("donor").alias("panel"), "label", "amount"),
        recipient.select(F.lit("recipient").alias("panel"), "label", "amount"),
        sector.select(F.lit("sector").alias("panel"), "label", "amount"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
