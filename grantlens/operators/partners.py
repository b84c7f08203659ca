"""Reports that see through spelling: split projects, and how long foundations stay with a partner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.text import normal_name
from grantlens.operators.projects import _estimate


def _named(column: str):
    return F.col(column).isNotNull() & (F.col(column) != "")


def split_projects(projects: DataFrame) -> DataFrame:
    """Projects that fell apart because their rows spell the foundation differently.

    Projects sharing ``row_id``, year and the foundation's normal name are put together.
    ``joined_amount`` is what they would be worth as one project: all their amounts agree if
    each has at most one value and the least of these equals the greatest. The project table
    holds all that this needs, so no sector row is read again.
    """
    largest = F.col("max_disbursement")
    agree = (F.max("disbursement_value_count") <= 1) & F.coalesce(F.min(largest) == F.max(largest), F.lit(True))
    return (projects.where(_named("row_id") & _named("organization_name"))
            .groupBy("row_id", "year", normal_name(F.col("organization_name")).alias("normal_name"))
            .agg(F.array_sort(F.collect_list("project_key")).alias("project_keys"),
                 F.sum("sector_row_count").cast("long").alias("sector_rows"),
                 F.sum("usd_disbursements_project_est").alias("separate_amount"),
                 _estimate(F.when(agree, 1).otherwise(2), F.max(largest), F.sum("sum_disbursement")).alias("joined_amount"))
            .where(F.size("project_keys") > 1)
            .withColumn("excess", F.round(F.col("separate_amount") - F.col("joined_amount"), 6)))


def partner_renewals(projects: DataFrame) -> DataFrame:
    """One row per foundation, partner and unbroken run of years with a project between them.

    Projects are summed by year first, so a pair's window holds one row a year, however many
    projects it has. ``years_since_last`` counts from the end of the pair's previous run.
    """
    yearly = (projects.where(_named("organization_name") & _named("channel_reported_name") & F.col("year").rlike(r"\A[0-9]{4}\z"))
              .groupBy(normal_name(F.col("organization_name")).alias("organization"),
                       normal_name(F.col("channel_reported_name")).alias("partner"), F.col("year").cast("long").alias("year"))
              .agg(F.count(F.lit(1)).alias("projects"), F.sum("usd_disbursements_project_est").alias("disbursements")))
    by_year = Window.partitionBy("organization", "partner").orderBy("year")
    runs = (yearly.withColumn("_run", F.col("year") - F.row_number().over(by_year))
            .groupBy("organization", "partner", "_run")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.sum("projects").cast("long").alias("projects"), F.sum("disbursements").alias("disbursements")))
    before = F.lag("last_year").over(Window.partitionBy("organization", "partner").orderBy("first_year"))
    return runs.withColumn("years_since_last", F.col("first_year") - before).drop("_run")
