"""What a later delivery changed in the project table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.times import cutoff_like
from grantlens.operators.clean import fact_table
from grantlens.operators.projects import project_amounts

# Amounts are compared after rounding to this many places, so summation order
# (which differs between two builds) cannot flag an unchanged project.
COMPARE_PLACES = 9


def refresh_change_report(extract: DataFrame, cutoff: datetime) -> DataFrame:
    """Projects added, removed or changed by extract lines received at or after ``cutoff``.

    The old table is built from lines received before the cutoff (a UTC wall-clock
    time), the new one from all lines; they are compared on row count and both
    project estimates.
    """
    before = extract.where(F.col("received_at") < cutoff_like(extract, "received_at", cutoff))
    cols = ["project_key", "sector_row_count", "usd_disbursements_project_est",
            "usd_commitment_project_est"]
    old = project_amounts(fact_table(before)).select(
        *[F.col(c).alias("old_" + c if c != "project_key" else c) for c in cols])
    new = project_amounts(fact_table(extract)).select(
        *[F.col(c).alias("new_" + c if c != "project_key" else c) for c in cols])
    both = old.join(new, "project_key", "full_outer")

    def differs(c):
        a, b = F.col("old_" + c), F.col("new_" + c)
        if c != "sector_row_count":
            a, b = F.round(a, COMPARE_PLACES), F.round(b, COMPARE_PLACES)
        return ~a.eqNullSafe(b)

    change = (F.when(F.col("old_sector_row_count").isNull(), F.lit("added"))
              .when(F.col("new_sector_row_count").isNull(), F.lit("removed"))
              .when(differs("sector_row_count") | differs("usd_disbursements_project_est")
                    | differs("usd_commitment_project_est"), F.lit("changed")))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "project_key", "change",
        "old_sector_row_count", "new_sector_row_count",
        F.col("old_usd_disbursements_project_est").alias("old_disbursement_est"),
        F.col("new_usd_disbursements_project_est").alias("new_disbursement_est"),
        F.col("old_usd_commitment_project_est").alias("old_commitment_est"),
        F.col("new_usd_commitment_project_est").alias("new_commitment_est"),
    )
