"""Display-ready project report: formatted money, counts and shortened titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.text import count_display, money_display
from grantlens.schema import METRICS

TITLE_MAX_CHARS = 80


def project_report(projects: DataFrame, metric: str = "disbursements") -> DataFrame:
    """One display row per project for the chosen metric's estimate."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    est = ("usd_commitment_project_est" if metric == "commitments"
           else "usd_disbursements_project_est")
    title = F.col("grant_recipient_project_title")
    title_display = (
        F.when(title.isNull(), F.lit("Untitled project"))
        .when(F.length(title) > TITLE_MAX_CHARS,
              F.concat(F.substring(title, 1, TITLE_MAX_CHARS - 1), F.lit("...")))
        .otherwise(title))
    return projects.select(
        "project_key",
        money_display(F.col(est)).alias("amount_display"),
        count_display(F.col("sector_row_count")).alias("sector_rows_display"),
        title_display.alias("title_display"),
    )
