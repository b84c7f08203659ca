"""CSV export of a project list, every value quoted.

Columns are Foundation, Recipient, Year, Sector, Project and Amount. Values
keep their padding and line breaks; quotes inside values are doubled; a null
is written as an empty quoted value. The export is a distributed, globally
sorted write: each task writes its own range of the order to its own file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_COLUMNS = [
    ("Foundation", "organization_name"),
    ("Recipient", "country"),
    ("Year", "year"),
    ("Sector", "sector_description_primary"),
    ("Project", "grant_recipient_project_title"),
    ("Amount", "amount"),
]

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_projects_csv(project_list: DataFrame, path: str) -> None:
    """Write a project list (``reports.project_list``) to CSV files in search order."""
    ordered = project_list.orderBy(F.round(F.col("amount"), 6).desc(),
                                   F.col("project_key").asc())
    out = ordered.select(*[
        F.coalesce(F.col(src).cast("string"), F.lit("")).alias(name)
        for name, src in EXPORT_COLUMNS
    ])
    (out.write.mode("errorifexists").options(**_CSV_OPTIONS)
     .option("quoteAll", "true").option("emptyValue", '""').csv(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Exported files read back as strings; empty values read as ''."""
    df = (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
          .schema(", ".join(f"{name} string" for name, _ in EXPORT_COLUMNS)).csv(path))
    return df.select(*[F.coalesce(F.col(name), F.lit("")).alias(name)
                       for name, _ in EXPORT_COLUMNS])
