"""Publishing and reading the funding warehouse.

A warehouse is a folder of Parquet tables: ``fact`` (partitioned by ``year``),
``projects``, ``sdg_bridge``, ``dim_sector`` and ``dim_geo``. Each build writes
a complete new version beside the old ones and then appends one row to the
``_published`` log; readers open the latest logged version. A build that fails
half way is therefore never seen, and a rerun simply publishes a newer version.
The log also says which lines a version was built from, so later applications
open it without a rebuild for as long as the extract stays the same.
Nothing is deleted: old versions stay until the owner removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlens.operators.catalog import dim_geo, dim_sector
from grantlens.operators.clean import fact_table, sdg_bridge
from grantlens.operators.projects import project_amounts
from grantlens.schema import FACT, FACT_COLUMNS, PROJECT, PROJECT_COLUMNS
from grantlens.sources.extract import apply_null_tokens, read_raw_lines

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("lines", T.StringType()),
    T.StructField("files", T.StringType()),
])


@dataclass(frozen=True)
class Warehouse:
    """The published tables of one warehouse version."""

    path: str
    fact: DataFrame
    projects: DataFrame


def _fact_schema_year_last() -> T.StructType:
    fields = [f for f in FACT.fields if f.name != "year"]
    return T.StructType(fields + [T.StructField("year", T.StringType())])


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Fact table files read back under the declared schema (``year`` stays a string)."""
    return (spark.read.schema(_fact_schema_year_last()).parquet(path)
            .select(*FACT_COLUMNS))


def read_projects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROJECT).parquet(path).select(*PROJECT_COLUMNS)


def write_fact(fact: DataFrame, path: str) -> None:
    """Write the fact table partitioned by year, clustered by key inside each file."""
    (fact.sortWithinPartitions("year", "project_key")
     .write.mode("errorifexists").partitionBy("year").parquet(path))


def write_projects(projects: DataFrame, path: str) -> None:
    projects.sortWithinPartitions("project_key").write.mode("errorifexists").parquet(path)


def lines_digest(lines: DataFrame) -> str:
    """A digest of raw extract lines that ignores their order and files but not repeats."""
    cells = [c for name in lines.columns for c in (F.col(name), F.col(name).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(28,0)")) for seed in (1, 2)]
    return lines.agg(F.concat_ws("/", F.count(F.lit(1)), *sums).alias("digest")).first()["digest"]


def files_digest(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of an extract's files; their contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(28,0)")
    return files.agg(F.concat_ws("/", F.count(F.lit(1)), F.sum(each)).alias("digest")).first()["digest"]


def _log(spark: SparkSession, root: str, version: str, lines: str, files: str | None) -> None:
    row = spark.createDataFrame([(version, lines, files)], "version string, lines string, files string")
    (row.select("version", F.current_timestamp().alias("published_at"), "lines", "files")
     .coalesce(1).write.mode("append").parquet(f"{root}/_published"))


def publish_warehouse(spark: SparkSession, lines: DataFrame, root: str, digest: str | None = None,
                      files: str | None = None) -> Warehouse:
    """Build every warehouse table from raw extract lines and publish it under ``root``.

    ``digest`` is that of the lines where the caller has it; ``files`` that of their files.
    The fact table is written first and read back, so the project rollup and the
    derived tables start from stored files instead of recomputing the cleaning.
    """
    version = uuid.uuid4().hex
    base = f"{root}/{version}"
    write_fact(fact_table(apply_null_tokens(lines)), f"{base}/fact")
    fact = read_fact(spark, f"{base}/fact")
    write_projects(project_amounts(fact), f"{base}/projects")
    sdg_bridge(fact).write.mode("errorifexists").parquet(f"{base}/sdg_bridge")
    dim_sector(fact).write.mode("errorifexists").parquet(f"{base}/dim_sector")
    dim_geo(fact).write.mode("errorifexists").parquet(f"{base}/dim_geo")
    _log(spark, root, version, digest or lines_digest(lines), files)
    return Warehouse(base, fact, read_projects(spark, f"{base}/projects"))


def latest_entry(spark: SparkSession, root: str) -> Row | None:
    """The last entry of the log under ``root``; none if nothing has been published there."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/_published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.col("published_at").desc(), F.col("version").desc()).first()


def _open_version(spark: SparkSession, root: str, version: str) -> Warehouse:
    base = f"{root}/{version}"
    return Warehouse(base, read_fact(spark, f"{base}/fact"), read_projects(spark, f"{base}/projects"))


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The latest published warehouse under ``root``."""
    entry = latest_entry(spark, root)
    if entry is None:
        raise FileNotFoundError(f"no warehouse has been published under {root}")
    return _open_version(spark, root, entry["version"])


def ensure_warehouse(spark: SparkSession, lines: DataFrame, root: str,
                     files: str | None = None) -> tuple[Warehouse, bool]:
    """The warehouse of these raw lines, and whether it had to be built.

    It is opened if the latest version under ``root`` was built from equal lines.
    """
    entry, digest = latest_entry(spark, root), lines_digest(lines)
    if entry is None or entry["lines"] != digest:
        return publish_warehouse(spark, lines, root, digest, files), True
    if files and entry["files"] != files:
        _log(spark, root, entry["version"], digest, files)
    return _open_version(spark, root, entry["version"]), False


def current_warehouse(spark: SparkSession, extract_path: str, root: str, fmt: str = "parquet") -> Warehouse:
    """The warehouse of an extract's present files, built only if their lines have changed.

    While the files are those of the last build, none of them is read.
    """
    files, entry = files_digest(spark, extract_path), latest_entry(spark, root)
    if entry is not None and entry["files"] == files:
        return _open_version(spark, root, entry["version"])
    return ensure_warehouse(spark, read_raw_lines(spark, extract_path, fmt), root, files)[0]


def build_warehouse(spark: SparkSession, extract_path: str, root: str,
                    fmt: str = "parquet") -> DataFrame:
    """Read an extract, publish a new warehouse version and return its headline row.

    ``fact_rows``: fact rows; ``project_keys``: distinct keys among them;
    ``project_safe_disbursements``: sum of project disbursement estimates, 0 when empty.
    """
    files = files_digest(spark, extract_path)
    return headline(publish_warehouse(spark, read_raw_lines(spark, extract_path, fmt), root, files=files))


def headline(wh: Warehouse) -> DataFrame:
    facts = wh.fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("project_key").alias("project_keys"))
    totals = wh.projects.agg(
        F.coalesce(F.sum("usd_disbursements_project_est"), F.lit(0.0))
        .alias("project_safe_disbursements"))
    return facts.select(
        "fact_rows", "project_keys",
        totals.select("project_safe_disbursements").scalar().alias(
            "project_safe_disbursements"))
