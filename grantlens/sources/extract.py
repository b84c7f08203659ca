"""Reading delivered grant extracts.

An extract is 32 untyped text columns plus the line position ``line_no``. It
arrives either as Parquet files or as a folder of CSV files whose values may
hold quoted line breaks. Every column is read as a string and typed later by
``operators.clean``; nothing is inferred from the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlens.functions.text import NULL_TOKENS, null_if_token
from grantlens.schema import EXTRACT_COLUMNS, EXTRACT_COLUMNS_RENAMED, RENAMED_HEADERS

# Delivery metadata that travels with each line when the source has it.
DELIVERY_COLUMNS = ["source_file", "received_at"]


def _require_columns(present: list[str], path: str) -> None:
    missing = [c for c in ["line_no", *EXTRACT_COLUMNS] if c not in present]
    if missing:
        raise ValueError(f"extract at {path} lacks required columns: {missing}")


def project_raw(df: DataFrame) -> DataFrame:
    """Rename the two capitalised headers, type line_no, drop unknown columns."""
    cols = [F.col("line_no").cast("long").alias("line_no")]
    cols += [F.col(src).cast("string").alias(RENAMED_HEADERS.get(src, src))
             for src in EXTRACT_COLUMNS]
    if "source_file" in df.columns:
        cols.append(F.col("source_file").cast("string").alias("source_file"))
    if "received_at" in df.columns:
        received = F.col("received_at")
        if isinstance(df.schema["received_at"].dataType, T.StringType):
            received = received.cast("timestamp_ntz")
        cols.append(received.alias("received_at"))
    return df.select(*cols)


def _csv_by_header(spark: SparkSession, path: str) -> list[DataFrame]:
    """The CSV files under ``path``, those with equal headers read together."""
    lines = (spark.read.text(path).where(F.col("_metadata.file_block_start") == 0)
             .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line")))
    headers = lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    files: dict[str, list[str]] = {}
    for row in headers.collect():
        files.setdefault(row["header"].rstrip("\r"), []).append(row["file"])
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "inferSchema": False,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "FAILFAST"}
    return [spark.read.options(**options).csv(same) for same in files.values()]


def read_raw_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The extract exactly as delivered: every cell as text, padding and tokens kept.

    ``fmt`` is ``parquet`` or ``csv``. CSV files need a header row each, whose columns may
    come in any order; quoted values may span lines. A missing path raises Spark's path error, a
    column missing from any file ``ValueError``.
    """
    if fmt == "parquet":
        parts = [spark.read.parquet(path)]
    elif fmt == "csv":
        parts = _csv_by_header(spark, path)
    else:
        raise ValueError(f"unsupported extract format {fmt!r}")
    if not parts:
        _require_columns([], path)
    for part in parts:
        _require_columns(part.columns, path)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(project_raw, parts))


def apply_null_tokens(raw: DataFrame, null_tokens=NULL_TOKENS) -> DataFrame:
    """Cells exactly equal to a null token (the empty cell included) become null."""
    return raw.withColumns({c: null_if_token(F.col(c), null_tokens)
                            for c in EXTRACT_COLUMNS_RENAMED})


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet",
                 null_tokens=NULL_TOKENS) -> DataFrame:
    """The extract with null tokens applied; padding is kept for the cleaning step."""
    return apply_null_tokens(read_raw_lines(spark, path, fmt), null_tokens)
