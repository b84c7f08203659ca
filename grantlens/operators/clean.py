"""From the raw extract to the typed, sector-level fact table.

The steps run in this order: number the lines, strip text, drop range-year
lines, parse amounts and markers, hash the project key, project the fixed 35
columns. Numbering comes first so dropped lines leave gaps in the ids.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.ranges import part_number, quantile_bounds
from grantlens.functions.text import parse_amount, parse_whole_number, strip
from grantlens.schema import (
    AMOUNT_COLUMNS,
    FACT_COLUMNS,
    MARKER_COLUMNS,
    RANGE_YEAR_LABELS,
    TEXT_COLUMNS,
)

# Lines per numbering bucket. Each bucket is sorted inside one task.
ROWS_PER_BUCKET = 1 << 20
# Upper bound on numbering buckets, which bounds their boundaries and the broadcast offset table.
MAX_BUCKETS = 1 << 12


def number_rows(raw: DataFrame, order_by: str = "line_no",
                rows_per_bucket: int = ROWS_PER_BUCKET,
                max_buckets: int = MAX_BUCKETS, min_buckets: int | None = None) -> DataFrame:
    """Add ``activity_sector_id`` (1..n in ``order_by`` order) and ``source_row_number``.

    A global ``row_number`` would pull every line into one task. Instead:

    1. the order key is cut into buckets of like size at its approximate quantiles,
       so far-out keys don't crowd the others into one bucket, and each bucket
       numbers its lines inside its own task. This is the only shuffle of whole lines;
    2. each bucket's start offset comes from the bucket totals (at most
       ``max_buckets`` rows), which are broadcast back;
    3. only if one key is so frequent that it overfills its bucket, identical lines
       are first collapsed into one row with a copy count, on the map side, and
       every copy gets its own id at the end.

    Lines with equal order keys are ordered by a hash of their cells. There are at least
    ``min_buckets`` buckets (default: the shuffle partition count) so that small
    inputs are still numbered in parallel.
    """
    if min_buckets is None:
        min_buckets = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = raw.columns
    key = F.col(order_by)
    # Boundaries and bucket totals come from the order key alone (one-column scans).
    buckets = min(max_buckets, max(1, min_buckets, -(-raw.count() // rows_per_bucket)))
    bucket = part_number(key, quantile_bounds(raw, order_by, buckets)).alias("_bucket")

    totals = sorted(raw.select(bucket).groupBy("_bucket").count().collect())
    starts = accumulate((n for _, n in totals), initial=0)
    offsets = raw.sparkSession.createDataFrame(
        [(number, start) for (number, _), start in zip(totals, starts)], "_bucket int, _offset long")

    if max((n for _, n in totals), default=0) > 2 * rows_per_bucket:
        lines = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    else:
        lines = raw.withColumn("_copies", F.lit(1).cast("long"))
    running = F.sum("_copies").over(
        Window.partitionBy("_bucket").orderBy(key, F.xxhash64(*columns))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = lines.select("*", bucket).withColumn("_last", running).join(F.broadcast(offsets), "_bucket")
    first = F.col("_offset") + F.col("_last") - F.col("_copies") + 1
    last = F.col("_offset") + F.col("_last")
    ids = F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("activity_sector_id")
    return (numbered.select(*columns, ids)
            .withColumn("source_row_number", F.col("activity_sector_id") + 1))


def clean_text(df: DataFrame) -> DataFrame:
    """Strip Unicode white space from the 23 text columns; a blank year becomes null."""
    out = df.withColumns({c: strip(F.col(c).cast("string")) for c in TEXT_COLUMNS})
    return out.withColumn("year", F.when(F.col("year") != "", F.col("year")))


def drop_aggregate_periods(df: DataFrame, labels=RANGE_YEAR_LABELS) -> DataFrame:
    """Drop lines whose year is a multi-year range label; null years stay."""
    return df.where(F.col("year").isNull() | ~F.col("year").isin(list(labels)))


def coerce_amounts(df: DataFrame) -> DataFrame:
    """Parse the two amounts; junk and non-finite text become null."""
    return df.withColumns({c: parse_amount(strip(F.col(c))) for c in AMOUNT_COLUMNS})


def coerce_markers(df: DataFrame) -> DataFrame:
    """Parse the seven policy markers as whole numbers; anything else is null."""
    return df.withColumns({c: parse_whole_number(strip(F.col(c))) for c in MARKER_COLUMNS})


def project_identity(row_id: Column, source_row_number: Column) -> Column:
    """The id part of a project's identity: ``row_id``, or ``missing:<n>`` when blank."""
    return F.when(row_id.isNotNull() & (row_id != ""), row_id).otherwise(
        F.concat(F.lit("missing:"), source_row_number.cast("string")))


def project_key_column(row_id: Column, source_row_number: Column,
                       organization: Column, year: Column, length: int = 16) -> Column:
    """First ``length`` hex digits of SHA-1 over ``id|organization|year`` (nulls as '')."""
    joined = F.concat_ws(
        "|",
        project_identity(row_id, source_row_number),
        F.coalesce(organization, F.lit("")),
        F.coalesce(year, F.lit("")),
    )
    return F.substring(F.sha1(joined), 1, length)


def add_project_key(df: DataFrame, length: int = 16) -> DataFrame:
    return df.withColumn("project_key", project_key_column(
        F.col("row_id"), F.col("source_row_number"), F.col("organization_name"),
        F.col("year"), length))


def clean_lines(extract: DataFrame) -> DataFrame:
    """Typed, stripped lines without numbering (shared by batch and incremental builds)."""
    return coerce_markers(coerce_amounts(clean_text(extract)))


def fact_table(extract: DataFrame, key_length: int = 16) -> DataFrame:
    """The 35-column fact table from an extract with null tokens applied."""
    numbered = number_rows(extract)
    cleaned = drop_aggregate_periods(clean_lines(numbered))
    return add_project_key(cleaned, key_length).select(*FACT_COLUMNS)


def goal_tokens(sdg_focus: Column) -> Column:
    """The goals named in ``sdg_focus``: split on ';', trimmed, empties dropped; null gives none."""
    tokens = F.transform(F.split(F.coalesce(sdg_focus, F.lit("")), ";"), lambda t: F.trim(t, F.lit(" ")))
    return F.filter(tokens, lambda t: t != "")


def sdg_bridge(fact: DataFrame) -> DataFrame:
    """One row per goal token of a fact row."""
    return fact.select("activity_sector_id", "project_key", F.explode(goal_tokens(F.col("sdg_focus"))).alias("sdg_token"))
