"""Groups of identical extract lines, found without moving the other lines."""

from pyspark.sql import functions as F

from grantlens.operators.audits import exact_duplicate_lines
from grantlens.schema import EXTRACT_COLUMNS_RENAMED


def _lines(spark, rows):
    """Lines with made-up titles; a missing title and an empty one are different cells."""
    title = "grant_recipient_project_title"
    df = spark.createDataFrame(rows, f"line_no long, {title} string")
    return df.select("line_no", *[F.col(c) if c == title else F.lit("x").alias(c) for c in EXTRACT_COLUMNS_RENAMED])


def test_copies_are_grouped_by_their_full_cells(spark):
    rows = [(4, "a"), (2, "a"), (2, "a"), (5, None), (6, None), (7, ""), (8, "b")]
    got = exact_duplicate_lines(_lines(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [(2, 3, 2), (5, 2, 2)]


def test_only_lines_that_may_have_a_copy_are_shuffled(spark):
    plan = exact_duplicate_lines(_lines(spark, [(1, "a"), (2, "b")]))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
