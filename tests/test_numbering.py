"""Distributed line numbering equals a plain sort of the order key."""

import random

from pyspark.sql import functions as F

from grantlens.functions.ranges import part_number, quantile_bounds
from grantlens.operators.clean import number_rows


def test_numbering_matches_sort_across_buckets(spark):
    rng = random.Random(7)
    # Positions with gaps, a dense cluster and repeated positions (twin lines).
    keys = sorted(rng.sample(range(1, 100_000), 3000)) + list(range(50_000, 50_400)) + [77, 77, 77]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k, f"v{i}") for i, k in enumerate(keys)], "line_no long, v string")
    out = number_rows(df.repartition(5), rows_per_bucket=128).collect()
    ids = sorted(r["activity_sector_id"] for r in out)
    assert ids == list(range(1, len(keys) + 1))
    by_id = sorted(out, key=lambda r: r["activity_sector_id"])
    assert [r["line_no"] for r in by_id] == sorted(keys)
    assert all(r["source_row_number"] == r["activity_sector_id"] + 1 for r in out)


def test_numbering_single_line(spark):
    df = spark.createDataFrame([(5, "x")], "line_no long, v string")
    assert number_rows(df).first()["activity_sector_id"] == 1


def test_bucket_count_is_bounded(spark):
    df = spark.createDataFrame([(k,) for k in range(1, 2001)], "line_no long")
    out = number_rows(df, rows_per_bucket=1, max_buckets=16)
    assert sorted(r[0] for r in out.select("activity_sector_id").collect()) == list(range(1, 2001))


def test_many_copies_of_one_line(spark):
    """A line delivered thousands of times is numbered like any other set of copies."""
    rows = [(k, f"v{k}") for k in range(1, 201)] + [(100, "v100")] * 5000
    df = spark.createDataFrame(rows, "line_no long, v string").repartition(6)
    out = number_rows(df, rows_per_bucket=16).select("activity_sector_id", "line_no").collect()
    by_id = sorted(out)
    assert [r[0] for r in by_id] == list(range(1, len(rows) + 1))
    assert [r[1] for r in by_id] == sorted(k for k, _ in rows)


def test_far_out_line_leaves_buckets_even(spark):
    """One line far behind the others doesn't put these into a single bucket."""
    df = spark.createDataFrame([(k,) for k in [*range(1, 4001), 1 << 60]], "line_no long")
    bounds = quantile_bounds(df, "line_no", 8)
    sizes = [r["count"] for r in df.groupBy(part_number(F.col("line_no"), bounds)).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 4001 / 8
    out = number_rows(df, min_buckets=8).collect()
    assert sorted((r["activity_sector_id"], r["line_no"]) for r in out) == [*((k, k) for k in range(1, 4001)), (4001, 1 << 60)]


def test_lines_are_shuffled_once(spark):
    """Numbering moves whole lines between tasks only to bring them into their buckets."""
    df = spark.createDataFrame([(k, f"v{k}") for k in range(1, 201)], "line_no long, v string")
    plan = number_rows(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
