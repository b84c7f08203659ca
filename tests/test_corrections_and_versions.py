"""Corrections of lines, differences between versions and yearly revisions. All lines are invented for the tests."""

import pytest
from pyspark.sql import functions as F

from grantlens.operators.clean import fact_table
from grantlens.operators.projects import project_amounts
from grantlens.operators.revisions import year_total_revisions
from grantlens.sources.extract import apply_null_tokens, project_raw, read_raw_lines
from grantlens.schema import EXTRACT_COLUMNS

from .helpers import norm

CORRECTIONS = "correction_id long, line_no long, column_name string, new_value string, corrected_at timestamp_ntz"


def lines_of(spark, rows):
    names = ["line_no", *EXTRACT_COLUMNS]
    return project_raw(spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows],
                                             "line_no long, " + ", ".join(f"`{c}` string" for c in EXTRACT_COLUMNS)))


def test_revisions_equal_a_rebuild_at_every_snapshot(spark, small_dir):
    lines = read_raw_lines(spark, f"{small_dir}/grant_rows.parquet").cache()
    found = {(r.snapshot_at, r.year): r for r in year_total_revisions(lines).collect()}
    snapshots, earlier = sorted({at for at, _ in found}), {}
    ends = lines.agg(F.min("received_at").alias("a"), F.max("received_at").alias("z")).first()
    assert snapshots[0] > ends.a and snapshots[-1] > ends.z >= snapshots[-2]
    for at in snapshots:
        projects = project_amounts(fact_table(apply_null_tokens(lines.where(F.col("received_at") < F.lit(at)))))
        now = {r.year: r for r in projects.groupBy("year").agg(
            F.count("*").alias("n"), F.sum("usd_disbursements_project_est").alias("d"),
            F.sum("usd_commitment_project_est").alias("c")).collect()}
        assert {year for when, year in found if when == at} == now.keys()
        for year, r in now.items():
            row = found[at, year]
            assert (row.projects, norm(row.disbursements), norm(row.commitments)) == (r.n, norm(r.d), norm(r.c))
            change = r.d - earlier[year].d if year in earlier else None
            assert row.disbursements_change == (None if change is None else pytest.approx(change, abs=2e-6))
        earlier = now
