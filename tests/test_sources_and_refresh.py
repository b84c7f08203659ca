"""Extract readers, warehouse publishing, change reports and replayed refresh batches.

Organizations, ids and amounts are made up for the test.
"""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from grantlens.operators.audits import assert_valid, validate_warehouse
from grantlens.operators.changes import refresh_change_report
from grantlens.operators.clean import fact_table
from grantlens.operators.projects import project_amounts
from grantlens.schema import EXTRACT_COLUMNS, FACT
from grantlens.sources.extract import apply_null_tokens, project_raw, read_extract
from grantlens.sources import warehouse as warehouse_tables
from grantlens.sources.warehouse import build_warehouse, current_warehouse, ensure_warehouse, open_warehouse


def _csv(folder, header, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(f'"{h}"' for h in header) + "\n")
        for r in rows:
            fh.write(",".join('"' + v.replace('"', '""') + '"' for v in r) + "\n")


def test_csv_keeps_line_breaks_padding_and_applies_tokens(spark):
    folder = tempfile.mkdtemp(prefix="grantlens-csv-")
    header = ["line_no", *EXTRACT_COLUMNS, "extra"]
    row = ["7"] + ["" for _ in EXTRACT_COLUMNS] + ["x"]
    row[1 + EXTRACT_COLUMNS.index("project_description")] = 'two\nlines, "quoted"'
    row[1 + EXTRACT_COLUMNS.index("organization_name")] = "  Padded Fund "
    row[1 + EXTRACT_COLUMNS.index("row_id")] = "NA"
    row[1 + EXTRACT_COLUMNS.index("Donor_country")] = "Norway"
    _csv(folder, header, [row])
    got = read_extract(spark, folder, fmt="csv").collect()
    assert len(got) == 1
    r = got[0]
    assert r.line_no == 7 and r.project_description == 'two\nlines, "quoted"'
    assert r.organization_name == "  Padded Fund " and r.row_id is None and r.year is None
    assert r.donor_country == "Norway" and "extra" not in r.asDict()


def test_missing_column_and_missing_path_fail(spark):
    folder = tempfile.mkdtemp(prefix="grantlens-csv-")
    header = ["line_no", *[c for c in EXTRACT_COLUMNS if c != "nutrition"]]
    _csv(folder, header, [["1"] + ["" for _ in header[1:]]])
    with pytest.raises(ValueError, match="nutrition"):
        read_extract(spark, folder, fmt="csv")
    with pytest.raises(AnalysisException):
        read_extract(spark, folder + "-absent", fmt="csv")


def _lines(spark, rows):
    names = ["line_no", *EXTRACT_COLUMNS, "received_at"]
    data = []
    for r in rows:
        d = {"line_no": r[0], "row_id": r[1], "organization_name": r[2], "year": r[3],
             "usd_disbursements_defl": r[4], "received_at": r[5], "country": "Kenya"}
        data.append(tuple(d.get(n) for n in names))
    schema = ", ".join(f"{n} {'long' if n == 'line_no' else 'timestamp' if n == 'received_at' else 'string'}"
                       for n in names)
    return spark.createDataFrame(data, schema)


EARLY, LATE = datetime(2022, 3, 1), datetime(2024, 1, 5)
LINES = [
    (1, "A", "Fund One", "2021", "5", EARLY),
    (2, "A", "Fund One", "2021", "5", EARLY),
    (3, "B", "Fund One", "2021", "2", EARLY),
    (4, "B", "Fund One", "2021", "3", LATE),
    (5, "C", "Fund Two", "2022", "1", LATE),
    (6, None, "Fund Two", "2022", "4", EARLY),
    (6, None, "Fund Two", "2022", "4", EARLY),
    (8, "D", "Fund Two", "2020-2023", "9", LATE),
    (9, "A", "Fund One", "2021", "5", LATE),
]


def test_change_report_matches_brute_force(spark):
    raw = apply_null_tokens(project_raw(_lines(spark, LINES)))
    report = {r.project_key: r for r in refresh_change_report(raw, datetime(2023, 7, 1)).collect()}
    old = {r.project_key: r for r in project_amounts(fact_table(
        raw.where(F.col("received_at") < F.lit(datetime(2023, 7, 1))))).collect()}
    new = {r.project_key: r for r in project_amounts(fact_table(raw)).collect()}
    expected = {}
    for k in set(old) | set(new):
        if k not in old:
            expected[k] = "added"
        elif k not in new:
            expected[k] = "removed"
        elif any(old[k][c] != new[k][c] for c in ("sector_row_count", "usd_disbursements_project_est",
                                                    "usd_commitment_project_est")):
            expected[k] = "changed"
    assert {k: r.change for k, r in report.items()} == expected
    assert set(expected.values()) == {"added", "changed", "removed"}


def test_publish_round_trip_and_latest_version(spark, small_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="grantlens-wh-"), "warehouse")
    first = build_warehouse(spark, f"{small_dir}/grant_rows.parquet", root).first()
    second = build_warehouse(spark, f"{small_dir}/grant_rows.parquet", root).first()
    assert first == second
    wh = open_warehouse(spark, root)
    assert wh.fact.schema == FACT
    assert wh.fact.count() == first.fact_rows
    assert_valid(validate_warehouse(wh.fact, wh.projects))
    assert dict(wh.fact.dtypes)["year"] == "string"


def test_validation_fails_a_broken_build(spark):
    fact = spark.createDataFrame([(1, "k1", "2020-2023")], "activity_sector_id long, project_key string, year string") \
        .withColumn("row_id", F.lit(None).cast("string"))
    projects = spark.createDataFrame([("k1", 1.0), ("k1", 2.0)],
                                     "project_key string, usd_disbursements_project_est double")
    with pytest.raises(AssertionError):
        assert_valid(validate_warehouse(fact, projects))


def test_null_tokens_are_a_parameter(spark):
    folder = tempfile.mkdtemp(prefix="grantlens-csv-")
    header = ["line_no", *EXTRACT_COLUMNS]
    row = ["1"] + ["" for _ in EXTRACT_COLUMNS]
    row[1 + EXTRACT_COLUMNS.index("row_id")] = "NA"
    row[1 + EXTRACT_COLUMNS.index("year")] = "unknown"
    _csv(folder, header, [row])
    default = read_extract(spark, folder, fmt="csv").first()
    custom = read_extract(spark, folder, fmt="csv", null_tokens=["", "unknown"]).first()
    assert (default.row_id, default.year) == (None, "unknown")
    assert (custom.row_id, custom.year) == ("NA", None)


def test_a_warehouse_is_rebuilt_only_for_other_lines(spark):
    folder = tempfile.mkdtemp(prefix="grantlens-lasting-")
    extract, root = f"{folder}/extract.parquet", f"{folder}/warehouse"
    _lines(spark, LINES[:5]).write.parquet(extract)
    first = current_warehouse(spark, extract, root)
    assert current_warehouse(spark, extract, root).path == first.path
    # The same lines in other files and another order, then the same ones with a repeat.
    _lines(spark, LINES[:5][::-1]).repartition(3).write.mode("overwrite").parquet(extract)
    assert current_warehouse(spark, extract, root).path == first.path
    _lines(spark, LINES[4:5]).write.mode("append").parquet(extract)
    changed = current_warehouse(spark, extract, root)
    assert changed.path != first.path
    assert (first.fact.count(), changed.fact.count()) == (5, 6)


def test_an_interrupted_build_leaves_the_earlier_warehouse(spark, monkeypatch):
    root = os.path.join(tempfile.mkdtemp(prefix="grantlens-lasting-"), "warehouse")
    first, rebuilt = ensure_warehouse(spark, project_raw(_lines(spark, LINES[:3])), root)
    assert rebuilt

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(warehouse_tables, "write_projects", stop)
    with pytest.raises(OSError):
        ensure_warehouse(spark, project_raw(_lines(spark, LINES)), root)
    assert open_warehouse(spark, root).path == first.path
    assert open_warehouse(spark, root).fact.count() == 3
