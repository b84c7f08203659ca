"""Answers of several runs in one store."""

import csv

import pytest
from grantlens.schema import EXTRACT_COLUMNS
from grantlens.sources.extract import read_raw_lines


@pytest.mark.parametrize("odd_first", [True, False])
def test_csv_files_are_read_by_their_own_headers(spark, tmp_path, odd_first):
    columns = ["line_no", *EXTRACT_COLUMNS]

    def write(name, header, line):
        with open(tmp_path / name, "w", newline="") as out:
            csv.writer(out).writerows([header, [str(line) if c == "line_no" else f"{c} {line}" for c in header]])

    names = ("a.csv", "b.csv") if odd_first else ("b.csv", "a.csv")
    write(names[0], ["extra", *reversed(columns)], 1)
    write(names[1], columns, 2)
    rows = {r.line_no: r for r in read_raw_lines(spark, str(tmp_path), "csv").collect()}
    assert sorted(rows) == [1, 2]
    assert all((r.country, r.region) == (f"country {i}", f"region {i}") for i, r in rows.items())
    write("c.csv", [c if c != "region" else "other" for c in columns], 3)
    with pytest.raises(ValueError, match="region"):
        read_raw_lines(spark, str(tmp_path), "csv")
