"""Display formatting and the quoted CSV export round trip.

Titles and names, including the quotes, line breaks and padding, are made up.
"""

import glob
import tempfile

import pytest

from grantlens.operators.display import project_report
from grantlens.sources.export import export_projects_csv, read_export


@pytest.fixture(scope="module")
def projects(spark):
    rows = [
        ("k1", 123.456, 0.0, 116561, None, "Alpha", "India", "2021", "Health"),
        ("k2", 1400.0, 2.0, 3, "x" * 81, ' "Quoted" , name ', "Kenya", "2022", None),
        ("k3", -5.0, 0.0, 1, "", "Line\nbreak", None, None, "Education"),
        ("k4", None, 1.0, None, "y" * 80, None, "Peru", "2023", "Health"),
    ]
    return spark.createDataFrame(rows, (
        "project_key string, usd_disbursements_project_est double, "
        "usd_commitment_project_est double, sector_row_count long, "
        "grant_recipient_project_title string, organization_name string, country string, "
        "year string, sector_description_primary string"))


def test_project_report(projects):
    got = {r["project_key"]: tuple(r)[1:] for r in project_report(projects).collect()}
    assert got["k1"] == ("$123.5M", "116,561", "Untitled project")
    assert got["k2"] == ("$1.4B", "3", "x" * 79 + "...")
    assert got["k3"] == ("$-5.0M", "1", "")
    assert got["k4"] == ("$0.0M", "0", "y" * 80)
    assert project_report(projects, "commitments").where("project_key = 'k2'").first()[1] == "$2.0M"


def test_csv_round_trip(spark, projects):
    listed = projects.withColumnRenamed("usd_disbursements_project_est", "amount")
    folder = tempfile.mkdtemp(prefix="grantlens-export-") + "/out"
    export_projects_csv(listed, folder)
    back = {r["Foundation"]: r for r in read_export(spark, folder).collect()}
    assert len(back) == 4
    k2 = back[' "Quoted" , name ']
    assert k2["Project"] == "x" * 81 and k2["Sector"] == ""
    assert float(k2["Amount"]) == 1400.0
    k3 = back["Line\nbreak"]
    assert k3["Project"] == "" and k3["Recipient"] == "" and k3["Year"] == ""
    assert back[""]["Amount"] == "" and back["Alpha"]["Project"] == ""
    raw = "".join(open(p).read() for p in glob.glob(folder + "/*.csv"))
    assert '" ""Quoted"" , name "' in raw
    assert raw.splitlines()[0] == '"Foundation","Recipient","Year","Sector","Project","Amount"'
