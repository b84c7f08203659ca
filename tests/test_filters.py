"""Filter semantics on small fact tables built here, including awkward rows.

Names, titles and amounts are invented for the test.
"""

import pytest

from grantlens.functions.filters import Filter
from grantlens.operators.projects import matching_projects, matching_sector_rows, project_amounts

from .helpers import fact_rows

ROWS = [
    dict(activity_sector_id=1, project_key="p1", organization_name="Alpha 100% Trust", year="2021",
         country="India", grant_recipient_project_title="Clean water", usd_disbursements_defl=1.0,
         gender_marker=1),
    dict(activity_sector_id=2, project_key="p1", organization_name="Alpha 100% Trust", year="2021",
         country="Kenya", project_description="path C:\\data\\x", usd_disbursements_defl=1.0,
         gender_marker=0),
    dict(activity_sector_id=3, project_key="p2", organization_name="Beta_Fund", year="2022",
         country="India", channel_reported_name="WATER board", usd_disbursements_defl=2.0),
    dict(activity_sector_id=4, project_key="p3", organization_name=None, year=None,
         country=None, usd_disbursements_defl=None, gender_marker=-1),
    dict(activity_sector_id=5, project_key="p4", organization_name="BetaXFund", year="2022",
         country=" India", usd_disbursements_defl=3.0, gender_marker=2),
]

CASES = [
    (Filter(), [1, 2, 3, 4, 5]),
    (Filter(recipient_countries=("India", "", None)), [1, 3]),
    (Filter(recipient_countries=("",)), [1, 2, 3, 4, 5]),
    (Filter(years=("2021",), recipient_countries=("Kenya",)), [2]),
    (Filter(gender=True), [1, 5]),
    (Filter(gender=False), [2, 3]),
    (Filter(search_text="water"), [1, 3]),
    (Filter(search_text="100%"), [1, 2]),
    (Filter(search_text="beta_fund"), [3, 5]),
    (Filter(search_text="C:\\data"), [2]),
    (Filter(search_text="a%t"), [1, 2, 3]),
    (Filter(search_text=""), [1, 2, 3, 4, 5]),
    (Filter(search_text="nowhere at all"), []),
    (Filter(organizations=("alpha 100% trust",)), []),
]


@pytest.fixture(scope="module")
def fact(spark):
    return fact_rows(spark, ROWS).cache()


@pytest.mark.parametrize("f, expected", CASES)
def test_row_filter(fact, f, expected):
    got = sorted(r[0] for r in matching_sector_rows(fact, f).select("activity_sector_id").collect())
    assert got == expected


def test_whole_projects_count_once(spark, fact):
    projects = project_amounts(fact)
    m = matching_projects(fact, projects, Filter(recipient_countries=("India", "Kenya")))
    rows = {r["project_key"]: r for r in m.collect()}
    assert sorted(rows) == ["p1", "p2"]
    assert rows["p1"]["usd_disbursements_project_est"] == 1.0
    assert rows["p1"]["sector_row_count"] == 2
