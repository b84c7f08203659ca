"""Hand-worked cases of split projects, partner renewals and shared-out funding. Names are made up."""

import pytest

from grantlens.operators.partners import partner_renewals, split_projects
from grantlens.operators.projects import project_amounts
from grantlens.operators.shares import funding_by_sector_and_goal

from .helpers import fact_rows


def rows_with_keys(spark, rows):
    """Fact rows from (project_key, values) pairs."""
    return fact_rows(spark, [{"activity_sector_id": i, "project_key": key, **values} for i, (key, values) in enumerate(rows)])


def test_split_projects(spark):
    def row(key, row_id, organization, amount, year="2021"):
        return key, {"row_id": row_id, "organization_name": organization, "year": year, "usd_disbursements_defl": amount}
    fact = rows_with_keys(spark, [
        row("b", "1", "North Fund", 5.0), row("b", "1", "North Fund", 5.0), row("a", "1", "NORTH  fund", 5.0),
        row("c", "2", "North Fund", 2.0, None), row("d", "2", "north fund", 3.0, None), row("d", "2", "north fund", None, None),
        row("e", "3", "North Fund", None), row("f", "3", "North\tFund", None),
        row("g", "4", "North Fund", 1.0), row("h", "4", "North Fund", 1.0, "2022"), row("i", "4", "South Fund", 1.0),
        row("j", "", "North Fund", 1.0), row("k", "", "north fund", 1.0), row("l", "5", "", 1.0), row("m", "5", None, 1.0)])
    found = {r.row_id: tuple(r)[1:] for r in split_projects(project_amounts(fact)).collect()}
    assert found == {
        "1": ("2021", "north fund", ["a", "b"], 3, 10.0, 5.0, 5.0),
        "2": (None, "north fund", ["c", "d"], 3, 5.0, 5.0, 0.0),
        "3": ("2021", "north fund", ["e", "f"], 2, 0.0, 0.0, 0.0)}


def test_partner_renewals(spark):
    def row(key, year, partner="Well Builders", organization="North Fund", amount=1.0):
        return key, {"organization_name": organization, "channel_reported_name": partner, "year": year, "usd_disbursements_defl": amount}
    fact = rows_with_keys(spark, [
        row("a", "2020"), row("b", "2021", "WELL  builders"), row("c", "2021", organization="north fund", amount=None), row("d", "2023"),
        row("e", "2023", "Other"), row("f", None), row("g", "20-3"), row("h", "2022", ""), row("i", "2022", None), row("j", "2022", organization="")])
    found = sorted(map(tuple, partner_renewals(project_amounts(fact)).collect()))
    assert found == [("north fund", "other", 2023, 2023, 1, 1.0, None), ("north fund", "well builders", 2020, 2021, 3, 2.0, None),
                     ("north fund", "well builders", 2023, 2023, 1, 1.0, 2)]


def test_funding_by_sector_and_goal(spark):
    def row(key, sector, goals, paid, promised=None):
        return key, {"year": "2021", "sector_description": sector, "sdg_focus": goals, "usd_disbursements_defl": paid,
                     "usd_commitment_defl": promised}
    fact = rows_with_keys(spark, [
        row("a", "Health", ";3; 5;3;", 6.0), row("a", "Education", None, 6.0), row("a", None, " ; ", None),
        row("b", "Health", "3", 1.0, 4.0), row("b", "Health", "3", 2.0)])
    projects = project_amounts(fact)
    found = {(r.sector_description, r.sdg_goal): tuple(r)[3:] for r in funding_by_sector_and_goal(fact, projects).collect()}
    assert found == {("Health", "3"): (4.5, 4.0, 2), ("Health", "5"): (1.5, 0.0, 1), ("Education", None): (3.0, 0.0, 1),
                     (None, None): (0.0, 0.0, 1)}
    assert sum(x[0] for x in found.values()) == pytest.approx(sum(r.usd_disbursements_project_est for r in projects.collect()))
