"""A ten-line extract worked out by hand: keys, the amount rule and filtered totals.

The organizations, amounts and codes are invented for the test.
"""

import pytest

from grantlens import jobs
from grantlens.functions.filters import Filter
from grantlens.operators import audits, catalog, reports
from grantlens.operators.clean import fact_table, sdg_bridge
from grantlens.operators.projects import project_amounts

from .helpers import fact_rows, raw_lines, rows_of

LINES = [
    # row_id, organization, year, country, sector, disbursement, commitment, mitigation, sdg
    ("A1", "Alpha Fund", "2021", "India", "Health", "10", None, "1", "3; 5"),
    ("A1", " Alpha Fund ", "2021", "India", "Education", "10", None, None, "4"),
    ("A2", "Alpha Fund", "2022", None, "Health", "5", "7", "0", None),
    ("A2", "Alpha Fund", "2022", "Kenya", "Education", "5", "7", "2", ";13;;"),
    ("A2", "Alpha Fund", "2022", "India", "Agriculture", "3", None, None, None),
    ("A1", "Beta Trust", "2021", "Viet Nam", "Health", "n/a", "4", None, None),
    (None, "Beta Trust", "2023", "Africa, regional", "Health", "2", None, None, None),
    (" ", "Beta Trust", "2023", "Africa, regional", "Health", "2", None, None, None),
    ("A9", "Gamma Org", "2020-2023", "India", "Health", "99", None, None, None),
    ("A3", "Gamma Org", "2023", "India", None, "-1", "1", None, None),
]


def extract(spark):
    keys = ["row_id", "organization_name", "year", "country", "sector_description",
            "usd_disbursements_defl", "usd_commitment_defl", "climate_change_mitigation",
            "sdg_focus"]
    return raw_lines(spark, [dict(zip(keys, line), line_no=i + 1) for i, line in enumerate(LINES)])


@pytest.fixture(scope="module")
def tables(spark):
    fact = fact_table(extract(spark)).cache()
    projects = project_amounts(fact).cache()
    return fact, projects


def test_range_year_line_is_dropped_and_ids_keep_gaps(tables):
    fact, _ = tables
    ids = sorted(r[0] for r in fact.select("activity_sector_id").collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 10]
    assert fact.where("year = '2020-2023'").count() == 0


def test_project_keys_and_estimates(tables):
    _, projects = tables
    got = {r["project_key"]: (r["sector_row_count"], r["country"],
                              r["usd_disbursements_project_est"],
                              r["usd_commitment_project_est"], r["amount_rule"])
           for r in projects.collect()}
    dedup, summed = "dedup_identical_sector_rows", "sum_varied_sector_rows"
    assert got == {
        "23eeb9055ec46010": (2, "India", 10.0, 0.0, dedup),
        "cfb1747715ffa96b": (3, "Kenya", 13.0, 7.0, summed),
        "c52ed2e6da2a5658": (1, "Viet Nam", 0.0, 4.0, dedup),
        "43f6d921155a2d28": (1, "Africa, regional", 2.0, 0.0, dedup),
        "77561881490d46b6": (1, "Africa, regional", 2.0, 0.0, dedup),
        "152c3b4d8b9e323a": (1, "India", -1.0, 1.0, dedup),
    }


def test_summary_without_filter(tables):
    fact, projects = tables
    r = reports.summary_kpis(fact, projects, Filter()).first()
    assert (r.total_amount, r.project_count, r.sector_row_count, r.donor_count,
            r.recipient_count, r.sector_count, r.deduped_project_count,
            r.summed_project_count, r.metric) == (26.0, 6, 9, 3, 4, 1, 5, 1, "disbursements")


def test_summary_commitments(tables):
    fact, projects = tables
    assert reports.summary_kpis(fact, projects, Filter(metric="commitments")).first()[0] == 12.0


def test_year_series(tables):
    fact, projects = tables
    assert rows_of(reports.year_series(fact, projects, Filter())) == [
        ("2021", 10.0), ("2022", 13.0), ("2023", 3.0)]


def test_rank_by_country_for_india_keeps_project_labels(tables):
    fact, projects = tables
    got = reports.rank_projects(fact, projects, Filter(recipient_countries=("India",)),
                                "country", 15).collect()
    assert [tuple(r) for r in got] == [("Kenya", 13.0, 1), ("India", 9.0, 2)]


def test_rank_sector_rows_adds_repeated_amounts(tables):
    fact, _ = tables
    got = reports.rank_sector_rows(fact, Filter(), "sector_description", 15).collect()
    assert [tuple(r) for r in got] == [("Health", 19.0, 5, 5), ("Education", 15.0, 2, 2),
                                       ("Agriculture", 3.0, 1, 1)]


@pytest.mark.parametrize("f, total, count", [
    (Filter(climate=True), 23.0, 2),
    (Filter(climate=False), 26.0, 6),
])
def test_marker_themes(tables, f, total, count):
    fact, projects = tables
    r = reports.summary_kpis(fact, projects, f).first()
    assert (r.total_amount, r.project_count) == (total, count)


def test_filters_apply_to_one_row_together(tables):
    fact, projects = tables
    f = Filter(recipient_countries=("India",), sectors=("Education",), climate=True)
    r = reports.summary_kpis(fact, projects, f).first()
    assert (r.total_amount, r.project_count, r.donor_count, r.sector_row_count,
            r.deduped_project_count) == (0.0, 0, 0, None, None)


def test_sdg_bridge(tables):
    fact, _ = tables
    got = rows_of(sdg_bridge(fact).select("activity_sector_id", "sdg_token"))
    assert got == [(1, "3"), (1, "5"), (2, "4"), (4, "13")]


def test_validation_and_duplicate_ids(tables):
    fact, projects = tables
    v = audits.validate_warehouse(fact, projects).first()
    assert (v.fact_rows, v.raw_row_ids, v.project_keys, v.project_rows,
            v.project_safe_disbursements, v.keys_match, v.range_year_rows) == (
        9, 4, 6, 6, 26.0, True, 0)
    assert rows_of(audits.duplicate_row_ids(fact)) == [("A1", 3), ("A2", 3)]


def test_facet_catalog(tables):
    found = sorted(map(tuple, catalog.facet_catalog(tables[0]).collect()))
    assert found == sorted([
        ("years", "2021", 3, 1), ("years", "2022", 3, 2), ("years", "2023", 3, 3),
        ("organizations", "Alpha Fund", 5, 1), ("organizations", "Beta Trust", 3, 2), ("organizations", "Gamma Org", 1, 3),
        ("recipientCountries", "India", 4, 1), ("recipientCountries", "Africa, regional", 2, 2),
        ("recipientCountries", "Kenya", 1, 3), ("recipientCountries", "Viet Nam", 1, 4),
        ("sectors", "Health", 5, 1), ("sectors", "Education", 2, 2), ("sectors", "Agriculture", 1, 3)])


def test_sector_and_geography_counts(spark, tables):
    coded = fact_rows(spark, [{"sector": code, "sector_description": name} for code, name in [
        ("120", "Health"), ("120", "Health"), ("120", None), (None, "Health")]])
    assert set(map(tuple, catalog.dim_sector(coded).collect())) == {("120", "Health", 2), ("120", None, 1)}
    assert {(r.country, r.row_count) for r in catalog.dim_geo(tables[0]).collect()} == {
        ("India", 4), ("Africa, regional", 2), ("Kenya", 1), ("Viet Nam", 1), (None, 1)}


def test_health_stats(tables):
    fact, projects = tables
    assert tuple(audits.warehouse_health_stats(fact, projects).first()) == (9, 6, 26.0, 12.0)
    assert tuple(audits.warehouse_health_stats(fact.limit(0), projects.limit(0)).first()) == (0, 0, None, None)


def test_ranking_shares(tables):
    by_donor = reports.ranking_shares(*tables, Filter()).orderBy("rank").collect()
    assert [tuple(r)[:4] for r in by_donor] == [(1, "Alpha Fund", 23.0, 2), (2, "Beta Trust", 4.0, 3), (3, "Gamma Org", -1.0, 1)]
    assert [r.pct_of_leader for r in by_donor] == pytest.approx([100, 400 / 23, -100 / 23])
    by_sector = reports.ranking_shares(*tables, Filter(), "sector_description", limit=2).orderBy("rank").collect()
    assert [tuple(r)[:4] for r in by_sector] == [(1, "Health", 19.0, 5), (2, "Education", 15.0, 2)]
    below_zero = reports.ranking_shares(*tables, Filter(organizations=("Gamma Org",))).collect()
    assert [tuple(r) for r in below_zero] == [(1, "Gamma Org", -1.0, 1, None)]


def test_panel_leaders(tables):
    leaders = lambda f: sorted(map(tuple, reports.panel_leaders(*tables, f).collect()))
    assert leaders(Filter()) == [("donor", "Alpha Fund", 23.0), ("recipient", "Kenya", 13.0), ("sector", "Health", 19.0)]
    assert leaders(Filter(organizations=("Gamma Org",))) == [("donor", "Gamma Org", -1.0), ("recipient", "India", -1.0)]


def test_selecting_a_recipient_keeps_the_other_countries(tables):
    found = reports.selectable_geography(*tables, Filter(recipient_countries=("Kenya",))).collect()
    assert [(r.country, r.amount, r.project_count) for r in found] == [
        ("Kenya", 13.0, 1), ("India", 9.0, 2), ("Africa, regional", 4.0, 2), ("Viet Nam", 0.0, 1)]


def test_project_details_of_a_request_log(spark, tmp_path):
    delivered = extract(spark).withColumnsRenamed({"donor_country": "Donor_country", "sector": "Sector"})
    delivered.write.parquet(f"{tmp_path}/grant_rows.parquet")
    spark.createDataFrame([(1, "cfb1747715ffa96b"), (2, " cfb1747715ffa96b"), (3, None), (4, "cfb1747715ffa96b"), (5, "152c3b4d8b9e323a")],
                          "lookup_id long, project_key string").write.parquet(f"{tmp_path}/project_lookups.parquet")
    found = jobs.project_lookup(spark, str(tmp_path)).collect()
    assert sorted((r.lookup_id, r.country, r.usd_disbursements_project_est) for r in found) == [
        (1, "Kenya", 13.0), (4, "Kenya", 13.0), (5, "India", -1.0)]
    rows = jobs.project_sector_rows(spark, str(tmp_path)).collect()
    parts = [(4, "Health", 5.0), (5, "Education", 5.0), (6, "Agriculture", 3.0)]
    assert [(r.lookup_id, r.source_row_number, r.sector_description, r.usd_disbursements_defl) for r in rows] == [
        *((1, *part) for part in parts), *((4, *part) for part in parts), (5, 11, None, -1.0)]
