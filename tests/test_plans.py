"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from grantlens import jobs
from grantlens.functions.filters import Filter
from grantlens.operators import catalog, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return jobs.warehouse(spark, small_dir)


def test_year_filter_prunes_partitions_and_lists_reach_the_scan(wh):
    f = Filter(years=("2022",), recipient_countries=("India",))
    text = plan(reports.rank_projects(wh.fact, wh.projects, f, "organization_name", 10))
    assert "PartitionFilters: [isnotnull(year" in text and "(year" in text
    assert "EqualTo(country,India)" in text or "In(country" in text


def test_per_group_rankings_limit_groups_before_the_shuffle(wh):
    for df in (catalog.facet_catalog(wh.fact),
               reports.top_projects_per_donor(wh.fact, wh.projects, Filter(), 3)):
        text = plan(df)
        assert "WindowGroupLimit" in text and "Partial" in text


def test_no_python_udfs_in_any_registered_job(spark, small_dir):
    names = ["clean_fact_table", "project_amounts_job", "summary_kpis", "rank_sector_rows",
             "dashboard_panels", "facet_catalog", "question_specs", "marker_coverage",
             "map_rollup", "sector_from_description", "project_report"]
    for name in names:
        text = plan(getattr(jobs, name)(spark, small_dir))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                     "MapInPandas", "PythonUDF"):
            assert node not in text, (name, node)
