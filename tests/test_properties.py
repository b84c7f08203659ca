"""Laws that hold for any extract: rollup totals, pages, panels and partitioning."""

import pytest
from pyspark.sql import functions as F

from grantlens import jobs
from grantlens.functions.filters import Filter
from grantlens.operators import reports
from grantlens.operators.clean import fact_table
from grantlens.operators.projects import project_amounts
from grantlens.sources.extract import read_extract

from .helpers import norm, rows_of

FILTERS = [Filter(), Filter(climate=True, metric="commitments"),
           Filter(recipient_countries=("India", "Kenya"), gender=False),
           Filter(search_text="water", years=("2021", "2022"))]


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return jobs.warehouse(spark, small_dir)


def test_one_project_row_per_key_and_rows_add_up(wh):
    keys = wh.projects.agg(F.count("*"), F.count_distinct("project_key")).first()
    assert keys[0] == keys[1]
    assert wh.projects.agg(F.sum("sector_row_count")).first()[0] == wh.fact.count()


@pytest.mark.parametrize("f", FILTERS)
def test_year_series_and_flows_add_up_to_the_total(wh, f):
    total = reports.summary_kpis(wh.fact, wh.projects, f).first()
    years = sum(r.amount for r in reports.year_series(wh.fact, wh.projects, f).collect())
    flows = sum(r.amount for r in reports.donor_recipient_flows(wh.fact, wh.projects, f).collect())
    assert years == pytest.approx(total.total_amount, abs=1e-6)
    assert flows == pytest.approx(total.total_amount, abs=1e-6)
    if total.project_count:
        assert total.deduped_project_count + total.summed_project_count == total.project_count


@pytest.mark.parametrize("f", FILTERS[:2])
def test_pages_tile_the_ordered_result(wh, f):
    total = reports.project_search_total(wh.fact, wh.projects, f).first()[0]
    seen = []
    for offset in range(0, min(total, 300), 100):
        seen += [r.project_key for r in
                 reports.project_search(wh.fact, wh.projects, f, 100, offset).collect()]
    assert len(seen) == len(set(seen)) == min(total, 300)
    assert reports.project_search(wh.fact, wh.projects, f, 10, total + 5).count() == 0


def test_repartitioning_changes_nothing(spark, small_dir):
    extract = read_extract(spark, f"{small_dir}/grant_rows.parquet")
    a = project_amounts(fact_table(extract))
    b = project_amounts(fact_table(extract.repartition(7, "organization_name")))
    assert rows_of(a) == rows_of(b)
