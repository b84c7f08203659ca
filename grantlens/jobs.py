"""Runnable jobs: each reads a folder of input tables and returns its result DataFrame.

A tables folder holds ``grant_rows.parquet`` (the raw extract) and the request
and lookup tables (``questions``, ``chart_requests``, ``project_lookups``,
``saved_filters``, ``gazetteer``, ``country_aliases``). Report jobs run against
a warehouse published from ``grant_rows``, which later applications open as well.
It is rebuilt only when the extract has changed. ``spark.grantlens.warehouse.dir``
names the folder that holds the warehouses (default: ``warehouses`` in the shared folder).

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults a dashboard opens with: the unset filter, the standard limits and
groupings.
"""

from __future__ import annotations

import hashlib
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from grantlens.functions.filters import Filter
from grantlens.operators import audits, catalog, geo, partners, questions, reports, revisions, shares, version_diff
from grantlens.operators.clean import fact_table, sdg_bridge
from grantlens.operators.corrections import corrected_lines, judge_corrections
from grantlens.operators.projects import matching_projects, matching_sector_rows, \
    project_amounts
from grantlens.plans import dashboard
from grantlens.session import new_folder, shared_dir, stored
from grantlens.sources import export
from grantlens.sources.extract import read_extract, read_raw_lines
from grantlens.sources.warehouse import Warehouse, build_warehouse as publish, current_warehouse, \
    ensure_warehouse

UNSET = Filter()

# The lead example: top 10 foundations for infectious disease funding in India.
FLAGSHIP_FILTER = Filter(recipient_countries=("India",), search_text="infectious disease",
                         metric="disbursements")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def extract_path(tables_dir: str) -> str:
    return f"{tables_dir}/grant_rows.parquet"


def warehouse_root(spark: SparkSession, tables_dir: str) -> str:
    """The lasting folder of the warehouse that belongs to a tables folder."""
    parent = spark.conf.get("spark.grantlens.warehouse.dir", None) or f"{shared_dir(spark)}/warehouses"
    return f"{parent.rstrip('/')}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse of this tables folder, built on first use or after a change of the extract."""
    return current_warehouse(spark, extract_path(tables_dir), warehouse_root(spark, tables_dir))


def facet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.facet_catalog(warehouse(spark, tables_dir).fact)


# -- build ---------------------------------------------------------------------

def clean_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed 35-column fact table straight from the raw extract."""
    return fact_table(read_extract(spark, extract_path(tables_dir)))


def project_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per project from the cleaned extract."""
    return project_amounts(clean_fact_table(spark, tables_dir))


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a new warehouse in place of the earlier one and return its headline row."""
    return publish(spark, extract_path(tables_dir), warehouse_root(spark, tables_dir))


def _corrections(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw extract lines, and the verdict on each of their corrections."""
    lines = read_raw_lines(spark, extract_path(tables_dir))
    return lines, stored(judge_corrections(lines, table(spark, tables_dir, "line_corrections")), "corrections")


def corrected_root(spark: SparkSession, tables_dir: str) -> str:
    """The lasting folder of the corrected warehouse; the uncorrected one stays where reports look for it."""
    return f"{warehouse_root(spark, tables_dir)}-corrected"


def apply_line_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the corrected warehouse in place of its earlier version and report on each correction.

    It is left as it is if the corrected lines are those that it was built from.
    """
    lines, judged = _corrections(spark, tables_dir)
    ensure_warehouse(spark, corrected_lines(lines, judged), corrected_root(spark, tables_dir))
    return judged


def warehouse_rebuild_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the corrections change in each published table of the warehouse."""
    lines, judged = _corrections(spark, tables_dir)
    old = warehouse(spark, tables_dir)
    new, _ = ensure_warehouse(spark, corrected_lines(lines, judged), corrected_root(spark, tables_dir))
    tables = [version_diff.compare_bags("clean_fact_table", old.fact, new.fact),
              version_diff.compare_keyed("project_amounts", old.projects, new.projects, ["project_key"])]
    read = lambda name: (spark.read.parquet(f"{wh.path}/{name}") for wh in (old, new))
    return reduce(DataFrame.unionByName, [
        *tables, version_diff.compare_bags("sdg_bridge", *read("sdg_bridge")),
        version_diff.compare_keyed("dim_sector", *read("dim_sector"), ["sector", "sector_description"]),
        version_diff.compare_keyed("dim_geo", *read("dim_geo"), ["country", "region", "region_macro"])])


def year_total_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.year_total_revisions(read_raw_lines(spark, extract_path(tables_dir)))


def validate_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return audits.assert_valid(audits.validate_warehouse(wh.fact, wh.projects))


def warehouse_health_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return audits.warehouse_health_stats(wh.fact, wh.projects)


def sdg_bridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sdg_bridge(warehouse(spark, tables_dir).fact)


def dim_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.dim_sector(warehouse(spark, tables_dir).fact)


def dim_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.dim_geo(warehouse(spark, tables_dir).fact)


# -- filters and reports ---------------------------------------------------------

def matching_sector_rows_job(spark: SparkSession, tables_dir: str,
                             f: Filter = UNSET) -> DataFrame:
    return matching_sector_rows(warehouse(spark, tables_dir).fact, f).select(
        "activity_sector_id", "project_key", "usd_disbursements_defl", "usd_commitment_defl")


def matching_projects_job(spark: SparkSession, tables_dir: str,
                          f: Filter = UNSET) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return matching_projects(wh.fact, wh.projects, f).select(
        "project_key", "year", "organization_name", "donor_country", "country", "region",
        "region_macro", "sector_description_primary", "sector_row_count",
        "usd_disbursements_project_est", "usd_commitment_project_est", "amount_rule")


def summary_kpis(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.summary_kpis(wh.fact, wh.projects, f)


def year_series(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.year_series(wh.fact, wh.projects, f)


def trends(spark, tables_dir, f: Filter = UNSET, group_by: str = "year",
           limit: int = 15) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.trends(wh.fact, wh.projects, f, group_by, limit)


def rank_projects(spark, tables_dir, f: Filter = UNSET,
                  group_by: str = "organization_name", limit: int = 15) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.rank_projects(wh.fact, wh.projects, f, group_by, limit)


def flagship_donor_ranking(spark, tables_dir) -> DataFrame:
    """Top 10 foundation donors for infectious disease funding in India."""
    return rank_projects(spark, tables_dir, FLAGSHIP_FILTER, "organization_name", 10)


def rank_sector_rows(spark, tables_dir, f: Filter = UNSET,
                     group_by: str = "sector_description", limit: int = 15) -> DataFrame:
    return reports.rank_sector_rows(warehouse(spark, tables_dir).fact, f, group_by, limit)


def geography(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.geography(wh.fact, wh.projects, f)


def selectable_geography(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.selectable_geography(wh.fact, wh.projects, f)


def project_search(spark, tables_dir, f: Filter = UNSET, limit: int = 25,
                   offset: int = 0) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.project_search(wh.fact, wh.projects, f, limit, offset)


def project_search_total(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.project_search_total(wh.fact, wh.projects, f)


def donor_recipient_flows(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.donor_recipient_flows(wh.fact, wh.projects, f)


def donor_year_over_year(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.donor_year_over_year(wh.fact, wh.projects, f)


def top_projects_per_donor(spark, tables_dir, f: Filter = UNSET, k: int = 3) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.top_projects_per_donor(wh.fact, wh.projects, f, k)


def dimension_totals(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.dimension_totals(wh.fact, wh.projects, f)


def ranking_shares(spark, tables_dir, f: Filter = UNSET,
                   group_by: str = "organization_name", grain: str = "project",
                   limit: int = 15) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.ranking_shares(wh.fact, wh.projects, f, group_by, grain, limit)


def panel_leaders(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return reports.panel_leaders(wh.fact, wh.projects, f)


def dashboard_panels(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return dashboard.dashboard_panels(wh.fact, wh.projects, f)


def preset_summaries(spark, tables_dir, base: Filter = UNSET) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return dashboard.preset_summaries(wh.fact, wh.projects,
                                      table(spark, tables_dir, "saved_filters"), base)


def project_preset_tags(spark, tables_dir) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return dashboard.project_preset_tags(wh.fact, wh.projects,
                                         table(spark, tables_dir, "saved_filters"))


def project_lookup(spark, tables_dir) -> DataFrame:
    """Each detail request joined to its project by exact key."""
    wh = warehouse(spark, tables_dir)
    lookups = table(spark, tables_dir, "project_lookups").select("lookup_id", "project_key")
    return lookups.join(wh.projects, "project_key").select(
        "lookup_id", "project_key", "row_id", "year", "organization_name", "donor_country",
        "country", "region", "region_macro", "type_of_flow", "grant_recipient_project_title",
        "sector_description_primary", "sector_row_count", "distinct_sector_count",
        "usd_disbursements_project_est", "usd_commitment_project_est", "amount_rule")


def project_sector_rows(spark, tables_dir) -> DataFrame:
    """Each detail request's sector rows in source order."""
    wh = warehouse(spark, tables_dir)
    lookups = table(spark, tables_dir, "project_lookups").select("lookup_id", "project_key")
    return (lookups.join(wh.fact, "project_key")
            .select("lookup_id", "source_row_number", "sector", "sector_description",
                    "subsector", "subsector_description", "sdg_focus",
                    "usd_disbursements_defl", "usd_commitment_defl")
            .orderBy("lookup_id", "source_row_number"))


def similar_projects(spark, tables_dir, k: int = 5) -> DataFrame:
    """The projects most like each one whose detail was requested."""
    from grantlens.operators.similar import similar_projects as similar
    return similar(warehouse(spark, tables_dir).projects, table(spark, tables_dir, "project_lookups"), k)


def unknown_project_lookups(spark, tables_dir) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return audits.unknown_project_lookups(table(spark, tables_dir, "project_lookups"),
                                          wh.projects)


def project_report(spark, tables_dir, metric: str = "disbursements") -> DataFrame:
    from grantlens.operators.display import project_report as report
    return report(warehouse(spark, tables_dir).projects, metric)


def export_projects_csv(spark, tables_dir, f: Filter = UNSET,
                        path: str | None = None) -> DataFrame:
    """Write matching projects to CSV under ``path`` (a new shared folder by default)."""
    wh = warehouse(spark, tables_dir)
    out = path or new_folder(spark, "export")
    export.export_projects_csv(reports.project_list(wh.fact, wh.projects, f), out)
    return export.read_export(spark, out)


# -- catalogs and audits ---------------------------------------------------------

def facet_catalog(spark, tables_dir) -> DataFrame:
    return facet_table(spark, tables_dir)


def approx_facet_counts(spark, tables_dir) -> DataFrame:
    return catalog.approx_facet_counts(warehouse(spark, tables_dir).fact)


def duplicate_row_ids(spark, tables_dir) -> DataFrame:
    return audits.duplicate_row_ids(warehouse(spark, tables_dir).fact)


def raw_extract_quality_audit(spark, tables_dir) -> DataFrame:
    return audits.raw_extract_quality_audit(read_raw_lines(spark, extract_path(tables_dir)))


def exact_duplicate_lines(spark, tables_dir) -> DataFrame:
    return audits.exact_duplicate_lines(read_raw_lines(spark, extract_path(tables_dir)))


def project_key_collisions(spark, tables_dir) -> DataFrame:
    return audits.project_key_collisions(warehouse(spark, tables_dir).fact)


def project_attribute_conflicts(spark, tables_dir) -> DataFrame:
    return audits.project_attribute_conflicts(warehouse(spark, tables_dir).fact)


def amount_rule_audit(spark, tables_dir) -> DataFrame:
    return audits.amount_rule_audit(warehouse(spark, tables_dir).projects)


def marker_coverage(spark, tables_dir) -> DataFrame:
    return audits.marker_coverage(warehouse(spark, tables_dir).fact)


def missing_commitments_by_year(spark, tables_dir) -> DataFrame:
    return audits.missing_commitments_by_year(warehouse(spark, tables_dir).fact)


def organization_name_variants(spark, tables_dir) -> DataFrame:
    return audits.organization_name_variants(warehouse(spark, tables_dir).fact)


def sdg_token_counts(spark, tables_dir) -> DataFrame:
    return audits.sdg_token_counts(sdg_bridge(warehouse(spark, tables_dir).fact))


def split_projects(spark, tables_dir) -> DataFrame:
    return partners.split_projects(warehouse(spark, tables_dir).projects)


def partner_renewals(spark, tables_dir) -> DataFrame:
    return partners.partner_renewals(warehouse(spark, tables_dir).projects)


def funding_by_sector_and_goal(spark, tables_dir) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    return shares.funding_by_sector_and_goal(wh.fact, wh.projects)


def late_extract_rows(spark, tables_dir) -> DataFrame:
    return audits.late_extract_rows(read_raw_lines(spark, extract_path(tables_dir)))


def refresh_change_report(spark, tables_dir,
                          cutoff: datetime = datetime(2023, 7, 1)) -> DataFrame:
    from grantlens.operators.changes import refresh_change_report as report
    extract = read_extract(spark, extract_path(tables_dir))
    return report(extract, cutoff)


# -- geography -------------------------------------------------------------------

def _resolved(spark, tables_dir, f: Filter, clear_recipients: bool) -> DataFrame:
    wh = warehouse(spark, tables_dir)
    rows = (reports.selectable_geography(wh.fact, wh.projects, f) if clear_recipients
            else reports.geography(wh.fact, wh.projects, f))
    return geo.resolve_countries(rows, table(spark, tables_dir, "gazetteer"),
                                 table(spark, tables_dir, "country_aliases"))


def resolve_countries(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    return _resolved(spark, tables_dir, f, clear_recipients=False)


def map_rollup(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    return geo.map_rollup(_resolved(spark, tables_dir, f, clear_recipients=True), f)


def map_coverage(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    resolved = _resolved(spark, tables_dir, f, clear_recipients=True)
    return geo.map_coverage(geo.map_rollup(resolved, f), resolved)


def map_fill(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    return geo.map_fill(map_rollup(spark, tables_dir, f), table(spark, tables_dir, "gazetteer"))


# -- approximate reports -----------------------------------------------------------

def approx_summary_kpis(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    from grantlens.operators.approx import approx_summary_kpis as kpis
    wh = warehouse(spark, tables_dir)
    return kpis(wh.fact, wh.projects, f)


def project_amount_percentiles(spark, tables_dir, f: Filter = UNSET) -> DataFrame:
    from grantlens.operators.approx import project_amount_percentiles as pct
    wh = warehouse(spark, tables_dir)
    return pct(wh.fact, wh.projects, f)


def sector_from_description(spark, tables_dir) -> DataFrame:
    from grantlens.operators.sectors import suggest_sectors
    return suggest_sectors(warehouse(spark, tables_dir).fact)


# -- questions and chart requests ---------------------------------------------------

def question_basics(spark, tables_dir) -> DataFrame:
    return questions.question_basics(table(spark, tables_dir, "questions"),
                                     facet_table(spark, tables_dir))


def question_topics(spark, tables_dir) -> DataFrame:
    return questions.question_topics(table(spark, tables_dir, "questions"))


def question_entities(spark, tables_dir) -> DataFrame:
    return questions.question_entities(table(spark, tables_dir, "questions"),
                                       facet_table(spark, tables_dir))


def question_intent(spark, tables_dir) -> DataFrame:
    return questions.question_intent(table(spark, tables_dir, "questions"))


def question_specs(spark, tables_dir) -> DataFrame:
    return questions.question_specs(table(spark, tables_dir, "questions"),
                                    facet_table(spark, tables_dir))


def dashboard_cards(spark, tables_dir) -> DataFrame:
    return questions.dashboard_cards(table(spark, tables_dir, "questions"),
                                     facet_table(spark, tables_dir))


def answer_question_table(spark: SparkSession, questions_df: DataFrame, tables_dir: str,
                          scratch=None) -> DataFrame:
    """Answers for a question table against the warehouse of ``tables_dir``."""
    from grantlens.plans.answers import answer_questions as answer
    wh = warehouse(spark, tables_dir)
    return answer(questions_df, facet_table(spark, tables_dir), wh.fact, wh.projects, scratch)


def answer_questions(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Answer every valid question; answers and rejected questions are written under ``out``.

    Intermediate tables of this run are removed once the answers are written.
    """
    from grantlens.operators.questions import invalid_questions
    from grantlens.plans.answers import read_answers, write_answers
    from grantlens.session import Scratch
    questions_df = table(spark, tables_dir, "questions")
    out = out or new_folder(spark, "answers")
    scratch = Scratch()
    write_answers(questions_df, answer_question_table(spark, questions_df, tables_dir, scratch),
                  invalid_questions(questions_df), out)
    scratch.remove(spark)
    return read_answers(spark, out)


def answer_dashboard_questions(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Answer every card of every valid question; written under ``out`` by request.

    Intermediate tables of this run are removed once the answers are written.
    """
    from grantlens.operators.questions import invalid_questions
    from grantlens.plans.answers import answer_dashboard_questions as answer
    from grantlens.plans.answers import read_answers, write_answers
    from grantlens.session import Scratch
    wh = warehouse(spark, tables_dir)
    questions_df = table(spark, tables_dir, "questions")
    out = out or new_folder(spark, "dashboard-answers")
    scratch = Scratch()
    write_answers(questions_df, answer(questions_df, facet_table(spark, tables_dir), wh.fact, wh.projects,
                         scratch),
                  invalid_questions(questions_df), out)
    scratch.remove(spark)
    return read_answers(spark, out)


def empty_question_relaxations(spark, tables_dir) -> DataFrame:
    """For every question that finds nothing, the projects that each part of its filter hides."""
    from grantlens.plans.relaxations import empty_filter_relaxations
    wh = warehouse(spark, tables_dir)
    return empty_filter_relaxations(question_specs(spark, tables_dir), wh.fact, wh.projects)


def chart_request_validation(spark, tables_dir, quarantine: str | None = None) -> DataFrame:
    """Check every chart request; failing requests are quarantined with their reason."""
    from grantlens.plans.answers import quarantine_chart_requests
    return quarantine_chart_requests(table(spark, tables_dir, "chart_requests"),
                                     quarantine or new_folder(spark, "quarantine"))


def answer_chart_requests(spark, tables_dir) -> DataFrame:
    from grantlens.plans.answers import answer_chart_requests as answer
    wh = warehouse(spark, tables_dir)
    return answer(table(spark, tables_dir, "chart_requests"), wh.fact, wh.projects)

