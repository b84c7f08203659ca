"""Declared schemas of the raw extract, the warehouse tables and the filter struct.

Nothing in the library infers a schema: the extract is read as strings under
``RAW_EXTRACT`` and every derived table is projected to a fixed column list.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 columns of a delivered extract, with the two headers spelled as delivered.
EXTRACT_COLUMNS = [
    "row_id", "year", "organization_name", "region", "country", "region_macro",
    "usd_disbursements_defl", "usd_commitment_defl", "grant_recipient_project_title",
    "project_description", "expected_duration", "type_of_flow", "Donor_country",
    "financial_instrument", "modality_of_giving", "gender_dimension", "additional_info",
    "gender_marker", "climate_change_mitigation", "climate_change_adaptation",
    "subsector", "subsector_description", "Sector", "sector_description", "sdg_focus",
    "channel_code", "channel_name", "channel_reported_name", "environment",
    "biodiversity", "desertification", "nutrition",
]

# Headers renamed to lower case on ingest.
RENAMED_HEADERS = {"Donor_country": "donor_country", "Sector": "sector"}

# Extract columns after renaming.
EXTRACT_COLUMNS_RENAMED = [RENAMED_HEADERS.get(c, c) for c in EXTRACT_COLUMNS]

# The untyped extract as it is read: line position plus 32 strings.
RAW_EXTRACT = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EXTRACT_COLUMNS_RENAMED]
)

AMOUNT_COLUMNS = ["usd_disbursements_defl", "usd_commitment_defl"]

MARKER_COLUMNS = [
    "gender_marker", "climate_change_mitigation", "climate_change_adaptation",
    "environment", "biodiversity", "desertification", "nutrition",
]

# The 23 free-text and code columns that are stripped but stay strings.
TEXT_COLUMNS = [
    "row_id", "year", "organization_name", "donor_country", "country", "region",
    "region_macro", "grant_recipient_project_title", "project_description",
    "expected_duration", "type_of_flow", "financial_instrument", "modality_of_giving",
    "gender_dimension", "additional_info", "sector", "sector_description", "subsector",
    "subsector_description", "sdg_focus", "channel_code", "channel_name",
    "channel_reported_name",
]

# The fixed 35-column sector-level fact table, in order.
FACT = T.StructType([
    T.StructField("activity_sector_id", T.LongType()),
    T.StructField("source_row_number", T.LongType()),
    T.StructField("project_key", T.StringType()),
    T.StructField("row_id", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region_macro", T.StringType()),
    T.StructField("usd_disbursements_defl", T.DoubleType()),
    T.StructField("usd_commitment_defl", T.DoubleType()),
    T.StructField("grant_recipient_project_title", T.StringType()),
    T.StructField("project_description", T.StringType()),
    T.StructField("expected_duration", T.StringType()),
    T.StructField("type_of_flow", T.StringType()),
    T.StructField("donor_country", T.StringType()),
    T.StructField("financial_instrument", T.StringType()),
    T.StructField("modality_of_giving", T.StringType()),
    T.StructField("gender_dimension", T.StringType()),
    T.StructField("additional_info", T.StringType()),
    T.StructField("gender_marker", T.LongType()),
    T.StructField("climate_change_mitigation", T.LongType()),
    T.StructField("climate_change_adaptation", T.LongType()),
    T.StructField("subsector", T.StringType()),
    T.StructField("subsector_description", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("sector_description", T.StringType()),
    T.StructField("sdg_focus", T.StringType()),
    T.StructField("channel_code", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("channel_reported_name", T.StringType()),
    T.StructField("environment", T.LongType()),
    T.StructField("biodiversity", T.LongType()),
    T.StructField("desertification", T.LongType()),
    T.StructField("nutrition", T.LongType()),
])

FACT_COLUMNS = [f.name for f in FACT.fields]

# Project attributes taken from the first row that has a value, and their output names.
PROJECT_ATTRIBUTES = [
    ("row_id", "row_id"),
    ("year", "year"),
    ("organization_name", "organization_name"),
    ("donor_country", "donor_country"),
    ("country", "country"),
    ("region", "region"),
    ("region_macro", "region_macro"),
    ("type_of_flow", "type_of_flow"),
    ("grant_recipient_project_title", "grant_recipient_project_title"),
    ("project_description", "project_description"),
    ("channel_reported_name", "channel_reported_name"),
    ("sector_description", "sector_description_primary"),
    ("subsector_description", "subsector_description_primary"),
]

# The 25-column project table.
PROJECT = T.StructType(
    [T.StructField("project_key", T.StringType())]
    + [T.StructField(out, T.StringType()) for _, out in PROJECT_ATTRIBUTES]
    + [
        T.StructField("sector_row_count", T.LongType()),
        T.StructField("distinct_sector_count", T.LongType()),
        T.StructField("disbursement_value_count", T.LongType()),
        T.StructField("commitment_value_count", T.LongType()),
        T.StructField("max_disbursement", T.DoubleType()),
        T.StructField("sum_disbursement", T.DoubleType()),
        T.StructField("max_commitment", T.DoubleType()),
        T.StructField("sum_commitment", T.DoubleType()),
        T.StructField("usd_disbursements_project_est", T.DoubleType()),
        T.StructField("usd_commitment_project_est", T.DoubleType()),
        T.StructField("amount_rule", T.StringType()),
    ]
)

PROJECT_COLUMNS = [f.name for f in PROJECT.fields]

RULE_DEDUP = "dedup_identical_sector_rows"
RULE_SUM = "sum_varied_sector_rows"

# The filter struct used by question, preset and chart-request tables.
MARKERS_STRUCT = T.StructType([
    T.StructField("climate", T.BooleanType()),
    T.StructField("gender", T.BooleanType()),
    T.StructField("environment", T.BooleanType()),
    T.StructField("nutrition", T.BooleanType()),
])

FILTER_LIST_FIELDS = [
    "years", "donorCountries", "recipientCountries", "regions", "macroRegions",
    "organizations", "sectors", "subsectors", "flowTypes",
]

FILTER_STRUCT = T.StructType(
    [T.StructField(n, T.ArrayType(T.StringType())) for n in FILTER_LIST_FIELDS]
    + [
        T.StructField("markers", MARKERS_STRUCT),
        T.StructField("metric", T.StringType()),
        T.StructField("searchText", T.StringType()),
    ]
)

# Which fact column each filter list constrains.
FILTER_LIST_COLUMNS = {
    "years": "year",
    "donorCountries": "donor_country",
    "recipientCountries": "country",
    "regions": "region",
    "macroRegions": "region_macro",
    "organizations": "organization_name",
    "sectors": "sector_description",
    "subsectors": "subsector_description",
    "flowTypes": "type_of_flow",
}

# Policy-marker themes and their member columns.
MARKER_THEMES = {
    "climate": ["climate_change_mitigation", "climate_change_adaptation"],
    "gender": ["gender_marker"],
    "environment": ["environment", "biodiversity", "desertification"],
    "nutrition": ["nutrition"],
}

# Columns a report may group by, and the project column each reads.
GROUP_BY_COLUMNS = [
    "year", "organization_name", "donor_country", "country", "region", "region_macro",
    "sector_description", "subsector_description", "type_of_flow",
]

PROJECT_GROUP_COLUMN = {
    c: (c + "_primary" if c in ("sector_description", "subsector_description") else c)
    for c in GROUP_BY_COLUMNS
}

METRICS = ("disbursements", "commitments")
ENDPOINTS = ("summary", "trends", "rankings", "geography", "projects")
GRAINS = ("project", "sector")

# The year label that marks an aggregate of several years in the extract.
RANGE_YEAR_LABELS = ("2020-2023",)
