"""Data-quality audits of the extract and the built warehouse.

Each audit is a plain aggregation that returns the rows needing attention (or
a one-row summary), so it can be scheduled after every build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.text import (
    NULL_TOKENS,
    normal_name,
    has_padding,
    parse_amount,
    parse_whole_number,
    strip,
)
from grantlens.functions.filters import theme_state
from grantlens.functions.times import midnight_like
from grantlens.operators.clean import project_identity
from grantlens.operators.geo import small
from grantlens.schema import (
    AMOUNT_COLUMNS,
    EXTRACT_COLUMNS,
    EXTRACT_COLUMNS_RENAMED,
    MARKER_COLUMNS,
    MARKER_THEMES,
    RANGE_YEAR_LABELS,
)


def validate_warehouse(fact: DataFrame, projects: DataFrame) -> DataFrame:
    """One row of build checks; ``keys_match`` and ``range_year_rows`` must hold."""
    f = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("row_id").alias("raw_row_ids"),
        F.count_distinct("project_key").alias("project_keys"),
        F.count(F.when(F.col("year").isin(list(RANGE_YEAR_LABELS)), 1)).alias("range_year_rows"),
    )
    p = projects.agg(
        F.count(F.lit(1)).alias("project_rows"),
        F.count_distinct("project_key").alias("distinct_project_keys"),
        F.sum("usd_disbursements_project_est").alias("project_safe_disbursements"),
    )
    project_rows = p.select("project_rows").scalar()
    distinct_keys = p.select("distinct_project_keys").scalar()
    safe = p.select("project_safe_disbursements").scalar()
    return f.select(
        "fact_rows", "raw_row_ids", "project_keys",
        project_rows.alias("project_rows"),
        safe.alias("project_safe_disbursements"),
        ((F.col("project_keys") == project_rows) & (distinct_keys == project_rows))
        .alias("keys_match"),
        "range_year_rows",
    )


def assert_valid(report: DataFrame) -> DataFrame:
    """Fail the run when a ``validate_warehouse`` row shows a broken build."""
    row = report.first()
    if row is None or not row["keys_match"] or row["range_year_rows"] > 0:
        raise AssertionError(f"warehouse validation failed: {row}")
    return report


def warehouse_health_stats(fact: DataFrame, projects: DataFrame) -> DataFrame:
    """Fact and project row counts with project-level totals for both metrics."""
    p = projects.agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("usd_disbursements_project_est").alias("project_disbursements"),
        F.sum("usd_commitment_project_est").alias("project_commitments"),
    )
    return fact.agg(F.count(F.lit(1)).alias("sector_rows")).select(
        "sector_rows",
        p.select("projects").scalar().alias("projects"),
        p.select("project_disbursements").scalar().alias("project_disbursements"),
        p.select("project_commitments").scalar().alias("project_commitments"),
    )


def duplicate_row_ids(fact: DataFrame) -> DataFrame:
    """Non-null ``row_id`` values on more than one fact row, with their row counts."""
    return (fact.where(F.col("row_id").isNotNull())
            .groupBy("row_id").agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def raw_extract_quality_audit(raw: DataFrame) -> DataFrame:
    """Per extract column: null cells, null-token cells, padded cells, unparseable cells.

    One pass: every column's four counts are conditional counts of a single
    aggregate over all lines, then unpivoted to one row per column.
    """
    aggs = []
    for src, col in zip(EXTRACT_COLUMNS, EXTRACT_COLUMNS_RENAMED):
        c = F.col(col)
        is_token = c.isNotNull() & c.isin(NULL_TOKENS)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{src}__null"),
            F.count(F.when(is_token, 1)).alias(f"{src}__token"),
            F.count(F.when(c.isNotNull() & ~c.isin(NULL_TOKENS) & has_padding(c), 1))
            .alias(f"{src}__padded"),
        ]
        if col in AMOUNT_COLUMNS or col in MARKER_COLUMNS:
            parsed = (parse_amount(strip(c)) if col in AMOUNT_COLUMNS
                      else parse_whole_number(strip(c)))
            aggs.append(F.count(F.when(c.isNotNull() & ~c.isin(NULL_TOKENS)
                                       & parsed.isNull(), 1)).alias(f"{src}__bad"))
    wide = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(src).alias("column_name"),
            F.col(f"{src}__null").alias("null_cells"),
            F.col(f"{src}__token").alias("token_cells"),
            F.col(f"{src}__padded").alias("padded_cells"),
            (F.col(f"{src}__bad") if col in AMOUNT_COLUMNS or col in MARKER_COLUMNS
             else F.lit(None).cast("long")).alias("unparseable_cells"),
        )
        for src, col in zip(EXTRACT_COLUMNS, EXTRACT_COLUMNS_RENAMED)
    ])).alias("_r")
    return wide.select(rows).select("_r.*")


# Up to this many hashes of repeated lines are broadcast, 8 bytes each.
MAX_BROADCAST_HASHES = 4_000_000


def exact_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Groups of lines whose 32 extract cells are identical (nulls equal), size above one.

    Hashes of the cells tell which lines may have a copy; only these are shuffled whole.
    The group-by compares the full cell values (never a digest of them), and
    its partial aggregation collapses copies on the map side, so even a line
    repeated millions of times reaches the reducer as one partial row per task.
    """
    cells = [F.col(c) for c in EXTRACT_COLUMNS_RENAMED]
    hashed = raw.withColumn("_hash", F.xxhash64(*[x for c in cells for x in (c, c.isNull())]))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    return (hashed.join(small(repeated, MAX_BROADCAST_HASHES), "_hash", "left_semi").groupBy(*cells)
            .agg(F.min("line_no").alias("first_line_no"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("line_no").alias("distinct_line_nos"))
            .where(F.col("line_count") > 1)
            .select("first_line_no", "line_count", "distinct_line_nos"))


def project_key_collisions(fact: DataFrame) -> DataFrame:
    """Project keys carrying more than one distinct (id, organization, year) identity."""
    identity = F.struct(
        project_identity(F.col("row_id"), F.col("source_row_number")).alias("id"),
        F.coalesce(F.col("organization_name"), F.lit("")).alias("org"),
        F.coalesce(F.col("year"), F.lit("")).alias("year"),
    )
    return (fact.select("project_key", identity.alias("_identity"))
            .groupBy("project_key").agg(F.count_distinct("_identity").alias("identities"))
            .where(F.col("identities") > 1))


def project_attribute_conflicts(fact: DataFrame) -> DataFrame:
    """Projects whose rows disagree on geography, donor country or title."""
    counted = fact.groupBy("project_key").agg(
        F.count(F.lit(1)).alias("sector_row_count"),
        F.count_distinct("country").alias("country_values"),
        F.count_distinct("region").alias("region_values"),
        F.count_distinct("region_macro").alias("region_macro_values"),
        F.count_distinct("donor_country").alias("donor_country_values"),
        F.count_distinct("grant_recipient_project_title").alias("title_values"),
    )
    conflict = F.greatest(*[F.col(c) for c in (
        "country_values", "region_values", "region_macro_values",
        "donor_country_values", "title_values")]) > 1
    return counted.where(conflict)


def amount_rule_audit(projects: DataFrame) -> DataFrame:
    """Per amount rule: projects, multi-row projects, estimate total and plain row total."""
    return projects.groupBy("amount_rule").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count(F.when(F.col("sector_row_count") > 1, 1)).alias("multi_row_projects"),
        F.sum("usd_disbursements_project_est").alias("estimate_total"),
        F.sum(F.coalesce(F.col("sum_disbursement"), F.lit(0.0))).alias("row_total"),
    )


def marker_coverage(fact: DataFrame) -> DataFrame:
    """Per policy theme: tagged, untagged and unscreened rows and projects.

    The fact table is unpivoted to (theme, project, state) and reduced to one
    row per (theme, project) first, so the project counts are plain counts over
    a table much smaller than the fact table.
    """
    rows = fact.select("project_key", F.explode(F.array(*[
        F.struct(
            F.lit(t).alias("theme"),
            theme_state(t).alias("state"),
            _all_null(ms).alias("unscreened"),
        )
        for t, ms in MARKER_THEMES.items()
    ])).alias("_s")).select("project_key", "_s.*")
    per_project = rows.groupBy("theme", "project_key").agg(
        F.count(F.when(F.col("state") == "true", 1)).alias("t"),
        F.count(F.when(F.col("state") == "false", 1)).alias("f"),
        F.count(F.when(F.col("unscreened"), 1)).alias("u"),
    )
    return per_project.groupBy("theme").agg(
        F.sum("t").cast("long").alias("rows_true"),
        F.sum("f").cast("long").alias("rows_false"),
        F.sum("u").cast("long").alias("rows_unscreened"),
        F.count(F.when(F.col("t") > 0, 1)).alias("projects_true"),
        F.count(F.when(F.col("f") > 0, 1)).alias("projects_false"),
        F.count(F.when((F.col("t") > 0) & (F.col("f") > 0), 1)).alias("projects_both"),
    )


def _all_null(members):
    out = F.col(members[0]).isNull()
    for m in members[1:]:
        out = out & F.col(m).isNull()
    return out


def missing_commitments_by_year(fact: DataFrame) -> DataFrame:
    """Per year: rows, rows lacking each amount, and the share lacking a commitment."""
    return fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("usd_commitment_defl").isNull(), 1))
        .alias("missing_commitment_rows"),
        F.count(F.when(F.col("usd_disbursements_defl").isNull(), 1))
        .alias("missing_disbursement_rows"),
    ).withColumn("missing_commitment_share",
                 F.col("missing_commitment_rows") / F.col("rows"))


def organization_name_variants(fact: DataFrame) -> DataFrame:
    """Foundation names that differ only in letter case or inner white space.

    Distinct names are counted first, so the per-form lists hold distinct names
    only, never one entry per fact row.
    """
    names = (fact.where(F.col("organization_name").isNotNull())
             .groupBy("organization_name").agg(F.count(F.lit(1)).alias("_rows")))
    return (names.withColumn("normal_name", normal_name(F.col("organization_name")))
            .groupBy("normal_name")
            .agg(F.array_sort(F.collect_list("organization_name")).alias("variants"),
                 F.count(F.lit(1)).alias("variant_count"),
                 F.sum("_rows").cast("long").alias("rows"))
            .where(F.col("variant_count") >= 2))


def sdg_token_counts(bridge: DataFrame) -> DataFrame:
    """Per goal token: tags, distinct fact rows and distinct projects."""
    return bridge.groupBy("sdg_token").agg(
        F.count(F.lit(1)).alias("tags"),
        F.count_distinct("activity_sector_id").alias("fact_rows"),
        F.count_distinct("project_key").alias("projects"),
    )


def late_extract_rows(raw: DataFrame) -> DataFrame:
    """Per four-digit funding year Y: lines, lines received from July 1 of Y+1, last arrival."""
    y = strip(F.col("year"))
    lines = raw.select(y.alias("year"), "received_at").where(F.col("year").rlike("^[0-9]{4}$"))
    cutoff = midnight_like(raw, "received_at", F.col("year").cast("int") + 1, 7, 1)
    return lines.groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("received_at") >= cutoff, 1)).alias("late_lines"),
        F.max("received_at").alias("last_received_at"),
    )


def unknown_project_lookups(lookups: DataFrame, projects: DataFrame) -> DataFrame:
    """Lookups that find no project, with ``null_key``, ``near_match`` or ``unknown``."""
    keys = projects.select("project_key")
    missed = lookups.join(keys, "project_key", "left_anti")
    cleaned = F.lower(strip(F.col("project_key")))
    near = keys.select(F.col("project_key").alias("_near"))
    tagged = missed.withColumn("_clean", cleaned).join(
        near, F.col("_clean") == F.col("_near"), "left")
    reason = (F.when(F.col("project_key").isNull(), F.lit("null_key"))
              .when(F.col("_near").isNotNull(), F.lit("near_match"))
              .otherwise(F.lit("unknown")))
    return tagged.select("lookup_id", "project_key", "looked_up_at", reason.alias("reason"))

