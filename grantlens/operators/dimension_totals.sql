-- Project-level totals for every value of the nine grouping columns.
WITH stacked AS (
    SELECT 'year' AS dimension, year AS label, usd_disbursements_project_est AS a FROM projects
    UNION ALL SELECT 'organization_name', organization_name, usd_disbursements_project_est FROM projects
    UNION ALL SELECT 'donor_country', donor_country, usd_disbursements_project_est FROM projects
    UNION ALL SELECT 'country', country, usd_disbursements_project_est FROM projects
    UNION ALL SELECT 'region', region, usd_disbursements_project_est FROM projects
    UNION ALL SELECT 'region_macro', region_macro, usd_disbursements_project_est FROM projects
    UNION ALL SELECT 'sector_description', sector_description_primary, usd_disbursements_project_est FROM projects
    UNION ALL SELECT 'subsector_description', subsector_description_primary, usd_disbursements_project_est FROM projects
    UNION ALL SELECT 'type_of_flow', type_of_flow, usd_disbursements_project_est FROM projects
)
SELECT dimension, label, coalesce(sum(a), 0) AS amount, count(*) AS project_count
FROM stacked WHERE label IS NOT NULL AND label <> '' GROUP BY dimension, label
