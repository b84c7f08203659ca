-- First page of 25 projects by disbursement estimate.
SELECT project_key, year, organization_name, donor_country, country, region, region_macro,
       grant_recipient_project_title, project_description, sector_description_primary,
       subsector_description_primary, usd_disbursements_project_est AS amount, sector_row_count, amount_rule
FROM projects ORDER BY round(amount, 6) DESC, project_key ASC LIMIT 25
