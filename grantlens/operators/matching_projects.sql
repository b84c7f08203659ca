-- Every project matches the unset filter.
SELECT project_key, year, organization_name, donor_country, country, region, region_macro,
       sector_description_primary, sector_row_count, usd_disbursements_project_est,
       usd_commitment_project_est, amount_rule
FROM projects
