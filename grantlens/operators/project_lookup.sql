-- Detail requests joined to their project by exact key.
SELECT l.lookup_id, p.project_key, p.row_id, p.year, p.organization_name, p.donor_country, p.country,
       p.region, p.region_macro, p.type_of_flow, p.grant_recipient_project_title,
       p.sector_description_primary, p.sector_row_count, p.distinct_sector_count,
       p.usd_disbursements_project_est, p.usd_commitment_project_est, p.amount_rule
FROM project_lookups l JOIN projects p ON l.project_key = p.project_key
