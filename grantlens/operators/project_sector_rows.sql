-- Each detail request's sector rows.
SELECT l.lookup_id, f.source_row_number, f.sector, f.sector_description, f.subsector,
       f.subsector_description, f.sdg_focus, f.usd_disbursements_defl, f.usd_commitment_defl
FROM project_lookups l JOIN fact f ON l.project_key = f.project_key
ORDER BY l.lookup_id, f.source_row_number
