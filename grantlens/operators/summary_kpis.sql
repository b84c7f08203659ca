-- Headline figures over all projects (unset filter, disbursements).
SELECT coalesce(sum(usd_disbursements_project_est), 0) AS total_amount,
       count(*) AS project_count,
       CAST(sum(sector_row_count) AS BIGINT) AS sector_row_count,
       count(DISTINCT organization_name) AS donor_count,
       count(DISTINCT country) AS recipient_count,
       count(DISTINCT sector_description_primary) AS sector_count,
       CAST(sum(CASE WHEN amount_rule = 'dedup_identical_sector_rows' THEN 1 ELSE 0 END) AS BIGINT) AS deduped_project_count,
       CAST(sum(CASE WHEN amount_rule = 'sum_varied_sector_rows' THEN 1 ELSE 0 END) AS BIGINT) AS summed_project_count,
       'disbursements' AS metric
FROM projects
