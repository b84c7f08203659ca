-- Top 15 foundations by whole-project disbursements.
SELECT organization_name AS label, coalesce(sum(usd_disbursements_project_est), 0) AS amount, count(*) AS project_count
FROM projects WHERE organization_name IS NOT NULL AND organization_name <> ''
GROUP BY organization_name ORDER BY round(amount, 6) DESC, label ASC LIMIT 15
