-- Leading foundation, recipient country and sector.
(SELECT 'donor' AS panel, organization_name AS label, sum(usd_disbursements_project_est) AS amount
 FROM projects WHERE organization_name IS NOT NULL AND organization_name <> ''
 GROUP BY organization_name ORDER BY round(amount, 6) DESC, label ASC LIMIT 1)
UNION ALL
(SELECT 'recipient', country, sum(usd_disbursements_project_est) AS amount
 FROM projects WHERE country IS NOT NULL AND country <> ''
 GROUP BY country ORDER BY round(amount, 6) DESC, country ASC LIMIT 1)
UNION ALL
(SELECT 'sector', sector_description, coalesce(sum(usd_disbursements_defl), 0) AS amount
 FROM fact WHERE sector_description IS NOT NULL AND sector_description <> ''
 GROUP BY sector_description ORDER BY round(amount, 6) DESC, sector_description ASC LIMIT 1)
