-- Top 15 sectors by raw sector-row disbursements.
SELECT sector_description AS label, coalesce(sum(usd_disbursements_defl), 0) AS amount,
       count(*) AS row_count, count(DISTINCT project_key) AS project_count
FROM fact WHERE sector_description IS NOT NULL AND sector_description <> ''
GROUP BY sector_description ORDER BY round(amount, 6) DESC, label ASC LIMIT 15
