-- Top 10 foundations for infectious disease funding in India.
WITH keys AS (
    SELECT DISTINCT project_key FROM fact
    WHERE country = 'India'
      AND (organization_name ILIKE '%infectious disease%'
           OR grant_recipient_project_title ILIKE '%infectious disease%'
           OR project_description ILIKE '%infectious disease%'
           OR channel_reported_name ILIKE '%infectious disease%')
)
SELECT p.organization_name AS label, coalesce(sum(p.usd_disbursements_project_est), 0) AS amount,
       count(*) AS project_count
FROM projects p JOIN keys k USING (project_key)
WHERE p.organization_name IS NOT NULL AND p.organization_name <> ''
GROUP BY p.organization_name ORDER BY round(amount, 6) DESC, label ASC LIMIT 10
