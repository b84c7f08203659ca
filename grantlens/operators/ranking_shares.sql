-- Foundation ranking (top 15) with rank and share of the leader.
WITH r AS (
    SELECT organization_name AS label, coalesce(sum(usd_disbursements_project_est), 0) AS amount, count(*) AS project_count
    FROM projects WHERE organization_name IS NOT NULL AND organization_name <> ''
    GROUP BY organization_name ORDER BY round(amount, 6) DESC, label ASC LIMIT 15
)
SELECT row_number() OVER (ORDER BY round(amount, 6) DESC, label ASC) AS rank, label, amount, project_count,
       CASE WHEN max(amount) OVER () > 0 THEN 100.0 * amount / max(amount) OVER () END AS pct_of_leader
FROM r
