-- Project-level disbursements per year over all projects.
SELECT year, coalesce(sum(usd_disbursements_project_est), 0) AS amount
FROM projects GROUP BY year ORDER BY year ASC NULLS LAST
