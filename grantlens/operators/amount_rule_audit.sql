-- Project estimates against plain row sums, per amount rule.
SELECT amount_rule, count(*) AS projects, count(*) FILTER (WHERE sector_row_count > 1) AS multi_row_projects,
       sum(usd_disbursements_project_est) AS estimate_total, sum(coalesce(sum_disbursement, 0)) AS row_total
FROM projects GROUP BY amount_rule
