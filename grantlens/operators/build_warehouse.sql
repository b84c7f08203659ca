-- Headline figures of a freshly built warehouse.
SELECT (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(DISTINCT project_key) FROM fact) AS project_keys,
       (SELECT coalesce(sum(usd_disbursements_project_est), 0) FROM projects) AS project_safe_disbursements
