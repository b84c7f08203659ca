-- Warehouse size and project-level totals for both metrics.
SELECT (SELECT count(*) FROM fact) AS sector_rows,
       (SELECT count(*) FROM projects) AS projects,
       (SELECT sum(usd_disbursements_project_est) FROM projects) AS project_disbursements,
       (SELECT sum(usd_commitment_project_est) FROM projects) AS project_commitments
