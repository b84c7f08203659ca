-- Build checks of the warehouse.
SELECT (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(DISTINCT row_id) FROM fact) AS raw_row_ids,
       (SELECT count(DISTINCT project_key) FROM fact) AS project_keys,
       (SELECT count(*) FROM projects) AS project_rows,
       (SELECT sum(usd_disbursements_project_est) FROM projects) AS project_safe_disbursements,
       (SELECT count(DISTINCT project_key) FROM fact) = (SELECT count(*) FROM projects)
           AND (SELECT count(DISTINCT project_key) FROM projects) = (SELECT count(*) FROM projects) AS keys_match,
       (SELECT count(*) FROM fact WHERE year = '2020-2023') AS range_year_rows
