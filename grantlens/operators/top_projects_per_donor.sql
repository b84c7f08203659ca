-- Each foundation's three largest projects by disbursement estimate.
SELECT organization_name, rank, project_key, amount FROM (
    SELECT organization_name, project_key, usd_disbursements_project_est AS amount,
           row_number() OVER (PARTITION BY organization_name
                              ORDER BY round(usd_disbursements_project_est, 6) DESC, project_key ASC) AS rank
    FROM projects WHERE organization_name IS NOT NULL AND organization_name <> ''
) WHERE rank <= 3
