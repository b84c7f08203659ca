-- Each foundation's amount per four-digit year with the preceding year's amount.
WITH g AS (
    SELECT organization_name, year, coalesce(sum(usd_disbursements_project_est), 0) AS amount
    FROM projects
    WHERE organization_name IS NOT NULL AND organization_name <> '' AND regexp_full_match(year, '[0-9]{4}')
    GROUP BY organization_name, year
)
SELECT a.organization_name, a.year, a.amount, b.amount AS prev_amount, a.amount - b.amount AS change
FROM g a LEFT JOIN g b
  ON a.organization_name = b.organization_name AND CAST(b.year AS INTEGER) = CAST(a.year AS INTEGER) - 1
