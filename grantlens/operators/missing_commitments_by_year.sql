-- Rows lacking each amount, per year.
SELECT year, count(*) AS rows,
       count(*) FILTER (WHERE usd_commitment_defl IS NULL) AS missing_commitment_rows,
       count(*) FILTER (WHERE usd_disbursements_defl IS NULL) AS missing_disbursement_rows,
       (count(*) FILTER (WHERE usd_commitment_defl IS NULL)) / count(*) AS missing_commitment_share
FROM fact GROUP BY year
