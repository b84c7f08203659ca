-- Project-level disbursements per (donor country, recipient country).
SELECT donor_country, country, coalesce(sum(usd_disbursements_project_est), 0) AS amount, count(*) AS project_count
FROM projects GROUP BY donor_country, country
