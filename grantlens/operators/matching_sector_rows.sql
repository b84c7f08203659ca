-- Every fact row passes the unset filter.
SELECT activity_sector_id, project_key, usd_disbursements_defl, usd_commitment_defl FROM fact
