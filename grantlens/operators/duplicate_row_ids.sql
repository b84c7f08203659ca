-- Source record ids on more than one fact row.
SELECT row_id, count(*) AS row_count FROM fact WHERE row_id IS NOT NULL
GROUP BY row_id HAVING count(*) > 1
