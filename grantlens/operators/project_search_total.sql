-- Number of projects matching the unset filter.
SELECT count(*) AS total FROM projects
