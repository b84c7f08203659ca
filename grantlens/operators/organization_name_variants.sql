-- Foundation names differing only in case or inner white space.
WITH names AS (
    SELECT organization_name, count(*) AS n FROM fact WHERE organization_name IS NOT NULL GROUP BY organization_name
)
SELECT regexp_replace(lower(organization_name), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS normal_name,
       list_sort(list(organization_name)) AS variants, count(*) AS variant_count, CAST(sum(n) AS BIGINT) AS rows
FROM names GROUP BY normal_name HAVING count(*) >= 2
