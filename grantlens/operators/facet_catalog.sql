-- Most frequent non-empty values per filterable column.
WITH stacked AS (
    SELECT 'years' AS facet, year AS value FROM fact
    UNION ALL SELECT 'donorCountries', donor_country FROM fact
    UNION ALL SELECT 'recipientCountries', country FROM fact
    UNION ALL SELECT 'regions', region FROM fact
    UNION ALL SELECT 'macroRegions', region_macro FROM fact
    UNION ALL SELECT 'organizations', organization_name FROM fact
    UNION ALL SELECT 'sectors', sector_description FROM fact
    UNION ALL SELECT 'subsectors', subsector_description FROM fact
    UNION ALL SELECT 'flowTypes', type_of_flow FROM fact
), counted AS (
    SELECT facet, value, count(*) AS row_count FROM stacked
    WHERE value IS NOT NULL AND value <> '' GROUP BY facet, value
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY facet ORDER BY row_count DESC, value ASC) AS position
    FROM counted
)
SELECT facet, value, row_count, position FROM ranked
WHERE position <= CASE WHEN facet IN ('years', 'flowTypes') THEN 20 ELSE 500 END
