-- Geography rows (unset filter) with their map country name.
WITH geo AS (
    SELECT country, region, region_macro, coalesce(sum(usd_disbursements_project_est), 0) AS amount,
           count(*) AS project_count
    FROM projects WHERE country IS NOT NULL AND country <> ''
    GROUP BY country, region, region_macro
    ORDER BY round(amount, 6) DESC, country ASC NULLS LAST, region ASC NULLS LAST, region_macro ASC NULLS LAST
    LIMIT 250
), normalised AS (
    SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(replace(lower(country), '&', 'and'),
                   '\([^)]*\)', '', 'g'), '[''’]', '', 'g'), '[^a-z0-9]+', ' ', 'g')) AS norm
    FROM geo
), gaz AS (
    SELECT norm, arg_max(name, position) AS gaz_name FROM (
        SELECT trim(regexp_replace(regexp_replace(regexp_replace(replace(lower(name), '&', 'and'),
                   '\([^)]*\)', '', 'g'), '[''’]', '', 'g'), '[^a-z0-9]+', ' ', 'g')) AS norm, position, name
        FROM gazetteer
        UNION ALL
        SELECT trim(regexp_replace(regexp_replace(regexp_replace(replace(lower(abbrev), '&', 'and'),
                   '\([^)]*\)', '', 'g'), '[''’]', '', 'g'), '[^a-z0-9]+', ' ', 'g')), position, name
        FROM gazetteer WHERE abbrev IS NOT NULL
    ) GROUP BY norm
)
SELECT n.country, n.region, n.region_macro, n.amount, n.project_count,
       CASE WHEN coalesce(lower(n.country) LIKE '%regional%' OR lower(n.country) LIKE '%unspecified%', false)
                 OR coalesce(n.region_macro = 'GLOBAL or unspecified', false) THEN NULL
            ELSE coalesce(a.geo_name, g.gaz_name) END AS geo_name
FROM normalised n
LEFT JOIN country_aliases a ON a.normalised_name = n.norm
LEFT JOIN gaz g ON g.norm = n.norm
