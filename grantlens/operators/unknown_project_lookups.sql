-- Detail requests that find no project, with the reason.
SELECT l.lookup_id, l.project_key, l.looked_up_at,
       CASE WHEN l.project_key IS NULL THEN 'null_key'
            WHEN lower(regexp_replace(l.project_key, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
                 IN (SELECT project_key FROM projects) THEN 'near_match'
            ELSE 'unknown' END AS reason
FROM project_lookups l
WHERE l.project_key IS NULL OR l.project_key NOT IN (SELECT project_key FROM projects)
