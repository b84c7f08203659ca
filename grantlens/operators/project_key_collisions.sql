-- Project keys carrying more than one distinct identity.
SELECT project_key, count(DISTINCT identity) AS identities FROM (
    SELECT project_key,
           (CASE WHEN row_id IS NOT NULL AND row_id <> '' THEN row_id
                 ELSE 'missing:' || CAST(source_row_number AS VARCHAR) END)
           || chr(1) || coalesce(organization_name, '') || chr(1) || coalesce(year, '') AS identity
    FROM fact
) GROUP BY project_key HAVING count(DISTINCT identity) > 1
