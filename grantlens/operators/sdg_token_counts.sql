-- Tags, fact rows and projects per goal token.
WITH bridge AS (
    SELECT activity_sector_id, project_key, sdg_token FROM (
        SELECT activity_sector_id, project_key, trim(unnest(string_split(sdg_focus, ';'))) AS sdg_token
        FROM fact WHERE sdg_focus IS NOT NULL
    ) WHERE sdg_token <> ''
)
SELECT sdg_token, count(*) AS tags, count(DISTINCT activity_sector_id) AS fact_rows,
       count(DISTINCT project_key) AS projects
FROM bridge GROUP BY sdg_token
