-- Tagged, untagged and unscreened rows and projects per policy theme.
WITH states AS (
    SELECT project_key, 'climate' AS theme,
           greatest(coalesce(climate_change_mitigation, 0), coalesce(climate_change_adaptation, 0)) > 0 AS is_true,
           coalesce(climate_change_mitigation, 0) = 0 AND coalesce(climate_change_adaptation, 0) = 0 AS is_false,
           climate_change_mitigation IS NULL AND climate_change_adaptation IS NULL AS unscreened
    FROM fact
    UNION ALL
    SELECT project_key, 'gender', coalesce(gender_marker, 0) > 0, coalesce(gender_marker, 0) = 0,
           gender_marker IS NULL FROM fact
    UNION ALL
    SELECT project_key, 'environment',
           coalesce(environment, 0) > 0 OR coalesce(biodiversity, 0) > 0 OR coalesce(desertification, 0) > 0,
           coalesce(environment, 0) = 0 AND coalesce(biodiversity, 0) = 0 AND coalesce(desertification, 0) = 0,
           environment IS NULL AND biodiversity IS NULL AND desertification IS NULL FROM fact
    UNION ALL
    SELECT project_key, 'nutrition', coalesce(nutrition, 0) > 0, coalesce(nutrition, 0) = 0,
           nutrition IS NULL FROM fact
), per_project AS (
    SELECT theme, project_key, count(*) FILTER (WHERE is_true) AS t, count(*) FILTER (WHERE is_false) AS f,
           count(*) FILTER (WHERE unscreened) AS u
    FROM states GROUP BY theme, project_key
)
SELECT theme, CAST(sum(t) AS BIGINT) AS rows_true, CAST(sum(f) AS BIGINT) AS rows_false,
       CAST(sum(u) AS BIGINT) AS rows_unscreened,
       count(*) FILTER (WHERE t > 0) AS projects_true, count(*) FILTER (WHERE f > 0) AS projects_false,
       count(*) FILTER (WHERE t > 0 AND f > 0) AS projects_both
FROM per_project GROUP BY theme
