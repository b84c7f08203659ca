-- Projects whose rows disagree on geography, donor country or title.
SELECT * FROM (
    SELECT project_key, count(*) AS sector_row_count,
           count(DISTINCT country) AS country_values, count(DISTINCT region) AS region_values,
           count(DISTINCT region_macro) AS region_macro_values,
           count(DISTINCT donor_country) AS donor_country_values,
           count(DISTINCT grant_recipient_project_title) AS title_values
    FROM fact GROUP BY project_key
) WHERE greatest(country_values, region_values, region_macro_values, donor_country_values, title_values) > 1
