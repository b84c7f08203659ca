-- Groups of extract lines with all 32 cells equal (nulls equal).
SELECT min(line_no) AS first_line_no, count(*) AS line_count, count(DISTINCT line_no) AS distinct_line_nos
FROM grant_rows
GROUP BY row_id, year, organization_name, region, country, region_macro, usd_disbursements_defl,
         usd_commitment_defl, grant_recipient_project_title, project_description, expected_duration,
         type_of_flow, "Donor_country", financial_instrument, modality_of_giving, gender_dimension,
         additional_info, gender_marker, climate_change_mitigation, climate_change_adaptation, subsector,
         subsector_description, "Sector", sector_description, sdg_focus, channel_code, channel_name,
         channel_reported_name, environment, biodiversity, desertification, nutrition
HAVING count(*) > 1
