-- Summary figures for every saved filter over an empty base filter.
WITH presets AS (
    SELECT preset_id, name, filters AS f FROM saved_filters
), matched AS (
    SELECT DISTINCT p.preset_id, x.project_key
    FROM presets p JOIN fact x ON
        (len(list_filter(coalesce(p.f.years, []), lambda v: v IS NOT NULL AND v <> '')) = 0 OR coalesce(list_contains(p.f.years, x.year), false))
    AND (len(list_filter(coalesce(p.f.donorCountries, []), lambda v: v IS NOT NULL AND v <> '')) = 0 OR coalesce(list_contains(p.f.donorCountries, x.donor_country), false))
    AND (len(list_filter(coalesce(p.f.recipientCountries, []), lambda v: v IS NOT NULL AND v <> '')) = 0 OR coalesce(list_contains(p.f.recipientCountries, x.country), false))
    AND (len(list_filter(coalesce(p.f.regions, []), lambda v: v IS NOT NULL AND v <> '')) = 0 OR coalesce(list_contains(p.f.regions, x.region), false))
    AND (len(list_filter(coalesce(p.f.macroRegions, []), lambda v: v IS NOT NULL AND v <> '')) = 0 OR coalesce(list_contains(p.f.macroRegions, x.region_macro), false))
    AND (len(list_filter(coalesce(p.f.organizations, []), lambda v: v IS NOT NULL AND v <> '')) = 0 OR coalesce(list_contains(p.f.organizations, x.organization_name), false))
    AND (len(list_filter(coalesce(p.f.sectors, []), lambda v: v IS NOT NULL AND v <> '')) = 0 OR coalesce(list_contains(p.f.sectors, x.sector_description), false))
    AND (len(list_filter(coalesce(p.f.subsectors, []), lambda v: v IS NOT NULL AND v <> '')) = 0 OR coalesce(list_contains(p.f.subsectors, x.subsector_description), false))
    AND (len(list_filter(coalesce(p.f.flowTypes, []), lambda v: v IS NOT NULL AND v <> '')) = 0 OR coalesce(list_contains(p.f.flowTypes, x.type_of_flow), false))
    AND (p.f.markers.climate IS NULL
         OR (p.f.markers.climate AND (coalesce(x.climate_change_mitigation, 0) > 0 OR coalesce(x.climate_change_adaptation, 0) > 0))
         OR (NOT p.f.markers.climate AND coalesce(x.climate_change_mitigation, 0) = 0 AND coalesce(x.climate_change_adaptation, 0) = 0))
    AND (p.f.markers.gender IS NULL
         OR (p.f.markers.gender AND coalesce(x.gender_marker, 0) > 0)
         OR (NOT p.f.markers.gender AND coalesce(x.gender_marker, 0) = 0))
    AND (p.f.markers.environment IS NULL
         OR (p.f.markers.environment AND (coalesce(x.environment, 0) > 0 OR coalesce(x.biodiversity, 0) > 0 OR coalesce(x.desertification, 0) > 0))
         OR (NOT p.f.markers.environment AND coalesce(x.environment, 0) = 0 AND coalesce(x.biodiversity, 0) = 0 AND coalesce(x.desertification, 0) = 0))
    AND (p.f.markers.nutrition IS NULL
         OR (p.f.markers.nutrition AND coalesce(x.nutrition, 0) > 0)
         OR (NOT p.f.markers.nutrition AND coalesce(x.nutrition, 0) = 0))
    AND (p.f.searchText IS NULL OR p.f.searchText = ''
         OR coalesce(x.organization_name ILIKE '%' || p.f.searchText || '%', false)
         OR coalesce(x.grant_recipient_project_title ILIKE '%' || p.f.searchText || '%', false)
         OR coalesce(x.project_description ILIKE '%' || p.f.searchText || '%', false)
         OR coalesce(x.channel_reported_name ILIKE '%' || p.f.searchText || '%', false))
), kpis AS (
    SELECT m.preset_id,
           sum(CASE WHEN pr.f.metric = 'commitments' THEN p.usd_commitment_project_est ELSE p.usd_disbursements_project_est END) AS total_amount,
           count(*) AS project_count,
           CAST(sum(p.sector_row_count) AS BIGINT) AS sector_row_count,
           count(DISTINCT p.organization_name) AS donor_count,
           count(DISTINCT p.country) AS recipient_count,
           count(DISTINCT p.sector_description_primary) AS sector_count,
           CAST(sum(CASE WHEN p.amount_rule = 'dedup_identical_sector_rows' THEN 1 ELSE 0 END) AS BIGINT) AS deduped_project_count,
           CAST(sum(CASE WHEN p.amount_rule = 'sum_varied_sector_rows' THEN 1 ELSE 0 END) AS BIGINT) AS summed_project_count
    FROM matched m JOIN projects p USING (project_key) JOIN presets pr USING (preset_id)
    GROUP BY m.preset_id
)
SELECT pr.preset_id, pr.name, coalesce(k.total_amount, 0) AS total_amount, coalesce(k.project_count, 0) AS project_count,
       k.sector_row_count, coalesce(k.donor_count, 0) AS donor_count, coalesce(k.recipient_count, 0) AS recipient_count,
       coalesce(k.sector_count, 0) AS sector_count, k.deduped_project_count, k.summed_project_count,
       CASE WHEN pr.f.metric = 'commitments' THEN 'commitments' ELSE 'disbursements' END AS metric
FROM presets pr LEFT JOIN kpis k USING (preset_id)
