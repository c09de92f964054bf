-- uses: enriched_events, area_dimension
SELECT tier, if(tier = 'total', NULL, d.parent) AS parent, if(tier = 'area', d.area_id, NULL) AS area_id,
       if(yearly, e.year, 'all') AS year, sum(is_crime)::BIGINT AS crimes,
       sum(is_accident)::BIGINT AS accidents, count(DISTINCT event_date) AS active_days
FROM enriched_events e
JOIN area_dimension d ON d.area_id = e.borough_code,
     unnest(['area', 'parent', 'total']) t(tier), unnest([true, false]) y(yearly)
GROUP BY 1, 2, 3, 4
