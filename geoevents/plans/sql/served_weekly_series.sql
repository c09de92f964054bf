-- uses: enriched_events, area_ids
WITH dated AS (
    SELECT *, borough_code AS area_id, date_trunc('week', event_date)::DATE AS week_start
    FROM enriched_events
), weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM dated
)
SELECT area_id, week_start, coalesce(sum(is_crime), 0)::BIGINT AS crimes,
       coalesce(sum(is_accident), 0)::BIGINT AS accidents
FROM (FROM area_ids, weeks)
LEFT JOIN dated USING (area_id, week_start)
GROUP BY ALL
