-- uses: curated_events
SELECT bin_id, date_trunc('week', event_date)::DATE - 7 * back::INT AS window_start,
       window_start + 28 AS window_end, count(*) AS crimes, max(event_date) AS last_date
FROM curated_events, range(4) weeks(back)
WHERE is_crime = 1
GROUP BY bin_id, window_start
HAVING count(*) >= 3
