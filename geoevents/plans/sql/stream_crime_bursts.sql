-- uses: curated_events
WITH days AS (
    SELECT bin_id, event_date, count(*) AS n,
           event_date - lag(event_date) OVER (PARTITION BY bin_id ORDER BY event_date) AS gap
    FROM curated_events
    WHERE is_crime = 1
    GROUP BY bin_id, event_date
), started AS (
    SELECT *, max(if(gap <= 3, NULL, event_date)) OVER (PARTITION BY bin_id ORDER BY event_date)
              AS first_date
    FROM days
)
SELECT bin_id, first_date, max(event_date) AS last_date, sum(n)::BIGINT AS crimes
FROM started
GROUP BY ALL
HAVING sum(n) >= 2
