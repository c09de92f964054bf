-- uses: enriched_events
WITH days AS (
    SELECT borough_code, event_date, count(*) AS n
    FROM enriched_events
    WHERE borough_code IS NOT NULL
    GROUP BY ALL
)
SELECT a.borough_code, a.event_date, a.n AS event_count, coalesce(sum(b.n), 0)::BIGINT AS baseline_count,
       28 * a.n / nullif(baseline_count, 0) AS ratio
FROM days a
LEFT JOIN days b ON a.borough_code = b.borough_code
                AND b.event_date BETWEEN a.event_date - 28 AND a.event_date - 1
GROUP BY a.borough_code, a.event_date, a.n
HAVING a.n >= 3 AND 28 * a.n >= 3 * baseline_count
