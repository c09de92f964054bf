-- uses: curated_events
WITH active AS (
    SELECT bin_id, date_diff('month', DATE '2022-01-01', event_date) AS m, count(*) AS n
    FROM curated_events
    WHERE is_crime = 1 AND period BETWEEN '2022-01' AND '2025-12'
    GROUP BY ALL
), series AS (
    SELECT bin_id, m, coalesce(n, 0) AS n
    FROM (FROM (SELECT DISTINCT bin_id FROM active), range(48) months(m))
    LEFT JOIN active USING (bin_id, m)
), sums AS (
    SELECT bin_id, sum(sign(b.n - a.n))::BIGINT AS trend_sum
    FROM series a JOIN series b USING (bin_id)
    WHERE a.m < b.m
    GROUP BY bin_id
), spreads AS (
    SELECT bin_id, sum(n * t)::BIGINT AS crimes,
           (48 * 47 * 101 - sum(t * (t - 1) * (2 * t + 5))) / 18 AS v
    FROM (SELECT bin_id, n, count(*) AS t FROM series GROUP BY ALL)
    GROUP BY bin_id
)
SELECT bin_id, crimes, trend_sum,
       if(trend_sum = 0, 0, (trend_sum - sign(trend_sum)) / sqrt(v)) AS z_score,
       CASE WHEN z_score >= 1.96 THEN 'rising' WHEN z_score <= -1.96 THEN 'falling' ELSE 'steady' END
           AS trend
FROM sums
JOIN spreads USING (bin_id)
