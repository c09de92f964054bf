-- uses: current_writes
WITH months AS (
    SELECT area_id, period, color, TRY_CAST(period[:4] AS INT) * 12 + TRY_CAST(period[6:] AS INT) AS m
    FROM current_writes
    WHERE color IS NOT NULL AND regexp_full_match(period, '\d{4}-(0[1-9]|1[0-2])')
), streaks AS (
    SELECT area_id, min(period) AS first_period, max(period) AS last_period, color,
           count(*) AS month_count, min(m) - 1 AS m
    FROM (SELECT *, m - row_number() OVER (PARTITION BY area_id, color ORDER BY m) AS island FROM months)
    GROUP BY area_id, color, island
)
SELECT streaks.* EXCLUDE (m), months.color AS previous_color
FROM streaks
LEFT JOIN months USING (area_id, m)
