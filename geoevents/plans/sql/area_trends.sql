-- uses: score_areas
WITH risks AS (
    SELECT area_id, period, crimes + accidents AS risk, period[:4]::INT * 12 + period[6:]::INT AS m
    FROM score_areas
)
SELECT area_id, a.period, a.risk, max(b.risk) FILTER (b.m = a.m - 1) AS prev_month_risk,
       max(b.risk) FILTER (b.m = a.m - 12) AS prev_year_risk,
       (a.risk - prev_year_risk) / nullif(prev_year_risk, 0) AS year_change,
       (sum(b.risk) FILTER (b.m BETWEEN a.m - 11 AND a.m))::BIGINT AS trailing_risk,
       rank() OVER (PARTITION BY a.period ORDER BY a.risk DESC) AS risk_rank
FROM risks a
JOIN risks b USING (area_id)
GROUP BY area_id, a.period, a.risk
