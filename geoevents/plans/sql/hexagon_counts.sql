-- uses: curated_events
WITH places AS (
    SELECT 78000 * (lon + 180) AS x, 111000 * (lat + 90) AS y, sum(is_crime) AS crimes,
           sum(is_accident) AS accidents
    FROM curated_events
    GROUP BY ALL
), nearest AS (
    SELECT *, round(y / 225)::BIGINT + dr AS r, round(x / (150 * sqrt(3)) - r / 2)::BIGINT + dq AS q
    FROM places, range(-1, 2) north(dr), range(-1, 2) east(dq)
    QUALIFY row_number() OVER (PARTITION BY x, y
        ORDER BY (x - 150 * sqrt(3) * (q + r / 2)) ** 2 + (y - 225 * r) ** 2, r, q) = 1
)
SELECT q AS hex_q, r AS hex_r, sum(crimes)::BIGINT AS crimes, sum(accidents)::BIGINT AS accidents
FROM nearest
GROUP BY ALL
