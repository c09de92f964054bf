-- uses: curated_events
WITH reached AS (
    SELECT bin_x + dx AS x, bin_y + dy AS y,
           sqrt((((x + 0.5::DOUBLE) * 0.0025 - 180 - lon) * 78000) ** 2
                + (((y + 0.5::DOUBLE) * 0.0025 - 90 - lat) * 111000) ** 2) AS d
    FROM curated_events, range(-4, 5) east(dx), range(-3, 4) north(dy)
    WHERE is_crime = 1
)
SELECT x AS bin_x, y AS bin_y, sum(12 / pi() * (1 - (d / 500) ** 2) ** 2) AS density
FROM reached
WHERE d < 500
GROUP BY x, y
HAVING density >= 0.01
