-- uses: curated_events
WITH active AS (
    SELECT bin_x, bin_y, count(*) AS crimes FROM curated_events WHERE is_crime = 1 GROUP BY ALL
), region AS (
    SELECT bin_x, bin_y, coalesce(crimes, 0) AS crimes
    FROM (FROM (SELECT unnest(generate_series(min(bin_x), max(bin_x))) AS bin_x FROM active),
               (SELECT unnest(generate_series(min(bin_y), max(bin_y))) AS bin_y FROM active))
    LEFT JOIN active USING (bin_x, bin_y)
), blocks AS (
    SELECT a.bin_x, a.bin_y, a.crimes, sum(r.crimes)::BIGINT AS block_crimes, count(*) AS w
    FROM (FROM active, range(-1, 2) x(dx), range(-1, 2) y(dy)) a
    JOIN region r ON r.bin_x = a.bin_x + dx AND r.bin_y = a.bin_y + dy
    GROUP BY ALL
)
SELECT bin_x, bin_y, crimes, block_crimes,
       (block_crimes - w * m) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS z_score,
       coalesce(z_score >= 1.96, false) AS is_hot
FROM blocks, (SELECT count(*) AS n, avg(crimes) AS m, stddev_pop(crimes) AS s FROM region)
