-- uses: edges
-- Each edge under every band of latitude that it reaches, which only serves to speed up joins.
SELECT *, unnest(generate_series(floor(least(y1, y2) * 2000)::BIGINT,
                                 floor(greatest(y1, y2) * 2000)::BIGINT)) AS band
FROM (
    SELECT * FROM edges
    QUALIFY bool_and(abs(x1) <= 180 AND abs(y1) <= 90) OVER (PARTITION BY layer, shape_no)
)
