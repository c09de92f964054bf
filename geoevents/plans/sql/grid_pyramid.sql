-- uses: curated_events
SELECT z::INT AS zoom_out, floor(bin_x / 2 ** z)::BIGINT AS tile_x,
       floor(bin_y / 2 ** z)::BIGINT AS tile_y, sum(is_crime)::BIGINT AS crimes,
       sum(is_accident)::BIGINT AS accidents, avg(lat) AS marker_lat, avg(lon) AS marker_lon
FROM curated_events, range(8) zooms(z)
GROUP BY ALL
