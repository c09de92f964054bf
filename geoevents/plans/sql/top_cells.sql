-- uses: enriched_events
SELECT borough_code, year,
       (row_number() OVER (PARTITION BY borough_code, year ORDER BY count(*) DESC, bin_x, bin_y))::INT
           AS cell_rank,
       bin_id, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY borough_code, year) AS area_share
FROM enriched_events
WHERE borough_code IS NOT NULL
GROUP BY borough_code, year, bin_x, bin_y, bin_id
QUALIFY cell_rank <= 5
