-- uses: enrich_crime
SELECT borough_code, isodow(event_date)::INT AS weekday,
       count(*) FILTER (lower(quart) = 'jour') AS jour,
       count(*) FILTER (lower(quart) = 'soir') AS soir,
       count(*) FILTER (lower(quart) = 'nuit') AS nuit, count(*) - jour - soir - nuit AS other_shift
FROM enrich_crime
GROUP BY borough_code, weekday
