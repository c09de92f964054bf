-- uses: clean_crime
SELECT a.event_date, a.pdq, a.lat, a.lon, a.categorie, count(*) AS twins,
       min([b.lat, b.lon])[1] AS twin_lat, min([b.lat, b.lon])[2] AS twin_lon
FROM clean_crime a
JOIN clean_crime b ON a.event_date = b.event_date AND a.pdq IS NOT DISTINCT FROM b.pdq
                  AND a.categorie IS NOT DISTINCT FROM b.categorie
WHERE [b.lat, b.lon] < [a.lat, a.lon]
  AND ((a.lon - b.lon) * 78000) ** 2 + ((a.lat - b.lat) * 111000) ** 2 <= 10 ** 2
GROUP BY ALL
