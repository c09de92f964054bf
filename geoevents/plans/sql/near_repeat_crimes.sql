-- uses: clean_crime
WITH pairs AS (
    SELECT a.event_date, a.lat, a.lon, a.categorie, back,
           sqrt(((a.lon - b.lon) * 78000) ** 2 + ((a.lat - b.lat) * 111000) ** 2) AS d
    FROM (SELECT DISTINCT event_date, lat, lon, categorie, back::INT AS back
          FROM clean_crime, range(1, 15) days(back)) a
    JOIN clean_crime b ON b.categorie = a.categorie AND b.event_date = a.event_date - back
    WHERE d <= 200
)
SELECT event_date, pdq, lat, lon, categorie, count(d) AS forerunners, min(back) AS days_since,
       min(d) AS nearest_m
FROM clean_crime
LEFT JOIN pairs USING (event_date, lat, lon, categorie)
GROUP BY ALL
