-- uses: clean_crime, clean_accidents
WITH pairs AS (
    SELECT a.event_date, a.lat, a.lon, shift, categorie
    FROM (SELECT DISTINCT event_date, lat, lon, shift::INT AS shift
          FROM clean_accidents, range(-3, 4) days(shift)) a
    JOIN clean_crime b ON b.event_date = a.event_date + shift
    WHERE ((a.lon - b.lon) * 78000) ** 2 + ((a.lat - b.lat) * 111000) ** 2 <= 250 ** 2
)
SELECT event_date, cd_muncp, lat, lon, gravite, count(shift) AS nearby_crimes,
       count(*) FILTER (shift = 0) AS same_day_crimes, count(DISTINCT categorie) AS categories
FROM clean_accidents
LEFT JOIN pairs USING (event_date, lat, lon)
GROUP BY ALL
