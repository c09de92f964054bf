-- uses: enrich_crime
SELECT borough_code, year, month, count(*) AS crimes, count(DISTINCT (lat, lon)) AS locations
FROM enrich_crime
GROUP BY ALL
