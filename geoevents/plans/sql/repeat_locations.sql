-- uses: clean_crime
WITH days AS (
    SELECT lat, lon, event_date, count(*) AS n,
           event_date - lag(event_date) OVER (PARTITION BY lat, lon ORDER BY event_date) AS gap
    FROM clean_crime
    GROUP BY lat, lon, event_date
), commonest AS (
    SELECT lat, lon, categorie
    FROM clean_crime
    WHERE categorie IS NOT NULL
    GROUP BY lat, lon, categorie
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY count(*) DESC, categorie) = 1
)
SELECT lat, lon, sum(n)::BIGINT AS crimes, count(*) AS active_days, min(event_date) AS first_date,
       max(event_date) AS last_date, median(gap::DOUBLE) AS median_gap_days, categorie AS top_categorie
FROM days
LEFT JOIN commonest USING (lat, lon)
GROUP BY ALL
HAVING count(*) > 1
