WITH records AS (
    SELECT 'crime' AS dataset, record_id, snapshot_date, trim(categorie, ' ') AS kind,
           trim(pdq, ' ') AS unit_code, trim(quart, ' ') AS detail,
           date AS date_text, latitude AS lat_text, longitude AS lon_text
    FROM raw_crime
    UNION ALL
    SELECT 'accidents', record_id, snapshot_date, gravite, cd_muncp, mrc, dt_accdn, loc_lat, loc_long
    FROM raw_accidents
), pieces AS (
    SELECT *, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*' AS number,
           regexp_extract(date_text, '(?s)^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?\s*$',
                          ['y', 'm', 'd']) AS ymd
    FROM records
), typed AS (
    SELECT * EXCLUDE (number, ymd),
           TRY_CAST(nullif(nullif(ymd.y, ''), '0000') || '-' || coalesce(nullif(ymd.m, ''), '1')
                    || '-' || coalesce(nullif(ymd.d, ''), '1') AS DATE) AS event_date,
           if(regexp_full_match(lat_text, number), TRY_CAST(lat_text AS DOUBLE), NULL) AS lat,
           if(regexp_full_match(lon_text, number), TRY_CAST(lon_text AS DOUBLE), NULL) AS lon
    FROM pieces
)
SELECT *,
       CASE WHEN NOT coalesce(isfinite(lat) AND isfinite(lon), false) THEN 'no_coordinates'
            WHEN NOT (lat BETWEEN 45.0 AND 46.1 AND lon BETWEEN -74.2 AND -73.2) THEN 'outside_box'
            WHEN event_date IS NULL THEN 'no_date'
            WHEN dataset = 'accidents'
                 AND NOT coalesce(regexp_matches(detail, 'Montr[eé]al\s*\(66'), false)
            THEN 'other_county' END AS reason
FROM typed
