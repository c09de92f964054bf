-- The features of the borough layers and of the zone layer, with labels and nested coordinates.
WITH listed AS (
    SELECT layer, file_path AS source, json_extract(file_content, '$.features[*]') AS features
    FROM boundary_files
), features AS (
    SELECT layer, source, generate_subscripts(features, 1) AS place, unnest(features) AS feature
    FROM listed
    UNION ALL
    SELECT 'zones', NULL, zone_id, TRY_CAST(feature AS JSON) FROM zone_features
), parts AS (
    SELECT *, feature ->> '$.geometry.type' AS kind, feature ->> '$.geometry.coordinates' AS nested,
           list_transform(['name', 'NOM', 'nom', 'code', 'ID', 'id'], lambda k:
               if((feature -> ('$.properties.' || k))::VARCHAR IN ('""', '0', '0.0', 'false'),
                  NULL, feature ->> ('$.properties.' || k))) AS truthy
    FROM features
)
SELECT layer, source,
       if(layer = 'zones', place, row_number() OVER (PARTITION BY layer ORDER BY source, place) - 1)
           AS shape_no,
       coalesce(truthy[1], truthy[2], truthy[3], feature ->> '$.properties.borough') AS name,
       coalesce(truthy[4], truthy[5], truthy[6], name) AS code,
       feature ->> '$.properties.parent' AS parent,
       coalesce(json_type(feature) = 'OBJECT', false) AS readable,
       TRY(CASE kind WHEN 'Polygon' THEN '[' || nested || ']'
                     WHEN 'MultiPolygon' THEN nested END::JSON::DOUBLE[][][][]) AS polygons
FROM parts
WHERE layer = 'zones' OR (kind IN ('Polygon', 'MultiPolygon') AND nested IS NOT NULL)
