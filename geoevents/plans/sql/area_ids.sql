-- uses: shapes
SELECT DISTINCT code AS area_id FROM shapes WHERE layer = 'current' AND code IS NOT NULL
