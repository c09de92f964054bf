-- uses: score_areas, edges
WITH borders AS (
    SELECT code, list_sort([[x1, y1], [x2, y2]]) AS ends
    FROM edges
    WHERE layer = 'current' AND (x1 != x2 OR y1 != y2)
), pairs AS (
    SELECT DISTINCT a.code AS area_id, b.code AS other
    FROM borders a JOIN borders b USING (ends)
    WHERE a.code != b.code
)
SELECT s.area_id, s.period, s.safety_score, count(other) AS neighbors,
       avg(n.safety_score) AS neighbor_score,
       count(*) FILTER (n.crimes + n.accidents < s.crimes + s.accidents) AS safer_neighbors
FROM score_areas s
LEFT JOIN pairs ON pairs.area_id = s.area_id
LEFT JOIN score_areas n ON n.area_id = other AND n.period = s.period
GROUP BY ALL
