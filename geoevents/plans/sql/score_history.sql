-- uses: current_writes
SELECT area_id, count(*) AS item_count,
       list(struct_pack(period, safety_score, color, crimes, accidents) ORDER BY period) AS items
FROM current_writes
WHERE period BETWEEN '2022-07' AND '2025-06'
GROUP BY area_id
