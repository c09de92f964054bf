-- uses: score_areas, current_writes
SELECT n.*, TIMESTAMPTZ '2026-02-01 00:00:00+00' AS updated_at, 'run-new' AS run_id,
       if(o.run_id IS NULL, 'inserted', 'updated') AS change
FROM score_areas n
LEFT JOIN current_writes o USING (area_id, period)
UNION ALL
SELECT *, 'kept' FROM current_writes ANTI JOIN score_areas USING (area_id, period)
