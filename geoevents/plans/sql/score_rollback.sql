-- uses: current_writes
WITH good_runs AS (SELECT run_id FROM score_runs WHERE status = 'SUCCESS'), good AS (
    FROM stored_scores
    WHERE run_id IN (FROM good_runs)
    QUALIFY row_number() OVER (PARTITION BY area_id, period ORDER BY updated_at DESC, run_id DESC) = 1
)
SELECT area_id, period, bad.run_id AS bad_run_id,
       if(good.run_id IS NULL, 'deleted', 'restored') AS outcome, good.* EXCLUDE (area_id, period)
FROM current_writes bad
LEFT JOIN good USING (area_id, period)
WHERE bad.run_id NOT IN (FROM good_runs)
