-- uses: score_upsert, score_rollback, run_versions
WITH items AS (
    SELECT * EXCLUDE (change), 'fresh' AS origin FROM score_upsert WHERE change != 'kept'
    UNION ALL
    SELECT * EXCLUDE (change), 'kept' FROM score_upsert ANTI JOIN score_rollback USING (area_id, period)
    WHERE change = 'kept'
    UNION ALL
    SELECT * EXCLUDE (bad_run_id, outcome), outcome FROM score_rollback
    SEMI JOIN (FROM score_upsert WHERE change = 'kept') USING (area_id, period) WHERE outcome = 'restored'
)
SELECT items.*, period = max(period) OVER (PARTITION BY area_id) AS in_area_list,
       if(run_id = 'run-new', '2.0', code_version) AS code_version
FROM items LEFT JOIN run_versions USING (run_id)
