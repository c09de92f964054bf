SELECT * FROM stored_scores
QUALIFY row_number() OVER (PARTITION BY area_id, period ORDER BY updated_at DESC, run_id DESC) = 1
