-- uses: run_versions
WITH writes AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, period ORDER BY updated_at DESC, run_id DESC) AS age
    FROM (SELECT DISTINCT * FROM stored_scores)
    LEFT JOIN run_versions USING (run_id)
)
SELECT area_id, period, c.run_id, c.safety_score, c.status, c.outputs, c.code_version, c.input_paths,
       p.run_id AS previous_run_id, p.safety_score AS previous_score, p.code_version AS previous_code_version,
       coalesce(c.code_version != p.code_version, false) AS code_changed
FROM (FROM writes WHERE age = 1) c
LEFT JOIN (FROM writes WHERE age = 2) p USING (area_id, period)
