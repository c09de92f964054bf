-- uses: current_writes
WITH ledger AS (
    SELECT *, (TRY_CAST(row_counts AS JSON) -> '$.scores')::VARCHAR AS scores FROM score_runs
), written AS (
    SELECT run_id, count(DISTINCT (area_id, period)) AS n FROM stored_scores GROUP BY run_id
), held AS (
    SELECT run_id, count(*) AS n FROM current_writes GROUP BY run_id
)
SELECT run_id, started_at IS NOT NULL AS in_ledger, status,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       if(regexp_full_match(scores, '-?\d+'), TRY_CAST(scores AS BIGINT), NULL) AS reported_scores,
       coalesce(written.n, 0) AS written_scores, coalesce(held.n, 0) AS current_scores,
       reported_scores IS NOT DISTINCT FROM written_scores AS counts_agree
FROM ledger
FULL JOIN written USING (run_id)
LEFT JOIN held USING (run_id)
