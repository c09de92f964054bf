-- uses: current_writes
SELECT * FROM current_writes QUALIFY period = max(period) OVER (PARTITION BY area_id)
