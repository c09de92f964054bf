-- uses: latest_scores
SELECT *, 'AREA#' || area_id AS pk, 'PERIOD#' || replace(period, '-', '') AS sk FROM latest_scores
