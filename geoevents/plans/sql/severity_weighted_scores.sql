-- uses: area_risks, score_areas
SELECT area_id, period, risk, w.safety_score, w.color, p.color AS plain_color
FROM area_risks w
JOIN score_areas p USING (area_id, period)
WHERE variant = 'severity'
