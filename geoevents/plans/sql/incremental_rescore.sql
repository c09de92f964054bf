-- uses: area_risks
SELECT area_id, period, n.safety_score, n.color, n.crimes, n.accidents,
       o.safety_score AS old_safety_score, o.color AS old_color
FROM (FROM area_risks WHERE variant = 'plain') n
LEFT JOIN (FROM area_risks WHERE variant = 'old') o USING (area_id, period)
WHERE o.peak IS NULL OR n.crimes != o.crimes OR n.accidents != o.accidents OR n.peak != o.peak
