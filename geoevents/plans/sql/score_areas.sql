-- uses: area_risks
SELECT area_id, period, safety_score, color, crimes, accidents FROM area_risks WHERE variant = 'plain'
