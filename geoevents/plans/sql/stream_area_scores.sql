-- uses: score_areas
SELECT * FROM score_areas
