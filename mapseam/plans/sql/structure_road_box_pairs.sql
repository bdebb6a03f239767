SELECT s.identificador AS structure_id, r.identificador AS road_id,
    least(s.xmax, r.xmax) - greatest(s.xmin, r.xmin) AS overlap_width,
    least(s.ymax, r.ymax) - greatest(s.ymin, r.ymin) AS overlap_height
FROM sizes s
JOIN sizes r ON s.xmin <= r.xmax AND r.xmin <= s.xmax AND s.ymin <= r.ymax AND r.ymin <= s.ymax
WHERE s.layer = 'structures' AND r.layer = 'roads'
