SELECT identificador, xmin, ymin, xmax, ymax
FROM sizes
WHERE layer = 'road_edges'
    AND xmax >= 300200 AND xmin <= 300800 AND ymax >= 3400200 AND ymin <= 3400800
