SELECT x_mm, y_mm, count(DISTINCT identificador)::INT AS road_count, min(z) AS z_min,
    max(z) AS z_max, first(identificador ORDER BY z DESC, identificador) AS highest_road_id
FROM (
    SELECT * FROM vertices
    WHERE layer = 'roads' AND z IS NOT NULL
    QUALIFY pos IN (0, max(pos) OVER (PARTITION BY identificador, part))
)
GROUP BY x_mm, y_mm
HAVING road_count > 1 AND z_max - z_min > 0.25
