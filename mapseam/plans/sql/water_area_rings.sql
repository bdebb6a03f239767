SELECT identificador, part, ring, ring > 0 AS is_hole, count(*)::INT AS vertex_count,
    sum(step) AS length, min(z) AS z_min, max(z) AS z_max
FROM vertices
WHERE layer = 'water_areas'
GROUP BY identificador, part, ring
