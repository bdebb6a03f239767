SELECT identificador, part, max(rise) AS max_rise, first(pos ORDER BY rise DESC, pos) AS worst_pos,
    (count(*) FILTER (rise > 0.25))::INT AS rising_vertices,
    arg_max(z, pos) > arg_min(z, pos) AS ends_higher
FROM (
    SELECT *, z - min(z) OVER (PARTITION BY identificador, part ORDER BY pos) AS rise
    FROM vertices
    WHERE layer = 'water_axes'
)
GROUP BY identificador, part
HAVING max(rise) > 0.25
