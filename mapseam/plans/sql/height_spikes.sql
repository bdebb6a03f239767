SELECT layer, identificador, part, pos, z, (z_before + z_after) / 2 AS suggested_z
FROM (
    SELECT *, lag(z) OVER along AS z_before, lead(z) OVER along AS z_after
    FROM vertices
    WHERE layer IN ('roads', 'road_edges', 'breaklines', 'water_axes')
    WINDOW along AS (PARTITION BY layer, identificador, part ORDER BY pos)
)
WHERE z - z_before > 10 AND z - z_after > 10 OR z_before - z > 10 AND z_after - z > 10
