SELECT identificador, height, z_min, z_max,
    CASE WHEN vertex_count = 0 THEN 'no_geometry'
        WHEN height IS NULL THEN 'no_height'
        WHEN z_min <> z_max THEN 'not_level'
        WHEN height % 5 <> 0 THEN 'off_interval'
        ELSE 'ok' END AS status
FROM (
    SELECT identificador, any_value(z) FILTER (part = 0 AND ring = 0 AND pos = 0) AS height,
        min(z) AS z_min, max(z) AS z_max, count(pos) AS vertex_count
    FROM features LEFT JOIN vertices USING (layer, identificador)
    WHERE layer = 'contours'
    GROUP BY identificador
)
