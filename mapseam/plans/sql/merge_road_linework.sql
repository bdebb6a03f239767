SELECT layer, identificador AS feature_id, part,
    (1 + count(*) FILTER (step_mm > 0))::INT AS vertex_count, sum(step_mm) / 1000 AS length,
    arg_min([x_mm, y_mm], pos) = arg_max([x_mm, y_mm], pos) AS is_closed
FROM (
    SELECT *,
        sqrt((x_mm - lag(x_mm) OVER along) ** 2 + (y_mm - lag(y_mm) OVER along) ** 2) AS step_mm
    FROM vertices
    WHERE layer IN ('roads', 'road_edges', 'connectors')
    WINDOW along AS (PARTITION BY layer, identificador, part ORDER BY pos)
)
GROUP BY layer, identificador, part
HAVING sum(step_mm) > 0
