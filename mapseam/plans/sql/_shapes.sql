-- Every feature, path and vertex of every layer, and each feature's size.
WITH features AS (
    SELECT 'contours' AS layer, identificador, lot_id, geometria FROM contours
    UNION ALL SELECT 'roads', identificador, lot_id, geometria FROM roads
    UNION ALL SELECT 'road_edges', identificador, lot_id, geometria FROM road_edges
    UNION ALL SELECT 'breaklines', identificador, lot_id, geometria FROM breaklines
    UNION ALL SELECT 'water_axes', identificador, lot_id, geometria FROM water_axes
    UNION ALL SELECT 'water_areas', identificador, lot_id, geometria FROM water_areas
    UNION ALL SELECT 'structures', identificador, lot_id, geometria FROM structures
    UNION ALL SELECT 'connectors', gid, NULL, geom FROM connectors
    UNION ALL SELECT DISTINCT 'road_edits', edit_id, lot_id, geometria FROM road_edits
),
feature_parts AS (
    SELECT layer, identificador, unnest(geometria.parts) AS rings,
        (generate_subscripts(geometria.parts, 1) - 1)::INT AS part
    FROM features
),
paths AS (
    SELECT layer, identificador, part, unnest(rings) AS path,
        (generate_subscripts(rings, 1) - 1)::INT AS ring
    FROM feature_parts
),
vertices AS (
    SELECT layer, identificador, part, ring, pos, v.x, v.y, v.z,
        round_even(v.x * 1000, 0)::BIGINT AS x_mm,
        round_even(v.y * 1000, 0)::BIGINT AS y_mm,
        sqrt((v.x - lag(v.x) OVER along) ** 2 + (v.y - lag(v.y) OVER along) ** 2) AS step
    FROM (
        SELECT layer, identificador, part, ring, unnest(path) AS v,
            (generate_subscripts(path, 1) - 1)::INT AS pos
        FROM paths
    )
    WINDOW along AS (PARTITION BY layer, identificador, part, ring ORDER BY pos)
),
sizes AS (
    SELECT layer, identificador, count(pos)::INT AS vertex_count, coalesce(sum(step), 0) AS length,
        min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
    FROM features LEFT JOIN vertices USING (layer, identificador)
    GROUP BY layer, identificador
),
valid_edits AS (
    SELECT DISTINCT * FROM road_edits
    WHERE identificador IS NOT NULL AND edited_at IS NOT NULL AND (
        edit_kind = 'delete'
        OR edit_kind IN ('insert', 'update') AND len(geometria.parts) > 0
            AND geometria.kind IN ('LineString', 'MultiLineString') AND geometria.srid = 5016
    )
),
winning_edits AS (
    SELECT * FROM valid_edits
    QUALIFY row_number() OVER (PARTITION BY identificador ORDER BY edited_at DESC, edit_id DESC) = 1
)
