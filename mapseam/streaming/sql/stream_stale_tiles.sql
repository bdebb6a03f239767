SELECT tile_x, tile_y, count(DISTINCT edit_id) AS edit_count,
    count(DISTINCT identificador) AS road_count, max(edited_at) AS last_edited_at
FROM (
    SELECT *, unnest(generate_series(floor(ymin / 250)::BIGINT, floor(ymax / 250)::BIGINT)) AS tile_y
    FROM (
        SELECT e.edit_id, e.identificador, e.edited_at, ymin, ymax,
            unnest(generate_series(floor(xmin / 250)::BIGINT, floor(xmax / 250)::BIGINT)) AS tile_x
        FROM (
            SELECT *, 'roads' AS layer, identificador AS shape FROM valid_edits
            UNION ALL SELECT *, 'road_edits', edit_id FROM valid_edits WHERE edit_kind <> 'delete'
        ) e
        JOIN sizes s ON s.layer = e.layer AND s.identificador = e.shape
    )
)
GROUP BY tile_x, tile_y
