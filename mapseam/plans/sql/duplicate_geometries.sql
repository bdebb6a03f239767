SELECT layer, identificador, min(identificador) OVER alike AS keep_id,
    (count(*) OVER alike)::INT AS group_size
FROM (
    SELECT layer, identificador, list({part: part, xy: xy} ORDER BY part, ring) AS shape
    FROM (
        SELECT layer, identificador, part, ring,
            least(list([x, y] ORDER BY pos), list([x, y] ORDER BY pos DESC)) AS xy
        FROM vertices
        WHERE layer NOT IN ('connectors', 'road_edits')
        GROUP BY layer, identificador, part, ring
    )
    GROUP BY layer, identificador
)
WINDOW alike AS (PARTITION BY layer, shape)
QUALIFY identificador > keep_id
