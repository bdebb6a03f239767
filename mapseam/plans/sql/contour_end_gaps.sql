WITH loose AS (
    SELECT identificador, part, which_end, geometria.parts[1][1][1].z AS height,
        path[place].x AS x, path[place].y AS y
    FROM (
        SELECT *, unnest(['first', 'last']) AS which_end, unnest([1, -1]) AS place
        FROM paths JOIN contours USING (identificador)
        WHERE layer = 'contours' AND (path[1].x <> path[-1].x OR path[1].y <> path[-1].y)
    )
    QUALIFY count(*) OVER (PARTITION BY height, x, y) = 1
)
SELECT a.identificador, a.part, a.which_end, b.identificador AS other_id,
    sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS gap
FROM loose a JOIN loose b ON a.height = b.height AND a.identificador <> b.identificador
WHERE gap < 1
QUALIFY row_number() OVER (
    PARTITION BY a.identificador, a.part, a.which_end ORDER BY gap, other_id
) = 1
