SELECT identificador, part,
    (row_number() OVER (PARTITION BY identificador, part ORDER BY kept.pos) - 1)::INT AS pos,
    x_mm, y_mm, z
FROM (
    SELECT * FROM vertices
    WHERE layer = 'road_edges'
    QUALIFY [x_mm, y_mm] IS DISTINCT FROM
        lag([x_mm, y_mm]) OVER (PARTITION BY identificador, part ORDER BY pos)
) kept
QUALIFY count(*) OVER (PARTITION BY identificador, part) > 1
