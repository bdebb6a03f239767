SELECT r.identificador, edit_id, xmin, ymin, xmax, ymax,
    (xmax >= 300200 AND xmin <= 300800 AND ymax >= 3400200 AND ymin <= 3400800) IS true AS found
FROM (
    SELECT 'road_edits' AS layer, identificador, edit_id
    FROM winning_edits
    WHERE edit_kind <> 'delete'
    UNION ALL
    SELECT 'roads', identificador, NULL
    FROM roads
    WHERE identificador NOT IN (SELECT identificador FROM winning_edits)
) r
JOIN sizes s ON s.layer = r.layer AND s.identificador = coalesce(edit_id, r.identificador)
