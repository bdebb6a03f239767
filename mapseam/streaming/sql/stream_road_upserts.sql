SELECT r.* EXCLUDE (layer), vertex_count, length
FROM (
    SELECT 'road_edits' AS layer, identificador, edit_id, valor_posicao_vertical_transportes,
        valor_tipo_troco_rodoviario
    FROM winning_edits
    WHERE edit_kind <> 'delete'
    UNION ALL
    SELECT 'roads', identificador, NULL, valor_posicao_vertical_transportes,
        valor_tipo_troco_rodoviario
    FROM roads
    WHERE identificador NOT IN (SELECT identificador FROM winning_edits)
) r
JOIN sizes s ON s.layer = r.layer AND s.identificador = coalesce(edit_id, r.identificador)
