SELECT l.id, l.via_rodov_limite_id, w.edit_id,
    if(w.edit_kind = 'delete', 'road_deleted', 'level_changed') AS reason
FROM road_links l
JOIN roads r ON r.identificador = l.seg_via_rodov_id
JOIN winning_edits w ON w.identificador = r.identificador
WHERE w.edit_kind = 'delete'
    OR w.valor_posicao_vertical_transportes IS DISTINCT FROM r.valor_posicao_vertical_transportes
