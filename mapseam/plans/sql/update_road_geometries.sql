SELECT r.identificador, edit_id, r.valor_posicao_vertical_transportes, nome, vertex_count, length
FROM roads r
LEFT JOIN (
    SELECT identificador, first(edit_id ORDER BY edited_at DESC, edit_id DESC) AS edit_id
    FROM valid_edits
    WHERE edit_kind = 'update'
    GROUP BY identificador
) USING (identificador)
JOIN sizes s ON s.layer = if(edit_id IS NULL, 'roads', 'road_edits')
    AND s.identificador = coalesce(edit_id, r.identificador)
