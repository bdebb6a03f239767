SELECT identificador, lot_id, vertex_count
FROM road_edges JOIN sizes USING (identificador)
WHERE layer = 'road_edges'
    AND NOT EXISTS (SELECT * FROM road_links WHERE via_rodov_limite_id = identificador)
