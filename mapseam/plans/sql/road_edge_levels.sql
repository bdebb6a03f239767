SELECT *, NOT (other_links > 0 AND ground_links + unknown_links = 0) AS is_snapped,
    ground_links > 0 AND other_links > 0 AS is_mixed
FROM (
    SELECT e.identificador,
        count(l.id) FILTER (r.valor_posicao_vertical_transportes = '0') AS ground_links,
        count(l.id) FILTER (r.valor_posicao_vertical_transportes IS NULL) AS unknown_links,
        count(l.id) FILTER (r.valor_posicao_vertical_transportes <> '0') AS other_links
    FROM road_edges e
    LEFT JOIN road_links l ON l.via_rodov_limite_id = e.identificador
    LEFT JOIN roads r ON r.identificador = l.seg_via_rodov_id
    GROUP BY e.identificador
)
