SELECT layer, identificador, any_value(f.geometria.kind) AS geometry_type,
    (count(*) FILTER (pos = 0))::INT AS path_count, count(pos)::INT AS vertex_count,
    count(z)::INT AS z_count, coalesce(sum(step), 0) AS length, any_value(nome) AS nome
FROM features f
LEFT JOIN vertices USING (layer, identificador)
LEFT JOIN (SELECT 'roads' AS layer, identificador, nome FROM roads) USING (layer, identificador)
WHERE layer IN ('roads', 'water_areas')
GROUP BY layer, identificador
