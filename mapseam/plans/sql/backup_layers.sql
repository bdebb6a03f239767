SELECT layer || '_bk' AS backup_name, lot_id, count(*) AS row_count,
    count(*) - count(geometria) AS null_geometries,
    sum(vertex_count)::BIGINT AS vertex_count, sum(length) AS length
FROM features JOIN sizes USING (layer, identificador)
WHERE layer IN ('contours', 'roads', 'road_edges', 'breaklines', 'water_axes', 'water_areas')
GROUP BY layer, lot_id
