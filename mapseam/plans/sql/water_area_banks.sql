SELECT identificador, coalesce(len(flatten(geometria.parts)), 0)::INT AS ring_count,
    vertex_count, length
FROM water_areas JOIN sizes USING (identificador)
WHERE layer = 'water_areas'
