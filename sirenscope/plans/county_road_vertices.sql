-- Vertices of the DAVIDSON segment lines, in order.
SELECT XDSegID, FRC, CAST(k - 1 AS INTEGER) AS vertex_idx, geometry[k].lon AS lon, geometry[k].lat AS lat
FROM (SELECT XDSegID, FRC, geometry, unnest(generate_series(1, len(geometry))) AS k
      FROM roads WHERE County = 'DAVIDSON' AND len(geometry) > 0)
