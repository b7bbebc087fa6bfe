-- region_dimension: restated in plain SQL over the input tables, as an independent check.
SELECT iso_a2_eh AS country,
       arg_min(admin, (part_index, shape_id)) FILTER (WHERE admin IS NOT NULL) AS admin,
       arg_min(continent, (part_index, shape_id)) FILTER (WHERE continent IS NOT NULL) AS continent,
       arg_min(pop_est, (part_index, shape_id)) FILTER (WHERE pop_est IS NOT NULL) AS pop_est,
       count(*) AS parts, list(geometry ORDER BY part_index, shape_id) AS geometries
FROM region_shapes GROUP BY iso_a2_eh
