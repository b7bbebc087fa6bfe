-- open_ports_crossing: restated in plain SQL over the input tables, as an independent check.
WITH snap AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY host_identifier.ipv4 ORDER BY last_updated_at DESC,
            (location.continent IS NOT NULL)::INT + (location.country IS NOT NULL)::INT + (location.country_code IS NOT NULL)::INT
            + (autonomous_system.asn IS NOT NULL)::INT + (autonomous_system.name IS NOT NULL)::INT
            + (operating_system.vendor IS NOT NULL)::INT + (operating_system.product IS NOT NULL)::INT
            + (operating_system.uniform_resource_identifier IS NOT NULL)::INT DESC,
            (ports_list IS NOT NULL)::INT DESC, (services IS NOT NULL)::INT DESC) AS rn
        FROM hosts
        WHERE regexp_full_match(host_identifier.ipv4, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
          AND list_bool_and(list_transform(string_split(host_identifier.ipv4, '.'),
                                           lambda p: TRY_CAST(p AS INTEGER) <= 255))
    ) WHERE rn = 1
),
base AS (SELECT *, CAST(len(ports_list) AS BIGINT) AS num_open_ports FROM snap
         WHERE location.continent IS NOT NULL AND ports_list IS NOT NULL),
sided AS (
    SELECT 'cohort' AS side, * FROM base WHERE autonomous_system.asn = 64777
    UNION ALL SELECT 'all' AS side, * FROM base
),
freq AS (SELECT side, location.continent AS continent, num_open_ports, count(*) AS hosts FROM sided GROUP BY ALL),
cdf AS (
SELECT side, continent, num_open_ports,
       sum(hosts) OVER (PARTITION BY side, continent ORDER BY num_open_ports) / sum(hosts) OVER (PARTITION BY side, continent) AS cdf
FROM freq
),
knots AS (SELECT side, continent, CAST(num_open_ports AS DOUBLE) AS kx, cdf AS ky FROM cdf WHERE num_open_ports > 0),
bounds AS (SELECT side, min(kx) AS a, max(kx) AS b FROM knots GROUP BY side),
conts AS (SELECT DISTINCT side, continent FROM knots),
grid AS (
    SELECT c.side, c.continent, r.i AS point_index,
           CASE WHEN r.i = 0 THEN bd.a WHEN r.i = 299 THEN bd.b ELSE bd.a * pow(bd.b / bd.a, r.i / 299.0) END AS x
    FROM conts c JOIN bounds bd ON bd.side = c.side, range(300) r(i)
),
nb AS (
    SELECT g.side, g.continent, g.point_index, g.x,
           max(k.kx) FILTER (WHERE k.kx <= g.x) AS x0, arg_max(k.ky, k.kx) FILTER (WHERE k.kx <= g.x) AS y0,
           min(k.kx) FILTER (WHERE k.kx >= g.x) AS x1, arg_min(k.ky, k.kx) FILTER (WHERE k.kx >= g.x) AS y1
    FROM grid g JOIN knots k ON k.side = g.side AND k.continent = g.continent
    GROUP BY g.side, g.continent, g.point_index, g.x
),
curve AS (
SELECT side, continent, CAST(point_index AS BIGINT) AS point_index, x,
       CASE WHEN x0 IS NULL THEN 0.0 WHEN x1 IS NULL THEN 1.0 WHEN x0 = x THEN y0
            ELSE y0 + (x - x0) * (y1 - y0) / (x1 - x0) END AS cdf
FROM nb
),
steps AS (
    SELECT side, continent, point_index, x, cdf,
           lead(x) OVER (PARTITION BY side, continent ORDER BY point_index) AS x1,
           lead(cdf) OVER (PARTITION BY side, continent ORDER BY point_index) AS y1
    FROM curve
)
SELECT side, continent,
       arg_min(x + (0.9 - cdf) * (x1 - x) / (y1 - cdf), point_index) FILTER (WHERE cdf < 0.9 AND y1 >= 0.9) AS x_cross
FROM steps GROUP BY side, continent
