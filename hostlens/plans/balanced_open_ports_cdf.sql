-- balanced_open_ports_cdf: restated in plain SQL over the input tables, as an independent check.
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
weighted AS (
    SELECT location.continent AS continent, len(ports_list)::BIGINT AS num_open_ports,
           least(1, 10000 / count(*) OVER (PARTITION BY location.country)) AS weight
    FROM snap
),
points AS (SELECT continent, num_open_ports, sum(weight) AS weight FROM weighted WHERE continent IS NOT NULL AND num_open_ports IS NOT NULL GROUP BY ALL)
SELECT continent, num_open_ports, sum(weight) OVER (PARTITION BY continent ORDER BY num_open_ports) / sum(weight) OVER (PARTITION BY continent) AS cdf
FROM points
