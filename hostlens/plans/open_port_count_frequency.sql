-- open_port_count_frequency: restated in plain SQL over the input tables, as an independent check.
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
)
SELECT side, location.continent AS continent, num_open_ports, count(*) AS hosts FROM sided GROUP BY ALL
