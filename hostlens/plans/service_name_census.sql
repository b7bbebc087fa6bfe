-- service_name_census: restated in plain SQL over the input tables, as an independent check.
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
listed AS (
    SELECT host_identifier.ipv4 AS ipv4, autonomous_system.asn AS asn, s.port AS port, lower(trim(s.service_name, ' ' || chr(9) || chr(10) || chr(13))) AS service_name
    FROM (SELECT *, unnest(services) AS s FROM snap) WHERE s IS NOT NULL
),
sided AS (SELECT 'cohort' AS side, * FROM listed WHERE asn = 64777 UNION ALL SELECT 'all', * FROM listed)
SELECT side, l.service_name, count(*) AS services, count(DISTINCT ipv4) AS hosts, r.port AS registered_port,
       CASE WHEN r.port IS NOT NULL THEN count_if(l.port = r.port)::BIGINT END AS on_registered_port,
       CASE WHEN r.port IS NOT NULL THEN count_if(l.port = r.port) / count(*) END AS registered_share
FROM sided l LEFT JOIN port_registry r ON l.service_name = r.service_name GROUP BY side, l.service_name, r.port
