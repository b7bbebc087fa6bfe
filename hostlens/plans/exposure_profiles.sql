-- exposure_profiles: restated in plain SQL over the input tables, as an independent check.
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
entries AS (
    SELECT DISTINCT host_identifier.ipv4 AS ipv4, autonomous_system.asn AS asn, s.port AS port, coalesce(lower(trim(s.service_name, ' ' || chr(9) || chr(10) || chr(13))), '') AS name
    FROM (SELECT *, unnest(services) AS s FROM snap) WHERE s IS NOT NULL
),
profiled AS (
    SELECT ipv4, asn, string_agg(name || '/' || coalesce(port::VARCHAR, ''), ',' ORDER BY port NULLS FIRST, name) AS profile
    FROM entries GROUP BY ipv4, asn
),
counted AS (
    SELECT profile, count(*) AS hosts, coalesce(count_if(asn = 64777), 0)::BIGINT AS cohort_hosts, coalesce(count_if(asn <> 64777), 0)::BIGINT AS rest_hosts
    FROM profiled GROUP BY profile
)
SELECT *, cohort_share / nullif(rest_share, 0) AS lift FROM (
    SELECT *, cohort_hosts / nullif(sum(cohort_hosts) OVER (), 0) AS cohort_share, rest_hosts / nullif(sum(rest_hosts) OVER (), 0) AS rest_share FROM counted)
