-- insecure_hosts_by_country: restated in plain SQL over the input tables, as an independent check.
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
base AS (SELECT *, coalesce(list_bool_or(list_transform(services, lambda s: (coalesce(s.tls.version_selected IN ('TLSv1_0', 'TLSv1_1'), false)
         OR coalesce(s.smb.smbv1_support, false)
         OR coalesce(s.smb.smb_version.major = 1, false)
         OR coalesce(list_bool_or(list_transform(s.ssh.kex_init_message.client_to_server_ciphers,
                lambda c: coalesce(lower(c) LIKE '%cbc%' OR (lower(c) NOT LIKE '%aes%' AND lower(c) NOT LIKE '%chacha%'), false))), false)
         OR coalesce(list_bool_or(list_transform(s.ssh.kex_init_message.server_to_client_ciphers,
                lambda c: coalesce(lower(c) LIKE '%cbc%' OR (lower(c) NOT LIKE '%aes%' AND lower(c) NOT LIKE '%chacha%'), false))), false)))), false) AS insecure
         FROM snap WHERE len(services) > 0),
sided AS (
    SELECT 'cohort' AS side, * FROM base WHERE autonomous_system.asn = 64777
    UNION ALL SELECT 'all' AS side, * FROM base
)
SELECT side, location.country_code AS country_code, count(*) AS hosts, CAST(count_if(insecure) AS BIGINT) AS insecure_hosts,
       count_if(insecure) / count(*) AS rate
FROM sided GROUP BY side, location.country_code
