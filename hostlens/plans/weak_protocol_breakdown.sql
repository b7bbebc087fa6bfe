-- weak_protocol_breakdown: restated in plain SQL over the input tables, as an independent check.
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
per_host AS (
    SELECT location.country_code AS code, autonomous_system.asn = 64777 AS is_cohort,
           coalesce(len(services), 0) AS services,
           coalesce(len(list_filter(services, lambda s: s IS NOT NULL AND coalesce(s.tls.version_selected IN ('TLSv1_0', 'TLSv1_1'), false))), 0) AS weak_tls,
           coalesce(len(list_filter(services, lambda s: s IS NOT NULL AND (coalesce(s.smb.smbv1_support, false) OR coalesce(s.smb.smb_version.major = 1, false)))), 0) AS smbv1,
           coalesce(len(list_filter(services, lambda s: s IS NOT NULL AND (coalesce(list_bool_or(list_transform(s.ssh.kex_init_message.client_to_server_ciphers,
                lambda c: coalesce(lower(c) LIKE '%cbc%' OR (lower(c) NOT LIKE '%aes%' AND lower(c) NOT LIKE '%chacha%'), false))), false)
         OR coalesce(list_bool_or(list_transform(s.ssh.kex_init_message.server_to_client_ciphers,
                lambda c: coalesce(lower(c) LIKE '%cbc%' OR (lower(c) NOT LIKE '%aes%' AND lower(c) NOT LIKE '%chacha%'), false))), false)))), 0) AS weak_ssh,
           coalesce(len(list_filter(services, lambda s: s IS NOT NULL AND (coalesce(s.tls.version_selected IN ('TLSv1_0', 'TLSv1_1'), false) OR (coalesce(s.smb.smbv1_support, false) OR coalesce(s.smb.smb_version.major = 1, false)) OR (coalesce(list_bool_or(list_transform(s.ssh.kex_init_message.client_to_server_ciphers,
                lambda c: coalesce(lower(c) LIKE '%cbc%' OR (lower(c) NOT LIKE '%aes%' AND lower(c) NOT LIKE '%chacha%'), false))), false)
         OR coalesce(list_bool_or(list_transform(s.ssh.kex_init_message.server_to_client_ciphers,
                lambda c: coalesce(lower(c) LIKE '%cbc%' OR (lower(c) NOT LIKE '%aes%' AND lower(c) NOT LIKE '%chacha%'), false))), false))))), 0) AS insecure
    FROM snap WHERE location.country_code IS NOT NULL
),
sided AS (
    SELECT 'cohort' AS side, * FROM per_host WHERE is_cohort
    UNION ALL SELECT 'all' AS side, * FROM per_host
),
agg AS (
    SELECT side, code AS country_code, CAST(sum(services) AS BIGINT) AS services,
           CAST(sum(weak_tls) AS BIGINT) AS weak_tls, CAST(sum(smbv1) AS BIGINT) AS smbv1,
           CAST(sum(weak_ssh) AS BIGINT) AS weak_ssh, CAST(sum(insecure) AS BIGINT) AS insecure
    FROM sided GROUP BY side, code HAVING sum(services) > 0
)
SELECT side, country_code, services, weak_tls, smbv1, weak_ssh, insecure,
       weak_tls / services AS weak_tls_share, smbv1 / services AS smbv1_share,
       weak_ssh / services AS weak_ssh_share, insecure / services AS insecure_share
FROM agg
