-- host_services_flat: restated in plain SQL over the input tables, as an independent check.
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
)
SELECT ipv4, position, s.port AS port, s.service_name AS service_name, s.tls.version_selected AS tls_version,
       s.smb.smbv1_support AS smbv1_support, s.smb.smb_version.major AS smb_major,
       s.ssh.kex_init_message.client_to_server_ciphers AS client_ciphers,
       s.ssh.kex_init_message.server_to_client_ciphers AS server_ciphers
FROM (SELECT host_identifier.ipv4 AS ipv4, CAST(generate_subscripts(services, 1) AS BIGINT) AS position,
             unnest(services) AS s FROM snap)
WHERE s IS NOT NULL
