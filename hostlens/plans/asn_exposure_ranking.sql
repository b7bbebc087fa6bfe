-- asn_exposure_ranking: restated in plain SQL over the input tables, as an independent check.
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
patterns AS (
    SELECT cve_id, m.cpe23Uri AS cpe FROM (
        SELECT cve.CVE_data_meta.ID AS cve_id, unnest(n.cpe_match) AS m
        FROM (SELECT cve, unnest(configurations.nodes) AS n FROM advisories)
    )
),
host_uris AS (
    SELECT host_identifier.ipv4 AS host_ip, operating_system.uniform_resource_identifier AS uri FROM snap
    WHERE (operating_system.uniform_resource_identifier IS NOT NULL AND len(string_split(operating_system.uniform_resource_identifier, ':')) = 13 AND len(list_filter(string_split(operating_system.uniform_resource_identifier, ':')[4:13], lambda f: f = '*')) <= 7)
),
valid_patterns AS (SELECT * FROM patterns p WHERE (p.cpe IS NOT NULL AND len(string_split(p.cpe, ':')) = 13 AND len(list_filter(string_split(p.cpe, ':')[4:13], lambda f: f = '*')) <= 7)),
cve_map AS (
    SELECT h.host_ip, p.cve_id, p.cpe FROM host_uris h JOIN valid_patterns p ON (string_split(p.cpe, ':')[4] = '*' OR string_split(p.cpe, ':')[4] = string_split(h.uri, ':')[4]) AND (string_split(p.cpe, ':')[5] = '*' OR string_split(p.cpe, ':')[5] = string_split(h.uri, ':')[5]) AND (string_split(p.cpe, ':')[6] = '*' OR string_split(p.cpe, ':')[6] = string_split(h.uri, ':')[6]) AND (string_split(p.cpe, ':')[7] = '*' OR string_split(p.cpe, ':')[7] = string_split(h.uri, ':')[7]) AND (string_split(p.cpe, ':')[8] = '*' OR string_split(p.cpe, ':')[8] = string_split(h.uri, ':')[8]) AND (string_split(p.cpe, ':')[9] = '*' OR string_split(p.cpe, ':')[9] = string_split(h.uri, ':')[9]) AND (string_split(p.cpe, ':')[10] = '*' OR string_split(p.cpe, ':')[10] = string_split(h.uri, ':')[10]) AND (string_split(p.cpe, ':')[11] = '*' OR string_split(p.cpe, ':')[11] = string_split(h.uri, ':')[11]) AND (string_split(p.cpe, ':')[12] = '*' OR string_split(p.cpe, ':')[12] = string_split(h.uri, ':')[12]) AND (string_split(p.cpe, ':')[13] = '*' OR string_split(p.cpe, ':')[13] = string_split(h.uri, ':')[13])
),
matched AS (SELECT DISTINCT host_ip FROM cve_map),
per_host AS (
    SELECT autonomous_system.asn AS asn,
           coalesce(list_bool_or(list_transform(services, lambda s: (coalesce(s.tls.version_selected IN ('TLSv1_0', 'TLSv1_1'), false)
         OR coalesce(s.smb.smbv1_support, false)
         OR coalesce(s.smb.smb_version.major = 1, false)
         OR coalesce(list_bool_or(list_transform(s.ssh.kex_init_message.client_to_server_ciphers,
                lambda c: coalesce(lower(c) LIKE '%cbc%' OR (lower(c) NOT LIKE '%aes%' AND lower(c) NOT LIKE '%chacha%'), false))), false)
         OR coalesce(list_bool_or(list_transform(s.ssh.kex_init_message.server_to_client_ciphers,
                lambda c: coalesce(lower(c) LIKE '%cbc%' OR (lower(c) NOT LIKE '%aes%' AND lower(c) NOT LIKE '%chacha%'), false))), false)))), false) AS insecure,
           m.host_ip IS NOT NULL AS has_cve
    FROM snap LEFT JOIN matched m ON snap.host_identifier.ipv4 = m.host_ip
    WHERE autonomous_system.asn IS NOT NULL
),
per_asn AS (SELECT asn, count(*) AS hosts, count_if(insecure) AS insecure_hosts, count_if(has_cve) AS cve_hosts
            FROM per_host GROUP BY asn)
SELECT CAST(row_number() OVER (ORDER BY hosts DESC, asn) AS BIGINT) AS rank, asn, hosts,
       CAST(insecure_hosts AS BIGINT) AS insecure_hosts, CAST(cve_hosts AS BIGINT) AS cve_hosts,
       insecure_hosts / hosts AS insecure_share, cve_hosts / hosts AS cve_share
FROM per_asn ORDER BY rank LIMIT 50
