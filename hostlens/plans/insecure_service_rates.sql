-- insecure_service_rates: restated in plain SQL over the input tables, as an independent check.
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
svc AS (
    SELECT code, is_cohort, (coalesce(s.tls.version_selected IN ('TLSv1_0', 'TLSv1_1'), false)
         OR coalesce(s.smb.smbv1_support, false)
         OR coalesce(s.smb.smb_version.major = 1, false)
         OR coalesce(list_bool_or(list_transform(s.ssh.kex_init_message.client_to_server_ciphers,
                lambda c: coalesce(lower(c) LIKE '%cbc%' OR (lower(c) NOT LIKE '%aes%' AND lower(c) NOT LIKE '%chacha%'), false))), false)
         OR coalesce(list_bool_or(list_transform(s.ssh.kex_init_message.server_to_client_ciphers,
                lambda c: coalesce(lower(c) LIKE '%cbc%' OR (lower(c) NOT LIKE '%aes%' AND lower(c) NOT LIKE '%chacha%'), false))), false)) AS insecure FROM (
        SELECT location.country_code AS code, autonomous_system.asn = 64777 AS is_cohort, unnest(services) AS s
        FROM snap WHERE location.country IS NOT NULL
    )
),
cohort AS (SELECT code, count(*) AS total, CAST(count_if(insecure) AS BIGINT) AS insecure FROM svc WHERE is_cohort GROUP BY code),
base AS (SELECT code, count(*) AS total, CAST(count_if(insecure) AS BIGINT) AS insecure FROM svc GROUP BY code),
rates AS (
    SELECT coalesce(c.code, b.code) AS country,
           c.total AS cohort_total, c.insecure AS cohort_insecure, c.insecure / c.total AS cohort_insecure_rate,
           b.total AS baseline_total, b.insecure AS baseline_insecure, b.insecure / b.total AS baseline_insecure_rate
    FROM cohort c FULL OUTER JOIN base b ON c.code = b.code
)
SELECT * FROM rates
