-- weak_ssh_cipher_counts: restated in plain SQL over the input tables, as an independent check.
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
svc AS (SELECT autonomous_system.asn = 64777 AS is_cohort, unnest(services) AS s FROM snap),
offered AS (
    SELECT is_cohort, unnest(list_distinct(list_filter(list_transform(
               list_concat(coalesce(s.ssh.kex_init_message.client_to_server_ciphers, []::VARCHAR[]),
                           coalesce(s.ssh.kex_init_message.server_to_client_ciphers, []::VARCHAR[])),
               lambda c: lower(c)), lambda c: c IS NOT NULL))) AS cipher
    FROM svc WHERE s IS NOT NULL
),
sided AS (
    SELECT 'cohort' AS side, cipher FROM offered WHERE is_cohort
    UNION ALL SELECT 'all' AS side, cipher FROM offered
)
SELECT side, cipher, count(*) AS services,
       (cipher LIKE '%cbc%' OR (cipher NOT LIKE '%aes%' AND cipher NOT LIKE '%chacha%')) AS weak
FROM sided GROUP BY side, cipher
