-- smb_version_mix: restated in plain SQL over the input tables, as an independent check.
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
    SELECT location.country_code AS code, autonomous_system.asn = 64777 AS is_cohort, unnest(services) AS s FROM snap
),
smb AS (SELECT code, is_cohort, s.smb AS m FROM svc WHERE s IS NOT NULL AND s.smb IS NOT NULL),
sided AS (
    SELECT 'cohort' AS side, * FROM smb WHERE is_cohort
    UNION ALL SELECT 'all' AS side, * FROM smb
),
counts AS (
    SELECT side, code AS country_code, m.smb_version.major AS major, m.smb_version.minor AS minor,
           m.smbv1_support AS smbv1_support, count(*) AS services
    FROM sided GROUP BY ALL
)
SELECT *, services / sum(services) OVER (PARTITION BY side, country_code) AS share FROM counts
