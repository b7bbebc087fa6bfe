-- cohort_os_share_gap: restated in plain SQL over the input tables, as an independent check.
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
base AS (SELECT *, lower(operating_system.vendor || ' ' || operating_system.product) AS os FROM snap
         WHERE operating_system.vendor IS NOT NULL AND operating_system.product IS NOT NULL AND location.continent IS NOT NULL),
sided AS (
    SELECT 'cohort' AS side, * FROM base WHERE autonomous_system.asn = 64777
    UNION ALL SELECT 'all' AS side, * FROM base
),
counts AS (SELECT side, location.continent AS continent, os, count(*) AS n FROM sided GROUP BY ALL),
totals AS (SELECT side, continent, sum(n) AS t FROM counts GROUP BY ALL),
keys AS (SELECT DISTINCT continent, os FROM counts),
shares AS (
    SELECT k.continent, k.os,
           (SELECT coalesce((SELECT n FROM counts c WHERE c.side = 'cohort' AND c.continent = k.continent AND c.os = k.os), 0) / t.t
            FROM totals t WHERE t.side = 'cohort' AND t.continent = k.continent) AS cohort_share,
           (SELECT coalesce((SELECT n FROM counts c WHERE c.side = 'all' AND c.continent = k.continent AND c.os = k.os), 0) / t.t
            FROM totals t WHERE t.side = 'all' AND t.continent = k.continent) AS all_share
    FROM keys k
)
SELECT continent, os, cohort_share, all_share, cohort_share - all_share AS gap FROM shares
