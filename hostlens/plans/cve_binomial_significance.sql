-- cve_binomial_significance: restated in plain SQL over the input tables, as an independent check.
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
flagged AS (
    SELECT s.*, CASE WHEN m.host_ip IS NULL THEN 0 ELSE 1 END AS has_cve
    FROM snap s LEFT JOIN matched m ON s.host_identifier.ipv4 = m.host_ip
),
sided AS (
    SELECT 'cohort' AS side, * FROM flagged WHERE autonomous_system.asn = 64777
    UNION ALL SELECT 'rest' AS side, * FROM flagged WHERE autonomous_system.asn <> 64777
),
prev AS (
    SELECT side, location.country AS country, min(location.country_code) AS country_code,
           CAST(sum(has_cve) AS BIGINT) AS hosts_with_cve, count(*) AS host_count,
           (((20000 * sum(has_cve) + count(*)) // (2 * count(*))) / 100.0) AS percentage_with_cve
    FROM sided GROUP BY side, location.country
),
cohort AS (SELECT * FROM prev WHERE side = 'cohort' AND host_count >= 100),
rest AS (SELECT * FROM prev WHERE side = 'rest'),
paired AS (
    SELECT c.country, c.hosts_with_cve, c.host_count, r.percentage_with_cve / 100.0 AS baseline_p
    FROM cohort c JOIN rest r ON c.country IS NOT DISTINCT FROM r.country
),
terms AS (
    SELECT country, host_count AS n, baseline_p AS p,
           unnest(generate_series(greatest(hosts_with_cve, 1), host_count)) AS j
    FROM paired WHERE baseline_p > 0 AND baseline_p < 1
),
tails AS (
    SELECT country, sum(exp(lgamma(n + 1) - lgamma(j + 1) - lgamma(n - j + 1) + j * ln(p) + (n - j) * ln(1 - p))) AS tail
    FROM terms GROUP BY country
)
SELECT p.country, p.hosts_with_cve, p.host_count, p.baseline_p,
       CASE WHEN greatest(p.hosts_with_cve, 1) > p.host_count THEN 0.0
            WHEN p.baseline_p <= 0 THEN 0.0 WHEN p.baseline_p >= 1 THEN 1.0
            ELSE least(t.tail, 1.0) END AS p_value
FROM paired p LEFT JOIN tails t ON p.country IS NOT DISTINCT FROM t.country
