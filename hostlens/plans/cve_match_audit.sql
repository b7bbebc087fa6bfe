-- cve_match_audit: restated in plain SQL over the input tables, as an independent check.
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
    SELECT cve_id, m.cpe23Uri AS cpe, m.vulnerable, m.versionStartIncluding AS low, m.versionEndExcluding AS high FROM (
        SELECT cve.CVE_data_meta.ID AS cve_id, unnest(n.cpe_match) AS m
        FROM (SELECT cve, unnest(configurations.nodes) AS n FROM advisories)
    )
),
host_uris AS (
    SELECT host_identifier.ipv4 AS host_ip, operating_system.uniform_resource_identifier AS uri FROM snap
    WHERE (operating_system.uniform_resource_identifier IS NOT NULL AND len(string_split(operating_system.uniform_resource_identifier, ':')) = 13 AND len(list_filter(string_split(operating_system.uniform_resource_identifier, ':')[4:13], lambda f: f = '*')) <= 7)
),
valid_patterns AS (SELECT * FROM patterns p WHERE (p.cpe IS NOT NULL AND len(string_split(p.cpe, ':')) = 13 AND len(list_filter(string_split(p.cpe, ':')[4:13], lambda f: f = '*')) <= 7)),
checked AS (
    SELECT h.host_ip, p.cve_id, string_split(h.uri, ':')[3] = string_split(p.cpe, ':')[3] AS kind, coalesce(p.vulnerable, false) AS flag,
           (low IS NULL OR coalesce(CASE WHEN regexp_full_match(string_split(h.uri, ':')[6], '[0-9]+([.][0-9]+)*') THEN list_resize(list_transform(string_split(string_split(h.uri, ':')[6], '.'), lambda p: TRY_CAST(p AS HUGEINT)), 12, 0) END >= CASE WHEN regexp_full_match(low, '[0-9]+([.][0-9]+)*') THEN list_resize(list_transform(string_split(low, '.'), lambda p: TRY_CAST(p AS HUGEINT)), 12, 0) END, false))
           AND (high IS NULL OR coalesce(CASE WHEN regexp_full_match(string_split(h.uri, ':')[6], '[0-9]+([.][0-9]+)*') THEN list_resize(list_transform(string_split(string_split(h.uri, ':')[6], '.'), lambda p: TRY_CAST(p AS HUGEINT)), 12, 0) END < CASE WHEN regexp_full_match(high, '[0-9]+([.][0-9]+)*') THEN list_resize(list_transform(string_split(high, '.'), lambda p: TRY_CAST(p AS HUGEINT)), 12, 0) END, false)) AS in_range
    FROM host_uris h JOIN valid_patterns p ON string_split(p.cpe, ':')[4] IN ('*', string_split(h.uri, ':')[4]) AND string_split(p.cpe, ':')[5] IN ('*', string_split(h.uri, ':')[5]) AND string_split(p.cpe, ':')[6] IN ('*', string_split(h.uri, ':')[6]) AND string_split(p.cpe, ':')[7] IN ('*', string_split(h.uri, ':')[7]) AND string_split(p.cpe, ':')[8] IN ('*', string_split(h.uri, ':')[8]) AND string_split(p.cpe, ':')[9] IN ('*', string_split(h.uri, ':')[9]) AND string_split(p.cpe, ':')[10] IN ('*', string_split(h.uri, ':')[10]) AND string_split(p.cpe, ':')[11] IN ('*', string_split(h.uri, ':')[11]) AND string_split(p.cpe, ':')[12] IN ('*', string_split(h.uri, ':')[12]) AND string_split(p.cpe, ':')[13] IN ('*', string_split(h.uri, ':')[13])
    WHERE p.cve_id IS NOT NULL
)
SELECT cve_id, count(DISTINCT host_ip) AS hosts, count(DISTINCT CASE WHEN kind THEN host_ip END) AS same_kind_hosts,
       count(DISTINCT CASE WHEN flag THEN host_ip END) AS vulnerable_hosts, count(DISTINCT CASE WHEN in_range THEN host_ip END) AS in_range_hosts,
       count(DISTINCT CASE WHEN kind AND flag AND in_range THEN host_ip END) AS confirmed_hosts
FROM checked GROUP BY cve_id
