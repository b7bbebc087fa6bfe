-- cpe_validity: restated in plain SQL over the input tables, as an independent check.
WITH patterns AS (
    SELECT cve_id, m.cpe23Uri AS cpe FROM (
        SELECT cve.CVE_data_meta.ID AS cve_id, unnest(n.cpe_match) AS m
        FROM (SELECT cve, unnest(configurations.nodes) AS n FROM advisories)
    )
),
cpes AS (
    SELECT operating_system.uniform_resource_identifier AS cpe FROM hosts
    UNION SELECT cpe FROM patterns
)
SELECT cpe, CAST(len(string_split(cpe, ':')) AS BIGINT) AS field_count,
       CASE WHEN len(string_split(cpe, ':')) >= 13 THEN CAST(len(list_filter(string_split(cpe, ':')[4:13], lambda f: f = '*')) AS BIGINT) END AS wildcards,
       (cpe IS NOT NULL AND len(string_split(cpe, ':')) = 13 AND len(list_filter(string_split(cpe, ':')[4:13], lambda f: f = '*')) <= 7) AS valid,
       CASE WHEN len(string_split(cpe, ':')) <> 13 THEN 'field_count'
            WHEN len(list_filter(string_split(cpe, ':')[4:13], lambda f: f = '*')) > 7 THEN 'too_many_wildcards' ELSE 'ok' END AS reason
FROM cpes WHERE cpe IS NOT NULL
