-- advisory_patterns_flat: restated in plain SQL over the input tables, as an independent check.
SELECT cve_id, CAST(node_index AS BIGINT) AS node_index, CAST(match_index AS BIGINT) AS match_index,
       m.cpe23Uri AS cpe, m.vulnerable AS vulnerable
FROM (
    SELECT cve_id, node_index, generate_subscripts(n.cpe_match, 1) AS match_index, unnest(n.cpe_match) AS m
    FROM (SELECT cve.CVE_data_meta.ID AS cve_id, generate_subscripts(configurations.nodes, 1) AS node_index,
                 unnest(configurations.nodes) AS n FROM advisories)
)
