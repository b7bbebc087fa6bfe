-- ingest_advisory_feeds: restated in plain SQL over the input tables, as an independent check.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cve.CVE_data_meta.ID
                                     ORDER BY TRY_CAST(strptime(lastModifiedDate, '%Y-%m-%dT%H:%MZ') AS TIMESTAMP) DESC NULLS LAST) AS rn
        FROM advisories WHERE cve.CVE_data_meta.ID IS NOT NULL
    ) WHERE rn = 1
)
SELECT cve.CVE_data_meta.ID AS cve_id, feed_year,
       try_strptime(publishedDate, '%Y-%m-%dT%H:%MZ') AS published_at,
       try_strptime(lastModifiedDate, '%Y-%m-%dT%H:%MZ') AS last_modified_at,
       CAST(coalesce(len(configurations.nodes), 0) AS BIGINT) AS node_count,
       CAST(coalesce(list_sum(list_transform(configurations.nodes, lambda n: coalesce(len(n.cpe_match), 0))), 0) AS BIGINT) AS pattern_count
FROM kept
