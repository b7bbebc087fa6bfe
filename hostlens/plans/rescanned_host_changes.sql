-- rescanned_host_changes: restated in plain SQL over the input tables, as an independent check.
WITH d AS (SELECT DISTINCT * FROM hosts)
SELECT host_identifier.ipv4 AS ipv4, count(*) AS records, min(last_updated_at) AS first_seen, max(last_updated_at) AS last_seen,
       count(DISTINCT {'s': services}) > 1 AS services_changed, count(DISTINCT {'p': ports_list}) > 1 AS ports_changed
FROM d GROUP BY host_identifier.ipv4 HAVING count(*) >= 2
