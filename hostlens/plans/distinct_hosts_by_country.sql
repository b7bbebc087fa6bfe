-- distinct_hosts_by_country: restated in plain SQL over the input tables, as an independent check.
SELECT location.country AS country, count(*) AS rows, count(DISTINCT host_identifier.ipv4) AS addresses
FROM hosts WHERE len(services) > 0 GROUP BY location.country
