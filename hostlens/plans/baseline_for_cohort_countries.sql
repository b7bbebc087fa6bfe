-- baseline_for_cohort_countries: restated in plain SQL over the input tables, as an independent check.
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
    SELECT host_identifier.ipv4 AS ipv4, location.country AS country, autonomous_system.asn AS asn,
           generate_subscripts(services, 1) AS position, unnest(services) AS s
    FROM snap WHERE len(services) > 0
),
mm AS (
    SELECT v.*, r.service_name AS reg_name, r.port AS registered_port
    FROM svc v JOIN port_registry r ON lower(v.s.service_name) = r.service_name AND v.s.port <> r.port
),
hosts_base AS (SELECT host_identifier.ipv4 AS ipv4, location.country AS country, autonomous_system.asn AS asn FROM snap
               WHERE len(services) > 0 AND location.country IS NOT NULL),
sided_hosts AS (SELECT 'cohort' AS side, * FROM hosts_base WHERE asn = 64777 UNION ALL SELECT 'all' AS side, * FROM hosts_base),
sided_mm AS (SELECT 'cohort' AS side, * FROM mm WHERE asn = 64777 UNION ALL SELECT 'all' AS side, * FROM mm),
tot AS (SELECT side, country, count(*) AS total_hosts FROM sided_hosts GROUP BY side, country),
hm AS (SELECT side, country, count(DISTINCT ipv4) AS hosts_with_nonstandard_ports, count(*) AS n_all FROM sided_mm
       WHERE country IS NOT NULL GROUP BY side, country),
per_name AS (SELECT side, country, reg_name, count(*) AS n FROM sided_mm WHERE country IS NOT NULL GROUP BY side, country, reg_name),
nonstd AS (
    SELECT t.side, t.country, h.hosts_with_nonstandard_ports, t.total_hosts,
           h.hosts_with_nonstandard_ports / t.total_hosts AS proportion_nonstandard,
           (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'http') AS pct_http, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'https') AS pct_https, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'ssh') AS pct_ssh, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'ftp') AS pct_ftp, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'telnet') AS pct_telnet, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'smtp') AS pct_smtp, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'imap') AS pct_imap, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'pop3') AS pct_pop3, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'dns') AS pct_dns, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'mysql') AS pct_mysql, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'rdp') AS pct_rdp, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'mongodb') AS pct_mongodb, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'redis') AS pct_redis, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'postgresql') AS pct_postgresql, (SELECT p.n / h.n_all FROM per_name p WHERE p.side = t.side AND p.country = t.country AND p.reg_name = 'vnc') AS pct_vnc
    FROM tot t JOIN hm h ON t.side = h.side AND t.country = h.country
)
SELECT a.country, a.hosts_with_nonstandard_ports, a.total_hosts, a.proportion_nonstandard FROM nonstd a
WHERE a.side = 'all' AND regexp_replace(a.country, '^\s+|\s+$', '', 'g') IN
      (SELECT regexp_replace(c.country, '^\s+|\s+$', '', 'g') FROM nonstd c WHERE c.side = 'cohort')
