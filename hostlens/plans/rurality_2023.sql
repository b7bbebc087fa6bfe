-- rurality_2023: restated in plain SQL over the input tables, as an independent check.
WITH firsts AS (SELECT iso_a2, arg_min(yr_2023, feature_id) AS raw FROM rurality GROUP BY iso_a2),
parsed AS (SELECT iso_a2, CASE WHEN regexp_full_match(trim(raw), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(raw) AS DOUBLE) END AS rural_pct FROM firsts)
SELECT * FROM parsed WHERE rural_pct IS NOT NULL
