-- wealth_parsed: restated in plain SQL over the input tables, as an independent check.
SELECT w.location, c.country_code, (CASE WHEN regexp_full_match(trim(replace(replace(replace(w.adults, '"', ''), ',', ''), ' (est.)', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(replace(w.adults, '"', ''), ',', ''), ' (est.)', '')) AS DOUBLE) END) AS adults,
       (CASE WHEN regexp_full_match(trim(replace(replace(replace(w.median_wealth, '"', ''), ',', ''), ' (est.)', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(replace(w.median_wealth, '"', ''), ',', ''), ' (est.)', '')) AS DOUBLE) END) AS median_wealth, (CASE WHEN regexp_full_match(trim(replace(replace(replace(w.mean_wealth, '"', ''), ',', ''), ' (est.)', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(replace(replace(replace(w.mean_wealth, '"', ''), ',', ''), ' (est.)', '')) AS DOUBLE) END) AS mean_wealth, w.gini_pct
FROM wealth w LEFT JOIN countries c ON c.country_name = w.location
