-- One data-quality row per panel.
SELECT 'confirmed_global' AS panel,
  (SELECT count(*) FROM confirmed_global) AS rows,
  (SELECT count(*) FROM confirmed_global) - (SELECT count(*) FROM (SELECT DISTINCT * FROM confirmed_global)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT rid, country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE v IS NULL) AS null_cells,
  (SELECT count(*) FROM (SELECT rid, country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE v < 0) AS negative_cells,
  (SELECT count(*) FROM (SELECT *, lag(v) OVER (PARTITION BY rid ORDER BY obs_date) AS previous,
         lag(obs_date) OVER (PARTITION BY rid ORDER BY obs_date) AS prev_date FROM (SELECT rid, country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))) WHERE prev_date = obs_date - 1 AND v < previous) AS decreases,
  (SELECT count(*) FROM confirmed_global WHERE country_region IS NULL) AS null_keys
UNION ALL
SELECT 'deaths_global' AS panel,
  (SELECT count(*) FROM deaths_global) AS rows,
  (SELECT count(*) FROM deaths_global) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deaths_global)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT rid, country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE v IS NULL) AS null_cells,
  (SELECT count(*) FROM (SELECT rid, country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE v < 0) AS negative_cells,
  (SELECT count(*) FROM (SELECT *, lag(v) OVER (PARTITION BY rid ORDER BY obs_date) AS previous,
         lag(obs_date) OVER (PARTITION BY rid ORDER BY obs_date) AS prev_date FROM (SELECT rid, country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))) WHERE prev_date = obs_date - 1 AND v < previous) AS decreases,
  (SELECT count(*) FROM deaths_global WHERE country_region IS NULL) AS null_keys
UNION ALL
SELECT 'recovered_global' AS panel,
  (SELECT count(*) FROM recovered_global) AS rows,
  (SELECT count(*) FROM recovered_global) - (SELECT count(*) FROM (SELECT DISTINCT * FROM recovered_global)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT rid, country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM recovered_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE v IS NULL) AS null_cells,
  (SELECT count(*) FROM (SELECT rid, country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM recovered_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE v < 0) AS negative_cells,
  (SELECT count(*) FROM (SELECT *, lag(v) OVER (PARTITION BY rid ORDER BY obs_date) AS previous,
         lag(obs_date) OVER (PARTITION BY rid ORDER BY obs_date) AS prev_date FROM (SELECT rid, country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM recovered_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))) WHERE prev_date = obs_date - 1 AND v < previous) AS decreases,
  (SELECT count(*) FROM recovered_global WHERE country_region IS NULL) AS null_keys
UNION ALL
SELECT 'confirmed_us' AS panel,
  (SELECT count(*) FROM confirmed_us) AS rows,
  (SELECT count(*) FROM confirmed_us) - (SELECT count(*) FROM (SELECT DISTINCT * FROM confirmed_us)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT rid, province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE v IS NULL) AS null_cells,
  (SELECT count(*) FROM (SELECT rid, province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE v < 0) AS negative_cells,
  (SELECT count(*) FROM (SELECT *, lag(v) OVER (PARTITION BY rid ORDER BY obs_date) AS previous,
         lag(obs_date) OVER (PARTITION BY rid ORDER BY obs_date) AS prev_date FROM (SELECT rid, province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))) WHERE prev_date = obs_date - 1 AND v < previous) AS decreases,
  (SELECT count(*) FROM confirmed_us WHERE province_state IS NULL) AS null_keys
UNION ALL
SELECT 'deaths_us' AS panel,
  (SELECT count(*) FROM deaths_us) AS rows,
  (SELECT count(*) FROM deaths_us) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deaths_us)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT rid, province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE v IS NULL) AS null_cells,
  (SELECT count(*) FROM (SELECT rid, province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE v < 0) AS negative_cells,
  (SELECT count(*) FROM (SELECT *, lag(v) OVER (PARTITION BY rid ORDER BY obs_date) AS previous,
         lag(obs_date) OVER (PARTITION BY rid ORDER BY obs_date) AS prev_date FROM (SELECT rid, province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))) WHERE prev_date = obs_date - 1 AND v < previous) AS decreases,
  (SELECT count(*) FROM deaths_us WHERE province_state IS NULL) AS null_keys
