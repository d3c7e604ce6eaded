-- The three world panels as one long table, NULL cells kept.
SELECT 'confirmed' AS measure, province_state, country_region, obs_date, v AS value FROM (SELECT rid, province_state, country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, province_state, country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
UNION ALL
SELECT 'deaths' AS measure, province_state, country_region, obs_date, v AS value FROM (SELECT rid, province_state, country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, province_state, country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
UNION ALL
SELECT 'recovered' AS measure, province_state, country_region, obs_date, v AS value FROM (SELECT rid, province_state, country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT row_number() OVER () AS rid, province_state, country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM recovered_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
