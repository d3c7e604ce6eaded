-- World totals per day over every row of each panel.
WITH c AS (SELECT obs_date, sum(v) AS t FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) GROUP BY 1),
d AS (SELECT obs_date, sum(v) AS t FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) GROUP BY 1),
r AS (SELECT obs_date, sum(v) AS t FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM recovered_global) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) GROUP BY 1)
SELECT c.obs_date, CAST(c.t AS BIGINT) AS confirmed, CAST(d.t AS BIGINT) AS deaths, CAST(r.t AS BIGINT) AS recovered
FROM c JOIN d ON c.obs_date = d.obs_date JOIN r ON c.obs_date = r.obs_date
