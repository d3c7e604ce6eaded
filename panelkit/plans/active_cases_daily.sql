-- Active cases per country (present in all three panels) and day.
WITH c AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
d AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
r AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM recovered_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2)
SELECT c.country_region, c.obs_date, CAST(c.total - d.total - r.total AS BIGINT) AS active
FROM c JOIN d ON c.country_region = d.country_region AND c.obs_date = d.obs_date
       JOIN r ON c.country_region = r.country_region AND c.obs_date = r.obs_date
