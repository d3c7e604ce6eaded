-- Daily new confirmed cases and deaths per country.
WITH c AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
n AS (SELECT country_region, obs_date, CASE WHEN obs_date = DATE '2020-01-22' THEN total ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY obs_date) END AS new FROM c),
d AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
dn AS (SELECT country_region, obs_date, CASE WHEN obs_date = DATE '2020-01-22' THEN total ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY obs_date) END AS new FROM d)
SELECT n.country_region, n.obs_date, CAST(n.new AS BIGINT) AS new_confirmed, CAST(dn.new AS BIGINT) AS new_deaths
FROM n LEFT JOIN dn ON n.country_region = dn.country_region AND n.obs_date = dn.obs_date
