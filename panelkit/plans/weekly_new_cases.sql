-- New confirmed cases per country per week ending on Sunday (2020-01-26 .. 2021-05-23).
WITH c AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
s AS (SELECT * FROM c WHERE dayofweek(obs_date) = 0)
SELECT country_region, obs_date AS week_end,
  CAST(CASE WHEN obs_date = DATE '2020-01-26' THEN total
       ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY obs_date) END AS BIGINT) AS new_confirmed
FROM s
