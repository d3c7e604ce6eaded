-- Seven-day trailing mean of daily new confirmed cases, from 2020-01-28.
WITH c AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
n AS (SELECT country_region, obs_date, CASE WHEN obs_date = DATE '2020-01-22' THEN total ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY obs_date) END AS new FROM c),
a AS (SELECT country_region, obs_date,
        count(new) OVER w AS k, avg(new) OVER w AS m
      FROM n WINDOW w AS (PARTITION BY country_region ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT country_region, obs_date, CASE WHEN k = 7 THEN CAST(m AS DOUBLE) END AS avg_new_confirmed
FROM a WHERE obs_date >= DATE '2020-01-28'
