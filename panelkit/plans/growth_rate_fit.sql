-- Least-squares slope of ln(1 + new) on the day index, 2021-04-05 .. 2021-05-02.
WITH c AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
n AS (SELECT country_region, obs_date, CASE WHEN obs_date = DATE '2020-01-22' THEN total ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY obs_date) END AS new FROM c),
u AS (SELECT country_region,
        CASE WHEN new >= 0 THEN CAST(obs_date - DATE '2021-04-05' AS DOUBLE) END AS x,
        CASE WHEN new >= 0 THEN ln(1 + CAST(new AS DOUBLE)) END AS y
      FROM n WHERE obs_date BETWEEN DATE '2021-04-05' AND DATE '2021-05-02'),
f AS (SELECT country_region, CAST(count(x) AS INTEGER) AS n, regr_slope(y, x) AS s FROM u GROUP BY 1)
SELECT country_region, n, CASE WHEN n >= 2 THEN s END AS slope,
       CASE WHEN n >= 2 AND s > 0 THEN ln(2) / s END AS doubling_days
FROM f
