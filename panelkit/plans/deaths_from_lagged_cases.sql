-- Least-squares line of new deaths on new cases 14 days earlier, per country in both panels.
WITH c AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
n AS (SELECT country_region, obs_date, CASE WHEN obs_date = DATE '2020-01-22' THEN total ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY obs_date) END AS new FROM c),
d AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
dn AS (SELECT country_region, obs_date, CASE WHEN obs_date = DATE '2020-01-22' THEN total ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY obs_date) END AS new FROM d),
p AS (SELECT dn.country_region, CAST(x.new AS DOUBLE) AS x, CAST(dn.new AS DOUBLE) AS y
      FROM dn JOIN (SELECT DISTINCT country_region FROM n) k ON k.country_region = dn.country_region
      LEFT JOIN n x ON x.country_region = dn.country_region AND x.obs_date = dn.obs_date - INTERVAL 14 DAYS),
q AS (SELECT country_region, CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x END AS x,
             CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y END AS y FROM p),
f AS (SELECT country_region, count(x) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
             avg(x) AS mx, avg(y) AS my FROM q GROUP BY 1)
SELECT country_region, n,
  CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM f
