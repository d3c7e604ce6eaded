-- Days whose 7-day mean is positive and strictly above every other mean within 30 days.
WITH c AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
n AS (SELECT country_region, obs_date, CASE WHEN obs_date = DATE '2020-01-22' THEN total ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY obs_date) END AS new FROM c),
a AS (SELECT country_region, obs_date, CASE WHEN count(new) OVER w = 7 THEN avg(new) OVER w END AS m
      FROM n WINDOW w AS (PARTITION BY country_region ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)),
a2 AS (SELECT * FROM a WHERE obs_date >= DATE '2020-01-28'),
p AS (SELECT country_region, obs_date, m,
        max(m) OVER (PARTITION BY country_region ORDER BY obs_date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING) AS before,
        max(m) OVER (PARTITION BY country_region ORDER BY obs_date RANGE BETWEEN INTERVAL 1 DAYS FOLLOWING AND INTERVAL 30 DAYS FOLLOWING) AS after
      FROM a2)
SELECT country_region, obs_date, m AS avg_new_confirmed FROM p
WHERE m IS NOT NULL AND m > 0 AND (before IS NULL OR m > before) AND (after IS NULL OR m > after)
