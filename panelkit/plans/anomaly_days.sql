-- Days whose new cases exceed the previous 28 days' mean by three population SDs.
WITH c AS (SELECT country_region, obs_date, sum(v) AS total
  FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_'))))
  GROUP BY 1, 2),
n AS (SELECT country_region, obs_date, CASE WHEN obs_date = DATE '2020-01-22' THEN total ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY obs_date) END AS new FROM c),
b AS (SELECT country_region, obs_date, new,
        count(new) OVER w AS k, avg(CAST(new AS DOUBLE)) OVER w AS m, stddev_pop(CAST(new AS DOUBLE)) OVER w AS s,
        sum(CAST(new AS HUGEINT)) OVER w AS s1, sum(CAST(new AS HUGEINT) * new) OVER w AS s2
      FROM n WINDOW w AS (PARTITION BY country_region ORDER BY obs_date
                          RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT country_region, obs_date, CAST(new AS BIGINT) AS new_confirmed, m AS baseline_mean, s AS baseline_sd
FROM b WHERE new IS NOT NULL AND k = 28 AND 28 * new - s1 > 0
  AND (28 * new - s1) * (28 * new - s1) > 9 * (28 * s2 - s1 * s1)
