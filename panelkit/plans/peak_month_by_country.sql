-- Month with the largest new confirmed count per country, earliest on ties.
WITH c AS (SELECT country_region, obs_date AS month_end, sum(v) AS total FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE obs_date = last_day(obs_date) AND obs_date BETWEEN DATE '2020-01-31' AND DATE '2021-04-30' GROUP BY 1, 2),
i AS (SELECT country_region, month_end, CAST(CASE WHEN month_end = DATE '2020-01-31' THEN total ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY month_end) END AS BIGINT) AS increment FROM c),
r AS (SELECT country_region, month_end, increment,
  row_number() OVER (PARTITION BY country_region ORDER BY increment DESC NULLS LAST, month_end) AS k FROM i)
SELECT country_region, CASE WHEN increment IS NOT NULL THEN month_end END AS peak_month_end, increment AS peak_new FROM r WHERE k = 1
