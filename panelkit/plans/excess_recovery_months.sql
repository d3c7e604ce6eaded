-- Country-months whose new recoveries exceeded new confirmed cases.
WITH c AS (SELECT country_region, obs_date AS month_end, sum(v) AS total FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE obs_date = last_day(obs_date) AND obs_date BETWEEN DATE '2020-01-31' AND DATE '2021-04-30' GROUP BY 1, 2),
r AS (SELECT country_region, obs_date AS month_end, sum(v) AS total FROM (SELECT country_region, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT country_region, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM recovered_global WHERE country_region IS NOT NULL) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE obs_date = last_day(obs_date) AND obs_date BETWEEN DATE '2020-01-31' AND DATE '2021-04-30' GROUP BY 1, 2),
ci AS (SELECT country_region, month_end, CASE WHEN month_end = DATE '2020-01-31' THEN total ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY month_end) END AS inc FROM c),
ri AS (SELECT country_region, month_end, CASE WHEN month_end = DATE '2020-01-31' THEN total ELSE total - lag(total) OVER (PARTITION BY country_region ORDER BY month_end) END AS inc FROM r),
net AS (SELECT ci.country_region, ci.month_end, CAST(ci.inc - ri.inc AS BIGINT) AS net FROM ci JOIN ri ON ci.country_region = ri.country_region AND ci.month_end = ri.month_end)
SELECT country_region, month_end, net FROM net WHERE net < 0
