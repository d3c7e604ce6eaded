-- Monthly new confirmed cases and deaths per state from month-end totals.
WITH t AS (
  SELECT 'confirmed' AS measure, province_state, obs_date AS month_end, sum(v) AS total
  FROM (SELECT province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE obs_date = last_day(obs_date) AND obs_date BETWEEN DATE '2020-01-31' AND DATE '2021-04-30' GROUP BY 2, 3
  UNION ALL
  SELECT 'deaths', province_state, obs_date, sum(v)
  FROM (SELECT province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE obs_date = last_day(obs_date) AND obs_date BETWEEN DATE '2020-01-31' AND DATE '2021-04-30' GROUP BY 2, 3)
SELECT measure, province_state, month_end,
  CAST(CASE WHEN month_end = DATE '2020-01-31' THEN total
       ELSE total - lag(total) OVER (PARTITION BY measure, province_state ORDER BY month_end) END AS BIGINT) AS increment
FROM t
