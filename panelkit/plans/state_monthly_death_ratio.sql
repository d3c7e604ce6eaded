-- Unrounded monthly new deaths / new confirmed per state present in both US panels.
WITH t AS (
  SELECT province_state, obs_date AS month_end, sum(v) AS total
  FROM (SELECT province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM confirmed_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE obs_date = last_day(obs_date) AND obs_date BETWEEN DATE '2020-01-31' AND DATE '2021-04-30' GROUP BY 1, 2),
u AS (
  SELECT province_state, obs_date AS month_end, sum(v) AS total
  FROM (SELECT province_state, CAST(strptime(k, 'd_%Y_%m_%d') AS DATE) AS obs_date, CAST(v AS BIGINT) AS v
   FROM (SELECT province_state, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM deaths_us) UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^d_')))) WHERE obs_date = last_day(obs_date) AND obs_date BETWEEN DATE '2020-01-31' AND DATE '2021-04-30' GROUP BY 1, 2),
ti AS (SELECT province_state, month_end, CASE WHEN month_end = DATE '2020-01-31' THEN total
        ELSE total - lag(total) OVER (PARTITION BY province_state ORDER BY month_end) END AS inc FROM t),
ui AS (SELECT province_state, month_end, CASE WHEN month_end = DATE '2020-01-31' THEN total
        ELSE total - lag(total) OVER (PARTITION BY province_state ORDER BY month_end) END AS inc FROM u)
SELECT ti.province_state, ti.month_end, CAST(ui.inc AS DOUBLE) / NULLIF(ti.inc, 0) AS ratio
FROM ti JOIN ui ON ti.province_state = ui.province_state AND ti.month_end = ui.month_end
